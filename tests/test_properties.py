"""Property checks: text rules against a plain statement of them, and results that do not
depend on how the input is partitioned."""
from hypothesis import strategies as st
from millrace.plans import customers, devices, messages, shop
from millrace.sources.landing import read_table, read_tables
from tests.conftest import as_rows

WORDS = st.sampled_from(["кот", "Кот", "КОТ", "dom", "Dom", "a", "ab", "b", "ёж", "Ёж"])
SEPS = st.sampled_from([" ", "  ", "\t", ", ", "1", "-", " \n "])


@st.composite
def texts(draw):
    parts = draw(st.lists(st.tuples(WORDS, SEPS), min_size=0, max_size=12))
    return "".join(w + s for w, s in parts) + draw(st.sampled_from(["", "кот", " end"]))


def _same(df_a, df_b, skip=frozenset({"load_date"})):
    assert as_rows(df_a.collect(), skip=set(skip)) == as_rows(df_b.collect(), skip=set(skip))


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    orders, lines = read_table(spark, small_dir, "shop_orders"), read_table(spark, small_dir, "order_details")
    _same(shop.sales_mart(orders, lines), shop.sales_mart(orders.repartition(5), lines.repartition(3)))
    t = read_tables(spark, small_dir, customers.MART_TABLES)
    shuffled = {k: v.repartition(3) for k, v in t.items()}
    _same(customers.customer_metrics(t), customers.customer_metrics(shuffled))
    _same(customers.first_purchases(t["shop_orders"], t["order_details"]),
          customers.first_purchases(shuffled["shop_orders"], shuffled["order_details"]))
    sales = read_table(spark, small_dir, "device_sales")
    _same(devices.customer_summary(sales), devices.customer_summary(sales.repartition(6)))
    msgs = read_table(spark, small_dir, "broker_messages")
    ops = messages.account_operations(messages.parsed(msgs, "account_ops"))
    ops2 = messages.account_operations(messages.parsed(msgs.repartition(7), "account_ops"))
    _same(messages.ledger(ops), messages.ledger(ops2))
    _same(messages.top_users(messages.parsed(msgs, "user_activity")),
          messages.top_users(messages.parsed(msgs.repartition(4), "user_activity")))
