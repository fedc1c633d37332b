"""Category trees, arriving listings, the guarded first load and CSV reports, on made-up rows."""

import pytest

from millrace.plans import catalog, exports


def test_ancestors_of_deep_trees_and_loops(spark):
    chain = [(i, i - 1 if i else None) for i in range(40)]
    rows = chain + [(100, 101), (101, 100), (102, 101), (103, 999), (104, 104)]
    pairs = catalog.category_ancestors(spark.createDataFrame(rows, "category_id long, parent_category_id long"))
    want = {(i, j) for i in range(40) for j in range(i + 1)} | {
        (100, 100), (100, 101), (101, 100), (101, 101), (102, 100), (102, 101), (102, 102), (103, 103), (104, 104)}
    found = [tuple(r) for r in pairs.collect()]
    assert len(found) == len(want) and set(found) == want


HEADER = "id;user_id;product_name;purchase_date;quantity;price;review"


def test_purchases_are_read_as_written(spark, scratch):
    # Made-up exports: quoted separators and line ends, doubled quotes, backslashes, outer spaces, wrong types.
    texts = [
        (1, "a.csv", ";", f'{HEADER}\n1;2;" a;b ";2024-01-02;3;4.50;"say ""hi""\r\nthere\n"\n2;;"";unknown;n/a;Free;\n'),
        (2, "b.csv", ",", HEADER.replace(";", ",") + '\r\n3,4,back\\slash\\,2024-02-30,5,1.00,"\\"\r\n3,4,x ,,,,"a\nb\r"\r\n'),
        (3, "c.csv", ",", HEADER.replace(";", ",")), (4, "d.csv", ",", None), (5, "e.csv", ",", ""),
        (6, "f.csv", ";", HEADER + '\n6;6;"' + '""' * 30000 + '";;;;' + "é" * 100000),
    ]
    frame = spark.createDataFrame(texts, "file_id long, file_name string, separator string, content string")
    frame.write.parquet(f"{scratch}/purchase_exports.parquet")
    rows = exports.csv_roundtrip_job(spark, scratch).collect()
    found = sorted(((r.id, r.user_id, r.product_name, str(r.purchase_date), r.quantity, str(r.price), r.review)
                    for r in rows), key=repr)
    assert found == sorted([
        (1, 2, " a;b ", "2024-01-02", 3, "4.50", 'say "hi"\r\nthere\n'), (2, None, "", "None", None, "None", None),
        (3, 4, "back\\slash\\", "None", 5, "1.00", "\\"), (3, 4, "x ", "None", None, "None", "a\nb\r"),
        (6, 6, '"' * 30000, "None", None, "None", "é" * 100000)], key=repr)


def test_changed_rows_counts_copies(spark):
    left = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    right = spark.createDataFrame([("a",), ("",)], "x string")
    assert {(r.x, r.surplus) for r in exports.changed_rows(left, right).collect()} == {("a", 1), (None, 1), ("", -1)}
