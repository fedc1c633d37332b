"""Chat records, vectors and URLs, against plain versions of what the operators compute.

All chat turns, vectors and addresses here are made up for the tests.
"""

import json
import random
import re

import numpy as np
import pytest

from millrace.llm import chat, nearest, url_templates


def test_any_text_survives_the_template():
    draw = random.Random(3)
    parts = ["\\", "<|", "s>", "</s>", "[INST]", "\n", "<|turn|>", "<|end|>\n", "<", "[", "é"]
    for _ in range(3000):
        turns = [("".join(draw.choices(parts, k=3)), "".join(draw.choices(parts, k=draw.randrange(9)))) for _ in range(3)]
        formatted, _ = chat.render(turns)
        assert chat.read_back(formatted) == turns
        assert not any(c in chat.escape(text) for _, text in turns for c in chat.CONTROLS)


def test_layouts_become_turns(spark):
    records = [{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": None}]},
               {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
               {"instruction": "a", "input": "", "output": "b"}, {"prompt": "a", "completion": "b"}, {"unknown": 1}, []]
    texts = [json.dumps(r) for r in records] + ["{broken", None]
    rows = chat.format_chats(spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")).collect()
    turns = {r["conv_id"]: chat.read_back(r["formatted"]) for r in rows}
    assert turns[0] == [("user", "a"), ("assistant", "")]
    assert turns[1] == turns[2] == turns[3] == [("user", "a"), ("assistant", "b")]
    assert all(turns[i] == [] for i in range(4, 8)) and sum(r["layout"] is None for r in rows) == 4


def test_further_fields_do_not_hide_a_layout():
    layouts = {chat.fingerprint(layout.paths): layout for layout in chat.LAYOUTS}
    turns = [("user", "a"), ("assistant", "b")]
    speakers = [{"from": "human", "value": "a", "weight": 1}, {"from": "gpt", "value": "b"}]
    assert chat.canonical_turns({"id": 7, "conversations": speakers}, layouts) == ("speakers", turns)
    assert chat.canonical_turns({"prompt": "a", "completion": "b", "meta": {"tags": ["x"]}}, layouts)[1] == turns
    calls = [{"role": "user", "content": "a"}, {"role": "assistant", "calls": [{"name": "f"}]}]
    assert chat.canonical_turns({"messages": calls}, layouts)[1] == [("user", "a"), ("assistant", "")]
    assert chat.canonical_turns({"messages": [*calls, "text"]}, layouts) == (None, [])


def test_fields_of_another_layout_do_not_hide_the_right_one():
    layouts = {chat.fingerprint(layout.paths): layout for layout in chat.LAYOUTS}
    turns, messages = [("user", "a"), ("assistant", "b")], [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]
    for record in ({"prompt": "p", "prompt_id": 1, "messages": messages}, {"messages": messages, "system": "s"},
                   {"instruction": "a", "context": "", "response": "b"}, {"question": "a", "response": "b", "prompt_id": 3}):
        for _ in range(2):
            assert chat.canonical_turns(record, layouts)[1] == turns
    asked = {"question": "a", "response": "b", "system_prompt": "s", "id": 1}
    assert chat.canonical_turns(asked, layouts)[1] == [("system", "s"), *turns]
    assert chat.canonical_turns({"prompt": "a", "system": "s"}, layouts) == (None, [])


def test_the_report_reads_back_what_was_said(spark):
    import hashlib
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = [(1, 1, "assistant", "b<|end|>\n\\"), (1, 0, "user", None), (2, 0, "user", "only [INST]"), (3, 0, "assistant", "é")]
    out = {r["conv_id"]: r for r in chat.chat_report(spark.createDataFrame(
        [(*r, 5) for r in rows], "conv_id long, turn int, role string, text string, layout int")).collect()}
    assert len(out) == 3 and [out[i]["n_turns"] for i in (1, 2, 3)] == [2, 1, 1]
    assert out[1]["turns_sha256"] == digest("user\n\nassistant\nb<|end|>\n\\\n")
    assert [out[i]["loss_sha256"] for i in (1, 2, 3)] == [digest("b<|end|>\n\\"), digest(""), digest("é")]
    assert [out[i]["loss_chars"] for i in (1, 2, 3)] == [10, 0, 1]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [v.tolist() for v in draw.normal(size=(8, 6))[draw.integers(0, 8, 900)] + draw.normal(0, 0.3, (900, 6))]
    vectors[100:160] = [vectors[100]] * 60
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = [(i, v, 9) for i, v in enumerate(vectors)] + [(1000 + i, v, 9) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int")
    asked = [*range(0, 900, 20), 1000]
    out = nearest.nearest_vectors(df, df.filter(df.vec_id.isin(asked)), k=10).collect()
    x, found = np.array(vectors), []
    for q in asked[:-1]:
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(900), -scores))[:10]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in out if r["query_id"] == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(s == pytest.approx(scores[v]) for _, v, s in own)
        assert [v for _, v, _ in own] == sorted((v for _, v, _ in own), key=lambda v: (-scores[v], v))
        found.append(len({v for _, v, _ in own} & set(best)) / 10)
    assert np.mean(found) >= 0.9 and len(out) == 450
    assert nearest.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def plain_parts(url):
    at = (url or "").find("://")
    rest = url[at + 3:] if at >= 0 else ""
    host = re.split("[/?#]", rest)[0]
    return host.lower() if host.isascii() else host, re.split("[?#]", rest[len(host):])[0]


def test_url_verdicts(spark):
    urls = [None, "", "http:/x", "HTTP://Foo.ORG", "x\n://A.com/fr/\nb?c://d", "a://org/es/", "a://forg/x", "http://u.com?x=/fr/",
            "://", "a://b.com/de/1/2/3/4/5/6/7", "a://x.example.org/en/12", "a://example.org/en/2"]
    rows = [(i, u, "t") for i, u in enumerate(urls)] + [(100 + i, f"a://h.net/shop/{i}", "t") for i in range(60)] + [
        (200 + i, f"a://h.net/blog/{i}", "t") for i in range(60)]
    rules = url_templates.RULES + (("block", "h.net/shop/1"), ("allow", "h.net/blog/1"))
    out = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(rows, "page_id long, url string, template string"),
                                                             rules).collect()}
    for i, url, _ in rows:
        host, path = plain_parts(url)
        fits = [(len(r), v, r) for v, r in rules if f".{host}".endswith("." + r[:r.index("/")]) and path.startswith(r[r.index("/"):])]
        assert (out[i]["host"], out[i]["path"], out[i]["rule"]) == (host, path, max(fits)[2] if fits else None)
        assert out[i]["verdict"] == max(fits)[1] if fits else out[i]["verdict"] in ("allow", "block")
    assert out[103]["rule"] is None and out[203]["verdict"] == "allow"


def test_a_bad_branch_is_blocked_and_a_good_one_is_not(spark):
    """Rules cover a part of each branch of a made-up host; the rest is judged like it."""
    urls = [f"a://h.net/x/{branch}/{i}" for branch in ("bad", "good") for i in range(300)]
    urls += [f"a://the-pills.net/{i}" for i in range(30)] + [f"a://thepills.net/{i}" for i in range(30)]
    rules = (("block", "h.net/x/bad/1"), ("allow", "h.net/x/good/1"))
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for depth in (4, 2):
        out = {urls[r["page_id"]]: r for r in url_templates.judge_urls(rows, rules, depth=depth).collect() if not r["rule"]}
        assert {r["verdict"] for url, r in out.items() if "/bad/" in url or "the-pills" in url} == {"block"}
        assert {r["verdict"] for url, r in out.items() if "/good/" in url or "thepills" in url} == {"allow"}
    assert url_templates.judge_urls(rows.limit(0), rules).count() == 0
