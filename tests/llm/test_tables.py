"""Operators on whole tables, against brute force over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobpulse.config import new_run_dir
from jobpulse.llm import mixing, simhash, urls, vectors, warc


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(3)
    base = [[draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(60)] for _ in range(12)]
    rows = [(i, " ".join(w if draw.random() > 0.01 else "Z" for w in draw.choice(base))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE"), (7, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fp", F.lit(1))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint_of(t, 3) & (2**64 - 1) for i, t in rows}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    assert got == group
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_each_group_of_near_copies_keeps_one_row_whatever_the_ids(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(80)) for letter in "abcd")
    rows = [(3, a, 1), (5, a, 2), (5, b, 3), (6, c, 4), (6, d, 5), (6, d, 5), (None, a, 6), (None, "alone", 7), (8, None, 8), (9, "", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r["component_id"] for r in kept) == [1, 3, 4, 5, 7, 8]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(400)] + [(400, None, "a"), (401, "only one", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    plan = mixing.training_plan(docs).collect()
    assert len(plan) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in plan)
    by_source: dict = {}
    for r in plan:
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(rs[0]["target"] for rs in by_source.values()) - sum(r["size"] for r in plan)) < 1e-6
    for rs in by_source.values():
        assert abs(sum(r["taken"] for r in rs) - rs[0]["target"]) <= 0.5 and rs[0]["target"] <= 3 * rs[0]["source_size"]
    assert by_source["rare"][0]["taken"] == 6  # stops at three times its size
    first = [r["positions"][0] for r in plan if r["positions"]]
    assert first == sorted(first) and all(0 <= p < 1 for p in first)
    assert mixing.training_plan(docs).collect() == plan
    assert mixing.mix(docs).columns == docs.columns and mixing.training_plan(docs.limit(0)).count() == 0


def test_mix_takes_each_row_by_itself_without_distinct_ids(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, 7]), f"{i} " + "w " * draw.randint(5, 9), draw.choice("aab"), {"i": i}) for i in range(300)]
    rows += [(None, "the same row", "c", None)] * 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, extra map<string,int>")
    target = {r["source"]: (r["target"], r["source_size"]) for r in mixing.training_plan(docs).collect()}
    mixed = mixing.mix(docs)
    got, words, copies = Counter(r["text"] for r in mixed.collect()), Counter(), Counter(r[1] for r in rows)
    for text, source in {(r[1], r[2]) for r in rows}:
        passes = int(target[source][0] / target[source][1])
        assert passes * copies[text] <= got[text] <= (passes + 1) * copies[text]
        words[source] += got[text] * len(text.split())
    assert mixed.columns == docs.columns and all(abs(words[s] - t) <= 10 for s, (t, _) in target.items())


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow")]


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://A.Example.ORG/es/x?q#f", "example.org/es/", "block"), ("http://example.org/en/17", "example.org/en/1", "block"),
    ("http://notexample.org/es/", "org/", "allow"), ("http://example.org", None, "other"), ("x://b.com/fr/?http://example.org/es/", "com/fr/", "allow"),
    ("no url", None, "other"), (None, None, "other"), ("http:///es/", None, "other"),
])
def test_longest_rule_decides(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash"), (1, url, "clash")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [(r["rule"], r["verdict"]) for r in urls.judge(pages, rules, "other").collect()] == [(rule, verdict)] * 2


def test_archives_give_back_every_payload(spark):
    big = "".join(chr(32 + i % 1000) for i in range(9000))
    rows = [(1, "http://a/ b\n", big), (2, None, big), (3, "u", ""), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), new_run_dir(spark, "t"), 1000)
    chunks = sorted(warc.read_archives(archives, chunk_bytes=1000).collect(), key=lambda r: (r["page_id"], r["chunk"]))
    for page, _, html in rows:
        own = [r for r in chunks if r["page_id"] == page]
        data = (html or "").encode()
        assert (own[-1]["payload_bytes"], own[-1]["payload_digest"], own[-1]["last"]) == (len(data), hashlib.sha256(data).hexdigest(), True)
        assert (own[0]["record_type"], own[0]["refers_to"]) == (("revisit", 1) if page == 2 else ("response", None))
        assert page == 2 or b"".join(r["data"] for r in own) == data
    assert max(len(r["data"]) for r in chunks) <= 1000


def test_top_k_equals_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 60), ("BLOCK_ROWS", 7), ("LEAF_ROWS", 8)):
        monkeypatch.setattr(vectors, name, size)
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(400)] + [(i, [0.5] * 6) for i in range(400, 600)]
    odd = [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (1100, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").select("vec_id", vectors.quantized("embedding").alias("v"))
    found = vectors.top_k(table, table.where("vec_id % 100 = 0"), 10).orderBy("query_id", "rank").collect()
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in rows}
    for q in range(0, 600, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == q] == scores
    assert len(found) == 60 and vectors.top_k(table.limit(0), table.limit(0)).count() == 0
