"""Source targets and the draw against plain arithmetic."""

import random
from collections import defaultdict

from tidewatch.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}
        open_ -= over
    return target


def test_targets_are_met_and_reruns_agree(spark):
    rng = random.Random(9)
    sources = ["b", "a", "Z", None, "é", "tiny", "empty", "a2"]
    rows = [(i, None if rng.random() < 0.02 else "w " * rng.randrange(60), rng.choices(sources[:-2], (40, 10, 10, 5, 20, 1))[0]) for i in range(3000)]
    rows += [(5000, "", "empty"), (5001, "w " * 30000, "a2")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, size int")
    result = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in result:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken % r["size"] == 0 if r["size"] else r.taken == 0
        assert r.taken <= 3 * r["size"]
    wanted = plain_targets(sizes)
    assert len(result) == len(rows)
    assert all(abs(target[s] - wanted[s]) < 1e-6 * max(1, wanted[s]) for s in wanted)
    assert all(abs(taken[s] - wanted[s]) <= 30 for s in wanted if s != "a2")
    assert sorted(map(str, mix_sources(docs.repartition(7)).collect())) == sorted(map(str, result))
    assert mixed_documents(docs).count() == sum(r.copies for r in result)
    assert mixed_documents(docs).columns == docs.columns


def test_a_long_document_does_not_end_the_draw(spark):
    rows = [(i, "w " * 100, "a") for i in range(300)] + [(1000, "w " * 30000, "a"), (1001, "w " * 60000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2, 3):
        result = [r for r in mix_sources(docs, weights=(1, 5), seed=seed).collect() if r.source == "a"]
        assert abs(sum(r.taken for r in result) - result[0].target) <= 50


def test_longer_odds_for_larger_chances(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'one two' as text", "if(id < 3000, 'a', 'b') as source", "if(id % 2 = 0, 3.0, 1.0) as chance")
    extra = mix_sources(docs, weights=(1, 1), chance=docs["chance"]).where("source = 'a' and copies > 0")
    assert extra.where("doc_id % 2 = 0").count() > 1.3 * extra.where("doc_id % 2 = 1").count()


def test_rows_that_share_an_id_get_their_own_copies(spark):
    rows = [(None if i % 3 == 0 else i % 50, f"w{i} " * 10, "abc"[i % 7 % 3]) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = {r["source"]: r["n"] for r in mix_sources(docs).groupBy("source").agg({"copies": "sum"}).toDF("source", "n").collect()}
    assert {r["source"]: r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()} == {s: n for s, n in wanted.items() if n}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", None), (1, "a b", None), (None, None, "x")], "doc_id long, text string, source string")
    assert sorted((r["size"], r.taken) for r in mix_sources(docs).collect()) == [(0, 0), (2, 2), (2, 2)]
    assert mix_sources(docs.limit(0)).collect() == []
