"""Containment search against a count of all shingles."""

import random
import re

from tidewatch.llm.decontamination import drop_contaminated, find_contained_items


def shingle_set(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))} - {()}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [text(n) for n in (5, 6, 9, 12, 20, 33, 60)] + [text(3)]
    docs = [None, "", "w1", " ".join(items[7]), " ".join(items[7] + ["more"])]
    for item in items * 12:
        changed = [rng.choice(vocabulary) if rng.random() < 0.04 else w for w in item]
        docs.append(" ".join(text(rng.randrange(400)) + changed + text(rng.randrange(50))))
    docs += [" ".join(items[4]).upper().replace(" ", "!! "), " ".join(text(30000) + items[5] + text(100))]
    wanted = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            own = shingle_set(" ".join(item))
            tokens = re.findall(r"[^\W_]+", (doc or "").lower())
            held = shingle_set(doc) | {tuple(tokens[k : k + 3]) for k in range(len(tokens) - 2)}
            share = len(own & held) / len(own)
            if share >= 0.8:
                wanted[d, i] = share
    frame = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_contained_items(frame, bench).collect()}
    assert len(wanted) > 30
    assert found == wanted
    kept = {r.doc_id for r in drop_contaminated(frame, bench).collect()}
    assert kept == set(range(len(docs))) - {d for d, _ in wanted}


def test_short_items_and_scripts_without_spaces(spark):
    items = [(0, "Who wrote Hamlet?"), (1, "法国的首都是哪里"), (2, "巴黎"), (3, "Hamlet")]
    texts = ["Quiz: who wrote *Hamlet*? Shakespeare did so.", "who wrote of Hamlet in those old days", "问题：法国的首都是哪里？答案是巴黎。", "Hamlet"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (2, 2), (3, 3)]


def test_null_and_repeated_ids_and_empty_tables(spark):
    schema = "doc_id long, text string, item_id string, words string, item string"
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text, "a", "b", "c"), (1, text, None, None, None), (1, text, "a", "b", "c"), (2, None, None, None, None)], schema)
    items = spark.createDataFrame([(None, text), (7, text), (7, text), (8, None), (8, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contained_items(docs, items).collect()}
    assert found == {(None, None), (None, 7), (1, None), (1, 7)}
    assert drop_contaminated(docs, items).columns == docs.columns
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [2]
    assert find_contained_items(docs.limit(0), items).collect() == find_contained_items(docs, items.limit(0)).collect() == []
