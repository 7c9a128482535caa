"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import xxhash

from tidewatch.llm import simhash
from tidewatch.llm.simhash import close_fingerprints, keep_one_of_each_group, near_duplicate_groups


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for gap in "\t\n\v\f\r":
        lowered = lowered.replace(gap, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= radius and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    vocabulary = ["ab", "Cd", "éf", "g\xa0h", "i.", "J", "kl", "mn", "op"]
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\v"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(n))
    texts = [None, "", " \n", "one", "ONE two"]
    for _ in range(12):
        base = text(rng.randrange(1, 400))
        texts += [base, base.upper() if rng.random() < 0.3 else base, base + "tail", base + text(2)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r.doc_id: r for r in near_duplicate_groups(docs, 3, 2).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == plain_components(prints, 2)
    kept = {r.doc_id for r in keep_one_of_each_group(docs, 3, 2).collect()}
    assert kept == set(plain_components(prints, 2))


def test_all_close_pairs_are_found_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    rng = random.Random(8)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 2, 3, 4)}
    values = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in close_fingerprints(frame, 2).collect()}
    assert links == {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}


def test_large_tiles_are_compared_block_by_block(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    monkeypatch.setattr(simhash, "VISITORS", 2)
    own, visitors = list(range(0, 64, 4)), list(range(1, 64, 5))
    rows = [(0, 0, 0, p) for p in own] + [(0, 0, 1, p) for p in visitors]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int32(), pa.int64()))]
    table = pa.RecordBatch.from_arrays(columns, names=["class", "tile", "visits", "fingerprint"])
    batches = [table.slice(0, 7), table.slice(7, 12), table.slice(19)]
    found = [(r["a"], r["b"]) for batch in simhash._compare_tiles(batches, 2) for r in batch.to_pylist()]
    assert sorted(found) == [(a, b) for a in own for b in visitors if 0 < (a ^ b).bit_count() <= 2]


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "x y z"), (None, None), (None, None)], "doc_id long, text string")
    assert sorted(keep_one_of_each_group(docs, 3, 2).collect(), key=str) == sorted([(4, "a b c d"), (4, "x y z"), (None, None)], key=str)
    assert keep_one_of_each_group(docs.limit(0), 3, 2).collect() == []
