"""Merkle manifest: equal to trees built in plain Python."""

import hashlib

import pytest

from tidewatch.llm import merkle_manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(leaves):
    """The root over a list of digests, and each leaf's siblings by level."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            run = place // 8 * 8
            proofs[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], proofs


def expected(rows):
    """(id, leaf, received, subroot, root, proof) of (id, lang, text, received text) rows."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = [(r[0], row_leaf(*r[:3]), row_leaf(r[0], r[1], r[3])) for r in rows if r[1] == lang]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[lang] = own, *grow([r[1] for r in own])
    root, upper = grow([trees[lang][1] for lang in langs])
    return [(*row, subroot, root, proof + upper[i]) for i, lang in enumerate(langs) for own, subroot, proofs in [trees[lang]] for row, proof in zip(own, proofs)]


def signed(spark, rows, folder, schema="doc_id long, lang string, text string, copy_text string"):
    docs = spark.createDataFrame(rows, schema).repartition(4)
    merkle_manifest.write_manifest(docs, folder, columns=["doc_id", "lang", "text"], tree="lang", key="doc_id", received={"text": "copy_text"})
    return merkle_manifest.check_received(merkle_manifest.read_proofs(spark, folder))


SIZES = {"en": 1300, "de": 513, "fr": 8, "es": 9, "": 1, None: 3, "-": 64, "é": 65, "=": 2, "zh": 1}


@pytest.mark.parametrize("stored_every", [1, 3])
def test_trees_and_proofs_equal_those_of_a_plain_loop(spark, scratch, monkeypatch, stored_every):
    monkeypatch.setattr(merkle_manifest, "STORED_EVERY", stored_every)
    sizes = SIZES if stored_every == 3 else {"en": 70, None: 1, "de": 8}
    # Made-up texts; every fifth is received with other content.
    rows = [(7 * i, lang, f"é {i}" if i % 11 else None, "changed" if i % 5 == 0 else f"é {i}" if i % 11 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "de", "x", "x"), (None, "de", "x", "x"), (14, "de", "again", "again")]
    found = signed(spark, rows, f"{scratch}/manifest").collect()
    plain = sorted(expected(rows), key=str)
    got = sorted(((r.key, r.leaf, r.received, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found), key=str)
    assert got == plain
    assert all(r.verified == (r.leaf == r.received) for r in found)
    assert sum(not r.verified for r in found) > 5


def test_one_row_and_none(spark, scratch):
    (row,) = signed(spark, [(1, None, None, None)], f"{scratch}/one").collect()
    assert row.root == row.subroot == row.leaf == row_leaf(1, None, None)
    assert row.proof == [] and row.verified
    schema = "doc_id long, lang string, text string, copy_text string, tree int, Digest int"
    assert signed(spark, [], f"{scratch}/none", schema).collect() == []


def test_a_proof_digest_covers_all_siblings_in_order(spark, scratch):
    rows = [(i, "en", "a", "a") for i in range(20)]
    found = signed(spark, rows, f"{scratch}/manifest").select("key", merkle_manifest.proof_digest(merkle_manifest.F.col("proof")).alias("d")).collect()
    plain = {r[0]: sha("".join(left + right for left, right in r[-1])) for r in expected(rows)}
    assert {r.key: r.d for r in found} == plain
