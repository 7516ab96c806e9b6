"""SimHash groups against all-pairs comparison, and their odd rows."""

import random

import numpy as np
import pytest

from sensorlake.llm import simhash
from sensorlake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string"


def lowest_reachable(fps: dict[int, int], bits: int) -> dict[int, int]:
    ids = sorted(fps)
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (fps[a] ^ fps[b]).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


@pytest.mark.parametrize("dense_key", [4096, 2])
def test_links_connect_what_all_pairs_connect(spark, dense_key):
    rng = random.Random(5)
    fps = {}
    for i in range(160):  # chains of fingerprints a few bits apart
        flips = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
        fps[i] = rng.getrandbits(64) if i % 8 == 0 else fps[i - 1] ^ flips
    signed = {i: f - (1 << 64) if f >> 63 else f for i, f in fps.items()}
    distinct = spark.createDataFrame([(f,) for f in set(signed.values())], "fp long")
    root = {r.node: r.root for r in components(simhash.links(distinct, dense_key=dense_key)).collect()}
    groups: dict[int, int] = {}
    low = {i: groups.setdefault(root.get(signed[i], signed[i]), i) for i in sorted(fps)}
    assert low == lowest_reachable(fps, 4)


def test_every_pair_within_four_bits_shares_a_key():
    rng = random.Random(6)
    for errors in range(5):
        for _ in range(60):
            a = rng.getrandbits(63)
            b = a ^ sum(1 << i for i in rng.sample(range(63), errors))
            keys = [set(simhash.link_keys(np.array([x], np.int64))[1].tolist()) for x in (a, b)]
            assert keys[0] & keys[1]


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(200))
    rows = [(9, words), (4, words.upper()), (7, None), (3, " \n"), (8, ""), (5, "only three words"), (5, "only three words")]
    docs = spark.createDataFrame([(i, t, None, None, None, "extra column") for i, t in rows], SCHEMA)
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (5, 5), (5, 5), (7, 3), (8, 3), (9, 4)]
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [3, 4, 5]
    assert simhash.one_per_group(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_stay_when_ids_are_null_or_shared(spark):
    a, b, c, d, e = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "abcde")
    rows = [(None, a), (None, a.upper()), (None, b), (6, c), (6, d), (6, d), (None, e), (2, e), (9, e)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in rows], SCHEMA)
    left = [(r.doc_id, r.text.lower()) for r in simhash.one_per_group(docs).collect()]
    assert sorted(left, key=lambda r: r[1]) == [(None, a), (None, b), (6, c), (6, d), (2, e)]


def test_keys_stay_with_the_executors(spark, capsys):
    """Each fingerprint has about a hundred keys, so tables that look small enough to broadcast are not."""
    distinct = simhash.keep(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fp long"), "few-fingerprints")
    near = simhash.links(distinct, max_bits=3)
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(map(tuple, near.collect())) == [(3, 1), (1 << 40, 1), (1 << 40, 3)]


def test_documents_stay_with_the_executors(spark, capsys):
    """Rows of repeated fingerprints take little room in files, however many there are."""
    docs = spark.createDataFrame([(i, "the same few words in each text") for i in range(1, 9)], "doc_id long, text string")
    groups = simhash.near_duplicates(docs)
    groups.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert {r.component_id for r in groups.collect()} == {1}
