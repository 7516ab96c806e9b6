"""Groups of similar shingle sets against comparing every pair."""

import random

import pytest

from sensorlake.llm import minhash


def shingles(text) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def every_group(texts: list) -> list[tuple]:
    sets = [shingles(t) for t in texts]
    low = list(range(len(texts)))

    def root(i: int) -> int:
        while low[i] != i:
            i = low[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = sorted((root(i), root(j)))
                low[y] = x
    return [(i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)]


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = words[:]
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_equal_comparing_every_pair(spark, block):
    rng = random.Random(13)
    texts = [None, "", " \n", "one two", "ONE two", "one two three four", "license text here now and then " * 3]
    for size in (5, 9, 20, 51, 52, 60, 70, 90, 200, 400):  # families around one text, some members too far from it
        base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randint(0, 1 + size // 12)) for _ in range(14)]
        texts += [" ".join(base[: len(base) * k // 20]) for k in (15, 16, 17, 18, 19, 20)]
    chain = [f"c{i}" for i in range(300)]  # each near the next only
    texts += [" ".join(chain[i * 12 : i * 12 + 160]) for i in range(10)]
    base = [f"b{i}" for i in range(150)]
    texts += [edited(rng, base, rng.randint(0, 9)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, digest string")
    found = minhash.similar_groups(docs.repartition(3), block=block).collect()
    assert sorted(map(tuple, found)) == every_group(texts)


def test_odd_rows(spark):
    text = " ".join(map(str, range(100)))
    rows = [(None, text), (7, text), (7, text), (None, "alone here"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, minhash.similar_groups(docs).collect()), key=repr)
    assert found == sorted([(None, 97, 7, False), (7, 97, 7, True), (7, 97, 7, True), (None, 1, None, True), (3, 0, 3, True), (3, 0, 3, True)], key=repr)
    assert minhash.similar_groups(docs.limit(0)).count() == 0


def test_copies_far_from_their_source_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(600):  # made-up copies, each with some of the same 150 possible edits
        words = base[:]
        for i in rng.sample(range(150), rng.randint(2, 9)):
            words[i] = f"other{i}"
        texts.append(" ".join(words))
    compared = []
    keep = minhash.keep

    def counted(df, step):
        kept = keep(df, step)
        if step == "minhash-others":
            compared.append(kept.count())
        return kept

    monkeypatch.setattr(minhash, "keep", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = minhash.similar_groups(docs).collect()
    assert sorted(map(tuple, found)) == every_group(texts)
    assert 0 < sum(compared) < len(texts) ** 2 / 10  # all pairs are five times as many
