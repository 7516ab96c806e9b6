"""Periodic runs against trying every period at every place."""

import hashlib
import random

import numpy as np

from sensorlake.llm import runs


def every_run(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period and end + period - at >= least:
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randint(0, 120):
        piece = rng.choices(range(rng.choice([2, 3, 50])), k=rng.randint(1, 12))
        words += (piece * rng.randint(1, 6))[: rng.randint(1, 60)]
    return words


def test_runs_equal_trying_every_period(monkeypatch):
    monkeypatch.setattr(runs, "GRID_STEP", 500)
    rng = random.Random(11)
    texts = [made_up(rng) for _ in range(400)] + [[], [1], [7] * 5000, [1, 2, 3] * 700 + [4] + [1, 2, 3] * 700]
    found = runs.find_runs([np.array(t, np.int64) for t in texts])
    for text, got in zip(texts[:-2], found):
        assert list(map(tuple, got.tolist())) == every_run(text), text
    assert found[-2].tolist() == [[0, 5000, 1]]
    assert found[-1].tolist() == [[0, 2100, 3], [2101, 2100, 3]]


def test_odd_rows(spark):
    loop = "again and " * 20
    texts = [None, "", " \n\t", "é 漢 🎉 " * 4, loop + "end", loop + "end", " ".join(map(str, range(30_000)))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, n_words int")
    found = {r.doc_id: r for r in runs.periodic_runs(docs).collect()}
    assert [found[i].n_words for i in range(7)] == [0, 0, 0, 12, 41, 41, 30_000]
    assert [found[i].runs for i in (0, 1, 2, 6)] == [[]] * 4 and found[0].collapsed == ""
    assert [tuple(r) for r in found[3].runs] == [(0, 12, 3)] and found[3].collapsed == "é 漢 🎉"
    assert found[4].collapsed == found[5].collapsed == "again and end"
    summary = {r.doc_id: r for r in runs.run_summary(runs.periodic_runs(docs)).collect()}
    assert summary[0][1:6] == (0, None, None, None, None) and summary[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert summary[4][1:6] == (1, 0, 40, 2, 20_000)
    assert summary[4].runs_sha256 == hashlib.sha256(b"0,40,2\n").hexdigest()
    assert runs.periodic_runs(docs.limit(0)).count() == 0
