"""The secret scan's counts, digest and places against the same patterns in plain Python."""

import hashlib
import os
import re

import pytest

from sensorlake.llm import secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
PATTERNS = [("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def base_spans(text: str) -> list[tuple[int, int, int]]:
    spans = [
        (m.start(), kind, m.end())
        for kind, (_, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return sorted(spans)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scan_equals_plain_patterns(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "text").collect()}
    rows = secrets.secret_scan(spark, data).collect()
    assert len(rows) == len(texts)
    mixed = 0
    for r in rows:
        spans = base_spans(texts[r.doc_id])
        counts = tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
        listed = ",".join(f"{PATTERNS[k][0]}:{a}:{b}" for a, k, b in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == counts
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
        mixed += len(set(counts)) > 1
    assert mixed  # texts whose three counts differ
