"""Language of web pages from several kinds of evidence.

A page's text gives a likelihood for every language. Its declared markup
language and its address add to that: how often each declaration goes with each
language, and which languages a host publishes. Hosts with few pages lean on
their domain, domains on their address suffix, suffixes on all pages. All counts
come from grouped aggregation over the whole tables.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import corpus_table, documents, keep, text_rows

#: Three-byte sequences are counted in so many classes.
CLASSES = 1 << 14
#: Neighbouring sequences repeat each other's evidence, so a text counts as this many at most.
MOST_EVIDENCE = 40
#: Pages that a host, domain or suffix needs to outweigh what lies above it.
LEAN = 5.0

_DROPPED = re.compile(r"(?is)<!--.*?-->|<(script|style|nav|header|footer|aside)\b.*?</\1\s*>")
_TAG = re.compile(r"<[^>]*>")
_DECLARED = re.compile(r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def classes(text: str) -> np.ndarray:
    """The class of every three-byte sequence of letters and gaps."""
    data = np.frombuffer(b" ".join([b"", *text.encode().translate(_LOWER).split(), b""]), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    return ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(18)


def visible_text(page: str) -> str:
    """What a reader sees of a page, without menus and other frames around the content."""
    return html.unescape(_TAG.sub(" ", _DROPPED.sub(" ", page)))


def address(url: str) -> tuple[str, str, str]:
    """Host, domain and suffix of an address; empty where it has none."""
    try:
        host = urlsplit(url).hostname or ""
    except ValueError:
        host = ""
    parts = host.split(".")
    return host, ".".join(parts[-2:]), parts[-1]


def class_counts(docs: DataFrame) -> DataFrame:
    """(lang, class, n) over all texts with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for part, texts in text_rows(batches):
            for lang, text in zip(part.column(0).to_pylist(), texts):
                counts.setdefault(lang, np.zeros(CLASSES, np.int64))
                counts[lang] += np.bincount(classes(text), minlength=CLASSES)
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "class", "n"])

    counted = docs.where("lang is not null").select("lang", F.col("text").cast("string")).mapInArrow(run, "lang string, class int, n long")
    return counted.groupBy("lang", "class").agg(F.sum("n").alias("n"))


def likelihoods(counts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-likelihood per class; bounded by the number of classes and languages."""
    table = counts.toPandas()
    langs = sorted(table["lang"].unique())
    n = np.ones((len(langs), CLASSES))
    n[table["lang"].map({lang: i for i, lang in enumerate(langs)}).to_numpy(int), table["class"].to_numpy(int)] += table["n"].to_numpy()
    return langs, np.log(n / n.sum(axis=1, keepdims=True))


def page_evidence(pages: DataFrame, langs: list[str], likely: np.ndarray) -> DataFrame:
    """(page_id, host, domain, suffix, declared, by_text, first): the evidence that a page holds itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, htmls in text_rows(batches):
            rows = []
            for url, page in zip(part.column(2).to_pylist(), htmls):
                found = classes(visible_text(page))
                by_text = likely[:, found].sum(axis=1) * min(1.0, MOST_EVIDENCE / max(len(found), 1))
                declared = _DECLARED.search(page)
                first = langs[int(by_text.argmax())] if len(found) else None
                rows.append((*address(url or ""), declared[1].lower() if declared else "", by_text.tolist(), first))
            types = [pa.string()] * 4 + [pa.list_(pa.float64()), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["page_id", "host", "domain", "suffix", "declared", "by_text", "first"])

    narrow = pages.select(F.col("page_id").cast("long"), F.col("html").cast("string"), F.col("url").cast("string"))
    schema = "page_id long, host string, domain string, suffix string, declared string, by_text array<double>, first string"
    return narrow.mapInArrow(run, schema)


def _shares(evidence: DataFrame, langs: list[str], keys: list[str], above: DataFrame | None) -> DataFrame:
    """Share of each language among the pages of a key, leaning on the level above."""
    counts = evidence.where("first is not null").groupBy(*keys).agg(F.array(*(F.count_if(F.col("first") == lang) for lang in langs)).alias("n"))
    if above is None:
        return counts.select(F.transform("n", lambda n: (n + 1) / (F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) + len(langs))).alias("share"))
    joined = counts.join(above, keys[1:]) if keys[1:] else counts.join(F.broadcast(above))
    total = F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b) + LEAN
    return joined.select(*keys, F.zip_with("n", "share", lambda n, up: (n + LEAN * up) / total).alias("share"))


def identify(pages: DataFrame, texts: DataFrame) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared) for every page.

    ``texts`` (lang, text) show what each language looks like. Pages without
    text are judged by declaration and address; a page without an address or
    declaration shares its counts with others like it. Null pages count as
    empty. Without any text in a known language there is no result to give:
    the language is null.
    """
    langs, likely = likelihoods(keep(class_counts(texts), "language-classes"))
    if not langs:
        unknown = {"lang": "string", "probability": "double", "text_lang": "string", "declared": "string"}
        return pages.select("page_id", *(F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()))
    evidence = keep(page_evidence(pages, langs, likely), "language-evidence")
    overall = _shares(evidence, langs, [], None)
    suffixes = keep(_shares(evidence, langs, ["suffix"], overall), "language-suffixes")
    domains = keep(_shares(evidence, langs, ["domain", "suffix"], suffixes), "language-domains")
    hosts = keep(_shares(evidence, langs, ["host", "domain", "suffix"], domains.select("domain", "suffix", "share")), "language-hosts")
    per_lang = [F.count_if(F.col("first") == lang) for lang in langs]
    totals = keep(evidence.agg(*(n.alias(f"t{i}") for i, n in enumerate(per_lang))), "language-totals").first()
    declared = evidence.groupBy("declared").agg(
        F.array(*((n + 0.5) / float(totals[i] + 1) for i, n in enumerate(per_lang))).alias("given")
    )
    fused = evidence.join(declared, "declared").join(hosts.select("host", "share"), "host", "left")
    flat = F.array(*[F.lit(1.0)] * len(langs))
    by_address = F.zip_with("given", F.coalesce("share", flat), lambda g, s: F.log(g) + F.log(s))
    scores = F.zip_with("by_text", by_address, lambda t, a: t + a)
    best = fused.withColumn("scores", scores).withColumn("top", F.array_max("scores"))
    weight = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - F.col("top")))
    name = F.array(*map(F.lit, langs))[(F.array_position("scores", F.col("top")) - 1).cast("int")]
    return best.select("page_id", name.alias("lang"), (1 / weight).alias("probability"), F.col("first").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, learned from the texts of all documents."""
    return identify(corpus_table(spark, data_dir, "pages"), documents(spark, data_dir))
