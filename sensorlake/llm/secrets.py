"""Secrets in texts, told apart by who else holds them.

Patterns find candidates in every text. A candidate's hash is then counted over
the whole corpus by distinct repository and owner: a value that many owners hold
is an example copied from documentation, one that a single owner holds looks
like a live credential. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import documents, keep


@dataclass(frozen=True)
class Kind:
    """A pattern; ``group`` holds the secret, ``least`` is its shortest length.

    ``hint`` is a cheap test that every text with a match passes. Kinds that are
    not ``certain`` count only where ownership makes them look live.
    """

    name: str
    pattern: str
    group: int
    least: int
    hint: str
    certain: bool = True


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (
    Kind("assign", rf"(?i)(password|passwd|secret|token|api_?key){_VALUE}", 2, 6, r"(?i)(?:pass|secret|token|api)[a-z_]*[\"']?\x20*[:=]"),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]{16}"),
    Kind("hex", "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
    Kind(
        "named", rf"(?i)(passphrase|pwd|credentials?|private_?key|auth_?key|access_?key){_VALUE}", 2, 12,
        r"(?i)(?:phrase|pwd|credential|key)s?[\"']?\x20*[:=]", certain=False,
    ),
)
#: A value held by this many owners is a widely copied example.
EXAMPLE_OWNERS = 3

SPAN = "struct<start:int,kind:int,end:int,hash:bigint>"


def _spans(text: Column, number: int, kind: Kind) -> Column:
    """The kind's matches as (start, kind, end, hash of the secret), leftmost first.

    Spark gives matches but not where they are; their places follow from the
    lengths of the pieces between them.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    secrets = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else matches
    parts = F.arrays_zip(F.split(text, kind.pattern, -1), matches, secrets)
    parts = parts.cast("array<struct<gap:string,match:string,secret:string>>")
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.xxhash64(part["secret"]).alias("hash")
        )
        long_enough = F.coalesce(F.length(part["secret"]) >= kind.least, F.lit(False))
        spans = F.when(long_enough, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(kind.hint), found).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by start and then kind; none for a null text."""
    return F.array_sort(F.concat(*(_spans(F.coalesce(text, F.lit("")), i, k) for i, k in enumerate(KINDS))))


def may_hold_secrets(text: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(text.rlike(k.hint), F.lit(False)) for k in KINDS])


def ownership(found: DataFrame) -> DataFrame:
    """(hash, n_repositories, n_owners) over all candidates of ``found`` (repository, owner, spans)."""
    held = found.select(F.explode("spans.hash").alias("hash"), "repository", "owner").distinct()
    counts = [F.count_distinct(F.struct(c)).alias(n) for c, n in (("repository", "n_repositories"), ("owner", "n_owners"))]
    return held.groupBy("hash").agg(*counts)


def judge(found: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Spans of each row of ``found`` (row, repository, owner, spans) with their ownership.

    Returns (row, spans), where a span is (start, kind, end, n_repositories,
    n_owners, live). Uncertain kinds are left out unless they look live, and
    rows without spans are left out.
    """
    single = found.select("row", F.explode("spans").alias("span")).select("row", "span.*")
    # Written first, so that the skew join can split a value that very many documents hold.
    owned = keep(ownership(found), "secrets-owned")
    rated = single.join(owned, "hash").withColumn("live", F.col("n_owners") < example_owners)
    certain = F.array(*(F.lit(k.certain) for k in KINDS))[F.col("kind")]
    span = F.struct("start", "kind", "end", "n_repositories", "n_owners", "live")
    return rated.where(certain | F.col("live")).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Every document's secrets: (doc_id, spans), spans as ``judge`` gives them.

    One row per input row, with an empty list for texts that are null, empty or
    without secrets. A null repository or owner counts as one of its own.
    Places are code points, the end exclusive.
    """
    found = keep(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            repository.alias("repository"),
            owner.alias("owner"),
            candidates(F.col("text")).alias("spans"),
        ),
        "secrets-found",
    )
    judged = judge(found.where("size(spans) > 0"), example_owners)
    joined = found.select("doc_id", "row").join(judged, "row", "left")
    empty = F.array().cast(judged.schema["spans"].dataType)
    return joined.select("doc_id", F.coalesce("spans", empty).alias("spans"))


def redact_secrets(
    docs: DataFrame, repository: Column, owner: Column, mark: str = "[SECRET]", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """``docs`` with every live secret in ``text`` replaced by ``mark``.

    Widely copied examples stay. All rows and columns stay; ``n_chars``, if
    there is one, follows the text. Null texts stay null.
    """
    suspect = may_hold_secrets(F.col("text"))
    held = docs.where(suspect).select(
        F.struct(*docs.columns).alias("doc"),
        candidates(F.col("text")).alias("spans"),
        repository.alias("repository"),
        owner.alias("owner"),
    )
    held = keep(held.withColumn("row", F.monotonically_increasing_id()), "secrets-held")
    judged = judge(held, example_owners).withColumnRenamed("spans", "judged")
    text = F.col("doc.text")

    def cut(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(before, F.lit(mark)))).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    live = F.filter(F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)), lambda s: s["live"])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = held.join(judged, "row", "left").withColumn("clean", F.aggregate(live, start, cut, rest))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    redacted = clean.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
    return docs.where(~suspect).unionByName(redacted)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, places, and how many look live or copied.

    Documents name no repository; the texts of one source in one language stand
    for a repository, the source for its owner.
    """
    repository = F.struct("source", "lang")
    found = find_secrets(documents(spark, data_dir), repository, F.col("source"))
    names = F.array(*(F.lit(k.name) for k in KINDS))

    def listed(spans: Column) -> Column:
        each = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(each, ",")

    def count(test: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", lambda s: test(s))).cast("long")

    def of_kind(number: int) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == number

    base = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        *(count(of_kind(i)).alias(f"n_{KINDS[i].name}") for i in range(3)),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
