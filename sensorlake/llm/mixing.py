"""Mixing sources to target weights by weighted sampling without replacement.

Every document gets an exponential key, divided by its quality weight (the
Efraimidis-Spirakis scheme), so better documents tend to come first. A source's
documents are taken in key order until their sizes reach its token budget.
Where the budget exceeds the source, whole passes over it come first and only
the rest is selected. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import documents, keep

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Slices of a source in key order. Sizes are summed per slice first, so the
#: order inside a source never has to be found in a single task.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column, size: Column) -> Column:
    """Default quality weight: words over words and symbols, above 0 and at most 1."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return (size + 1) / (size + 1 + F.coalesce(symbols, F.lit(0)))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target) for every source of ``sized`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size by them. No target exceeds ``max_passes`` times its source;
    what the limit cuts off is shared again by weight among the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", turn).withColumn("most", F.col("source_size") * float(max_passes))
    # In order of how soon a source reaches its limit, each rate supposes that
    # all sources before it are at theirs; the highest rate is the final one.
    rest = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rated = limited.withColumn("rate", left / F.sum("weight").over(rest))
    share = F.col("weight") * F.max("rate").over(everything)
    return rated.select("source", "source_size", F.least(F.col("most"), share).alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_passes: int = MAX_PASSES,
    quality: Column | None = None,
    slices: int = SLICES,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns (doc_id, text_hash, size, source_size, target, taken), one row per
    input row; ``taken`` is a multiple of ``size``, repeats included. Chance
    depends on doc_id alone, or on the text where that is null, so reruns agree. The document that crosses the
    budget is taken if that brings the source nearer to its target. Null and
    empty texts have size 0 and take nothing; null sources form one source;
    rows that repeat a doc_id are sampled one by one.
    """
    size = word_count(F.col("text"))
    weight = clean_share(F.col("text"), F.col("size")) if quality is None else quality
    drawn = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    chance = (F.shiftrightunsigned(drawn, 11) + 0.5) / float(1 << 53)
    sized = (
        docs.withColumn("size", size)
        .withColumn("weight", weight)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "size", (-F.log(chance) / F.col("weight")).alias("key"))
        .withColumn("slice", F.least(F.floor((1 - F.exp(-F.col("key"))) * slices), F.lit(slices - 1)).cast("int"))
    )
    sized = keep(sized, "mixing-sizes")
    targets = keep(source_targets(sized, weights, max_passes), "mixing-targets")
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sums = sums.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    plan = keep(_same_source(sums, targets), "mixing-slices")
    placed = _same_source(sized, plan, "slice")
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - F.col("passes") * F.col("source_size")
    once_more = (F.col("start") + F.col("size") / 2 <= budget) & (budget > 0)
    return (
        placed.withColumn("start", start)
        .withColumn("passes", passes)
        .withColumn("taken", (F.col("size") * (F.col("passes") + once_more.cast("int"))).cast("long"))
        .select("doc_id", "text_hash", "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, up to three times; columns stay."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    taken = mix(docs).groupBy("doc_id", "text_hash").agg(F.sum(times).alias("_times"))
    taken = keep(taken.where("_times > 0"), "mixing-taken")
    # Packed, so that no column of the documents can clash with those added here.
    packed = docs.select(F.struct(*docs.columns).alias("_row"))
    hashed = packed.select("_row", F.col("_row.doc_id").alias("doc_id"), F.xxhash64("_row.text").alias("text_hash"))
    same_doc = Window.partitionBy("doc_id", "text_hash").orderBy("_row.source")
    same_text = hashed["doc_id"].eqNullSafe(taken["doc_id"]) & (hashed["text_hash"] == taken["text_hash"])
    joined = hashed.join(taken, same_text).drop(taken["doc_id"], taken["text_hash"])
    chosen = joined.withColumn("_place", F.row_number().over(same_doc))
    copies = chosen.where("_place = 1").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return copies.select("_row.*")


def _same_source(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
    on = left["source"].eqNullSafe(right["source"])
    for c in also:
        on = on & (left[c] == right[c])
    return left.join(right, on).drop(right["source"], *(right[c] for c in also))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    return mix(documents(spark, data_dir)).drop("text_hash")
