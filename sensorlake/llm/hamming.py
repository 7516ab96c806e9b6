"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into 16-bit segments, and each segment's value is an index entry.
A search visits the entries within a radius of the query's segments and raises
the radius step by step. With m segments searched to radius r, every code
within m(r + 1) - 1 bits has been seen; a query ends when its k-th neighbour
lies within that. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import corpus_table, keep

NEIGHBOURS = 10
SEGMENT_BITS = 16


def sign_code(vector: Column, segments: int) -> Column:
    """The vector's signs, 16 to an integer; a missing or null component counts as not positive."""

    def segment(s: Column) -> Column:
        part = F.slice(vector, s * SEGMENT_BITS + 1, SEGMENT_BITS)
        return F.aggregate(
            part, F.lit(0), lambda bits, x: F.shiftleft(bits, 1).bitwiseOR(F.when(x > 0, 1).otherwise(0))
        )

    return F.transform(F.sequence(F.lit(0), F.lit(segments - 1)), segment)


def _nearest(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def top_k(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` (id, code) for every row of ``queries`` (id, code).

    Returns (query_id, rank, neighbour_id, distance): bits that differ, ties by
    lower id, the query's own id left out. There are fewer than ``k`` only if
    ``codes`` has no more. Equal codes are searched once, however many rows hold
    them; a repeated id counts once.
    """
    # One more than k, since a query finds itself.
    most = k + 1
    first_ids = Window.partitionBy("code").orderBy("id")
    distinct = codes.select("id", "code").distinct().withColumn("place", F.row_number().over(first_ids)).where(F.col("place") <= most)
    distinct = distinct.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    entries = keep(distinct.select("code", "ids", F.posexplode("code").alias("segment", "value")), "hamming-index")
    asked = keep(queries.select(F.col("code").alias("query")).distinct(), "hamming-queries")
    size = asked.select(F.size("query")).first()
    if size is None:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("neighbour_id"), F.lit(0).alias("distance"))
    segments = size[0]
    probes = asked.select("query", F.posexplode("query").alias("segment", "value"), F.lit(-1).alias("last"))
    best = None
    for radius in range(SEGMENT_BITS + 1):
        if radius:  # turn one more bit, above those already turned
            bits = F.explode(F.sequence(F.col("last") + 1, F.lit(SEGMENT_BITS - 1)))
            probes = probes.where(F.col("last") < SEGMENT_BITS - 1).withColumn("bit", bits)
            turned = F.col("value").bitwiseXOR(F.expr("shiftleft(1, bit)"))
            probes = probes.select("query", "segment", turned.alias("value"), F.col("bit").alias("last"))
        apart = F.transform(F.arrays_zip(F.col("query").alias("a"), F.col("code").alias("b")), lambda p: F.bit_count(p["a"].bitwiseXOR(p["b"])))
        # The optimizer sees how small the queries are, not how many values they probe; a broadcast would not fit.
        seen = probes.hint("merge").join(entries, ["segment", "value"]).withColumn("apart", apart)
        # A code comes up in every segment within the radius; it counts in its nearest, first one.
        seen = seen.where((F.array_min("apart") == radius) & (F.array_position("apart", F.lit(radius)) == F.col("segment") + 1))
        distance = F.aggregate("apart", F.lit(0), lambda a, b: a + b)
        found = seen.select("query", distance.alias("distance"), F.explode("ids").alias("id"))
        found = found if best is None else found.unionByName(best.select("query", "distance", "id"))
        best = keep(_nearest(found, most), "hamming-best")
        covered = segments * (radius + 1) - 1
        done = best.where((F.col("rank") == most) & (F.col("distance") <= covered)).select("query")
        asked = keep(asked.join(done, "query", "left_anti"), "hamming-queries")
        if asked.isEmpty():
            break
        probes = probes.join(done, "query", "left_anti")
    answers = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).distinct().join(best, "query").where("id != query_id")
    place = Window.partitionBy("query_id").orderBy("distance", "id")
    ranked = answers.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest sign codes among all embeddings for every fiftieth vector; vectors without values are left out."""
    vectors = corpus_table(spark, data_dir, "embeddings").where("embedding is not null")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding"), -(-longest // SEGMENT_BITS)).alias("code"))
    codes = keep(codes, "hamming-codes")
    return top_k(codes, codes.where("id % 50 = 0"))
