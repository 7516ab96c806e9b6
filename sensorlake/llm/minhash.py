"""Near-duplicate groups by the Jaccard similarity of word shingles.

Each document keeps the lowest hashes of its shingles, all from one hash
function. Similar documents keep many hashes in common, so it is enough to look
for partners under a document's rarest ones (``overlapping``). Texts that meet
there are compared on full shingle sets.

Large groups of near copies aren't compared pair by pair. A text most of whose
shingles are its own has no partner and goes first. Then every text is compared
with the most typical one under each of its hashes, which joins most of a group.
Texts that are still apart are compared only if they differ from a typical one
in the same rare shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.tables import documents, keep, text_rows

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
#: Hashes kept of each document. Two documents with a similarity of 0.8 share
#: fewer than ``LEAST_SHARED`` of them once in about a billion cases.
RETAINED = 64
LEAST_SHARED = 28
#: Sets with one difference in common that a task compares with the others at a time.
BLOCK = 1000


def shingle_hashes(text: str, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct hashes of the text's word shingles, ascending.

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter
    than one shingle counts as a single shingle, one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return np.array([digest(joined)], np.uint64).view(np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    hashes = [digest(joined[a:b]) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    return np.unique(np.array(hashes, np.uint64).view(np.int64))


def sketches(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, n, digest, retained) for every document; ``digest`` tells different shingle sets apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            sets = [shingle_hashes(t, shingle_words) for t in texts]
            digests = pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())
            columns = [part.column(0), part.column(2), pa.array(map(len, sets), pa.int64()), digests, _lists([s[:RETAINED] for s in sets])]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n", "digest", "retained"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")).alias("text_hash"))
    return narrow.mapInArrow(run, "doc_id long, text_hash long, n long, digest binary, retained array<long>")


def whole_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, n, shingles) for every row of ``wanted`` (id, text_hash): all shingles, taken from the text again.

    Only sets with possible partners are read whole, so nothing of the size of
    the corpus is kept. Copies of a text are reduced to one in every task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            sets = [shingle_hashes(t, shingle_words) for t in texts]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, sets), pa.int64()), _lists(sets)], names=["id", "n", "shingles"])

    hashed = docs.select(F.col("text").cast("string")).withColumn("text_hash", F.xxhash64("text"))
    texts = hashed.join(wanted, "text_hash").groupBy("id").agg(F.first("text").alias("text"))
    return texts.mapInArrow(run, "id long, n long, shingles array<long>")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays)))


def overlapping(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (value, id, n, typical) that every similar pair meets in.

    Two sets of k retained values with s in common share one of their k - s + 1
    rarest. Values that one set alone retains are its rarest and make no list.
    Small sets are retained whole, and so are all that can be similar to them.
    ``typical`` is higher the more often a set's values occur elsewhere.
    """
    values = sets.select("id", "n", F.explode("retained").alias("value"))
    shared = keep(values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1"), "minhash-shared")
    held = values.join(shared, "value").groupBy("id", "n")
    held = held.agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("held"))
    whole = F.col("n") * 100 <= RETAINED * percent
    least = F.when(whole, F.ceil(F.col("n") * percent / 100)).otherwise(LEAST_SHARED).cast("int")
    typical = F.aggregate("held", F.lit(0.0), lambda done, h: done + F.log(h["holders"]))
    rarest = F.slice("held", 1, F.greatest(F.size("held") - least + 1, F.lit(0)))
    return held.select("id", "n", typical.alias("typical"), F.explode(rarest).alias("rare")).select("rare.value", "id", "n", "typical")


def _common(full: DataFrame, percent: int) -> DataFrame:
    """(id, common): shingles of each set that others of ``full`` hold too; sets with too few for a partner are left out."""
    held = full.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = held.agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1").groupBy("id").agg(F.count("*").alias("own"))
    common = full.select("id", "n").join(own, "id", "left").select("id", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("common"))
    return common.where(F.col("common") * 100 >= F.col("n") * percent).select("id", "common")


def links(
    sets: DataFrame, docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, block: int = BLOCK
) -> DataFrame:
    """Links (u, v) that connect all similar sets, directly or in steps.

    ``sets`` holds each different set of ``docs`` once, as (id, text_hash, n, retained).
    """
    lists = keep(overlapping(sets, percent), "minhash-lists")
    wanted = keep(sets.select("id", "text_hash").join(lists.select("id").distinct(), "id", "left_semi"), "minhash-wanted")
    full = keep(whole_sets(docs, wanted, shingle_words), "minhash-full")
    lists = keep(lists.join(keep(_common(full, percent), "minhash-common"), "id"), "minhash-lists")

    centre = F.max(F.struct("typical", "id", "n")).alias("c")
    centres = lists.groupBy("value").agg(centre, F.count("*").alias("members")).where("members > 1")
    centres = keep(centres.select("value", F.col("c.id").alias("centre"), F.col("c.n").alias("centre_n")), "minhash-centres")
    around = keep(lists.select("value", "id", "n").join(centres, "value").drop("value").distinct(), "minhash-around")
    whole = around.join(full.select("id", "shingles"), "id").join(full.select(F.col("id").alias("centre"), F.col("shingles").alias("typical")), "centre")
    differences = F.concat(F.array_except("shingles", "typical"), F.array_except("typical", "shingles"))
    whole = whole.select("centre", "centre_n", "id", "n", differences.alias("differences")).withColumn("size", F.size("differences"))
    far = F.col("size") * (100 + percent) > (F.col("n") + F.col("centre_n")) * (100 - percent)
    whole = keep(whole.withColumn("far", far), "minhash-differences")
    first = keep(whole.where("not far and id != centre").select(F.col("centre").alias("u"), F.col("id").alias("v")), "minhash-links")

    roots = components(first).withColumnRenamed("node", "id")
    rooted = whole.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    return first.union(_links_apart(keep(rooted, "minhash-rooted"), percent, block))


def _links_apart(rooted: DataFrame, percent: int, block: int) -> DataFrame:
    """Similar pairs (u, v) with different roots, found by how both differ from one centre.

    ``rooted`` holds (centre, centre_n, id, n, differences, size, far, root). Two
    sets that differ from the centre in a and b shingles, c of them the same,
    differ from each other in a + b - 2c. Similar sets differ in few, so c must be
    large unless both are similar to the centre, and then they have one root
    already. Such a pair meets under one of the rarest differences of both. What
    all copies of a text have in common is no difference and brings no pairs together.
    """
    like, unlike = 100 + percent, 100 - percent  # similar: like * differences <= unlike * (n + n)
    apart = rooted.groupBy("centre").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = rooted.join(keep(apart.select("centre"), "minhash-apart"), "centre")
    each = apart.select("centre", "centre_n", "id", "n", "root", "size", "far", F.explode("differences").alias("shingle"))
    often = keep(each.groupBy("centre", "shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "minhash-differing")
    held = each.join(often, ["centre", "shingle"]).groupBy("centre", "centre_n", "id", "n", "root", "size", "far")
    held = held.agg(F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("held"))
    # Differences of one set alone are its rarest. ``left`` counts the others from each one on.
    held = held.select("*", F.posexplode("held").alias("at", "h")).withColumn("left", F.size("held") - F.col("at"))
    held = held.withColumn("blocks", F.ceil(F.col("h.holders") / block).cast("int")).withColumn("shingle", F.col("h.shingle")).drop("held", "h", "at")
    # One set of a pair is far from the centre. These are the fewest common differences that either can have with the other.
    x = held.where(F.col("far") & (F.col("left") * 2 * like >= F.col("size") * like - (F.col("n") + F.col("centre_n")) * unlike))
    y = held.where(F.col("left") * 2 * like > F.col("size") * like + (F.col("centre_n") - F.col("n")) * unlike)
    x = x.withColumn("part", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    y = y.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    x, y = keep(x, "minhash-far").alias("x"), keep(y, "minhash-any").alias("y")
    together = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("centre", "shingle", "part")]
    once = (F.col("x.root") != F.col("y.root")) & (~F.col("y.far") | (F.col("x.id") < F.col("y.id")))
    size, most = F.col("x.size") + F.col("y.size"), (F.col("x.n") + F.col("y.n")) * unlike
    met = x.join(y, [*together, once, F.least("x.left", "y.left") * 2 * like >= size * like - most])
    pairs = keep(met.select("x.centre", F.col("x.id").alias("u"), F.col("y.id").alias("v"), size.alias("size"), most.alias("most")).distinct(), "minhash-others")
    for end in ("u", "v"):
        pairs = pairs.join(rooted.select("centre", F.col("id").alias(end), F.col("differences").alias(f"of_{end}")), ["centre", end])
    differ = F.col("size") - 2 * F.size(F.array_intersect("of_u", "of_v"))
    return pairs.where(differ * like <= F.col("most")).select("u", "v")


def similar_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, block: int = BLOCK
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or in steps.

    Returns (doc_id, n_shingles, component_id, kept) with one row per input
    row. ``component_id`` is the lowest doc_id of the group, and ``kept`` marks
    the rows that bear it. Texts that are null or have no words have empty sets
    and are groups of their own. Rows without a doc_id belong to groups like
    others; where a whole group has none, its component_id is null. Repeated
    rows stay; columns other than doc_id and text are not read.
    """
    marked = sketches(docs, shingle_words).withColumn("row", F.monotonically_increasing_id())
    marked = keep(marked, "minhash-sketches")
    filled = marked.where("n > 0")
    distinct = filled.groupBy("digest").agg(F.min("row").alias("id"), F.min("doc_id").alias("first_doc"))
    distinct = keep(distinct, "minhash-distinct")
    once = filled.withColumnRenamed("row", "id").join(distinct.select("id"), "id", "left_semi")
    sets = keep(once.select("id", "text_hash", "n", "retained"), "minhash-retained")
    roots = components(links(sets, docs, shingle_words, percent, block)).withColumnRenamed("node", "id")
    rooted = keep(distinct.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "minhash-roots")
    lowest = keep(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "minhash-lowest")
    named = keep(rooted.join(lowest, "root").select("digest", "component_id"), "minhash-named")
    grouped = filled.select("doc_id", "n", "digest").join(named, "digest").select("doc_id", "n", "component_id")
    alone = marked.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return grouped.union(alone).select("doc_id", F.col("n").alias("n_shingles"), "component_id", kept.alias("kept"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and the one document that stays of each."""
    return similar_groups(documents(spark, data_dir))
