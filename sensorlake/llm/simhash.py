"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints that differ in at most four bits are linked. Candidates come from
the perfect binary Golay code: two 23-bit words that differ in at most two
bits always share one of the code words within four bits of each, and a word
has one or six of those. A fingerprint is cut into segments A and B (23 bits)
and C (18 bits); four errors cannot spoil all segments, so every link meets
under one of these keys, and each link is kept under one kind only:

====  =========================================  =====================
kind  key                                        errors it covers
====  =========================================  =====================
0     A                                          none in A
1     B                                          none in B, some in A
2     C, code word near A                        none in C, 1-2 in A
3     C, code word near B                        none in C, 3 in A
4     code words near A and B, a third of C      1-2 in each of A, B, C
====  =========================================  =====================
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.tables import documents, keep, text_rows

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: From this many fingerprints under one key, linking through ball centres
#: (one row for each of the 2,081 words within two bits) costs less than pairs.
DENSE_KEY = 4096

A_BITS, B_BITS, C_BITS = 23, 23, 18
MASK_A = (1 << 23) - 1
MASK_B = MASK_A << 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the code.
GENERATOR = 0b101011100011


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 for a text without words.

    Words are runs without ASCII white space, A-Z lower-cased. A text shorter
    than one shingle counts as a single shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = np.array(hashes[at : at + 100_000], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, *also: str) -> DataFrame:
    """(doc_id, fp, *also) for every document; a null text counts as empty, ``also`` names columns of longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            fps = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), fps, *part.columns[2:]], names=["doc_id", "fp", *also])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *also)
    return narrow.mapInArrow(run, ", ".join(f"{c} long" for c in ("doc_id", "fp", *also)))


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the 23 single bits, and per syndrome the errors of weight
    four or less that lead to a code word (one or six; unused places are -1)."""

    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << bit - 11
        return word

    single = [syndrome(1 << bit) for bit in range(23)]
    errors = np.full((2048, 6), -1, np.int64)
    found = np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = 0
            for bit in bits:
                s ^= single[bit]
            errors[s, found[s]] = sum(1 << bit for bit in bits)
            found[s] += 1
    return np.array(single, np.int64), errors


def near_code_words(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the code words within four bits; -1 where fewer than six."""
    single, errors = _code()
    syndromes = np.zeros(len(words), np.int64)
    for bit in range(23):
        syndromes ^= np.where(words >> bit & 1, single[bit], 0)
    near = errors[syndromes]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def link_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of ``fps`` and their keys (kind in the lowest three bits)."""
    a, b, c = fps & MASK_A, fps >> 23 & MASK_A, fps >> 46 & (1 << C_BITS) - 1
    near_a, near_b = near_code_words(a), near_code_words(b)
    rows = np.arange(len(fps))
    out = [(rows, a << 3), (rows, b << 3 | 1)]
    for kind, near in ((2, near_a), (3, near_b)):
        row, _ = at = np.nonzero(near >= 0)
        out.append((row, (c[row] << 12 | near[at]) << 3 | kind))
    pairs = np.where((near_a[:, :, None] >= 0) & (near_b[:, None, :] >= 0), near_a[:, :, None] << 12 | near_b[:, None, :], -1)
    pairs = pairs.reshape(len(fps), -1)
    row, _ = at = np.nonzero(pairs >= 0)
    for third in range(3):
        piece = c[row] >> 6 * third & 63
        out.append((row, ((pairs[at] << 6 | piece) << 2 | third) << 3 | 4))
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def _keyed(distinct: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for at in range(0, len(fps), 2000):
                row, key = link_keys(fps[at : at + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[at + row])], names=["key", "fp"])

    return distinct.select("fp").mapInArrow(run, "key long, fp long")


def _linked(x: Column, y: Column, key: Column, max_bits: int) -> Column:
    """True where two fingerprints under one key are close, under one kind of key."""
    differ = x.bitwiseXOR(y)
    in_a = F.bit_count(differ.bitwiseAND(F.lit(MASK_A)))
    in_b = F.bit_count(differ.bitwiseAND(F.lit(MASK_B)))
    in_c = F.bit_count(F.shiftrightunsigned(differ, 46))
    kind = key.bitwiseAND(F.lit(7))
    own = (
        F.when(in_a == 0, 0)
        .when(in_b == 0, 1)
        .when((in_c == 0) & (in_a <= 2), 2)
        .when(in_c == 0, 3)
        .otherwise(4)
    )
    return (F.bit_count(differ) <= max_bits) & (kind == own)


def _through_centres(members: DataFrame) -> DataFrame:
    """Links among ``members`` without comparing pairs.

    Two fingerprints are within four bits exactly if some word lies within two
    bits of both. Each such centre has at most 2,081 members; they are joined
    to their lowest.
    """
    bit = "if({0} = 64, 0L, shiftleft(1L, {0}))"
    at = members.select("fp", F.explode(F.expr("sequence(0, 64)")).alias("i")).select("fp", "i", F.explode(F.expr("sequence(i, 64)")).alias("j"))
    centres = at.where("i < j or i = 64").select(F.expr(f"fp ^ {bit.format('i')} ^ {bit.format('j')}").alias("centre"), "fp")
    stars = centres.groupBy("centre").agg(F.collect_set("fp").alias("fps")).where("size(fps) > 1")
    return stars.select(F.explode("fps").alias("u"), F.array_min("fps").alias("v")).where("u != v").distinct()


def links(distinct: DataFrame, max_bits: int = MAX_BITS, dense_key: int = DENSE_KEY) -> DataFrame:
    """Links (u, v) that connect all fingerprints within ``max_bits`` (up to 4).

    Fingerprints under an ordinary key are compared in a join. Under a key
    with more than ``dense_key`` fingerprints, they are linked through common
    centres, which gives the same components at a cost linear in their number.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys cover up to four differing bits")
    keyed = _keyed(distinct)
    if max_bits == 4:
        dense = keep(keyed.groupBy("key").count().where(F.col("count") > dense_key).select("key"), "simhash-dense-keys")
        crowded = keyed.join(dense, "key", "left_semi").select("fp").distinct()
        keyed = keyed.join(dense, "key", "left_anti")
    # Keys are many times the rows that Spark expects from the size of the fingerprints: never send them to the driver.
    x, y = keyed.hint("merge").alias("x"), keyed.alias("y")
    near = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.fp") > F.col("y.fp"))
        & _linked(F.col("x.fp"), F.col("y.fp"), F.col("x.key"), max_bits),
    ).select(F.col("x.fp").alias("u"), F.col("y.fp").alias("v"))
    return near.union(_through_centres(crowded)) if max_bits == 4 else near


def _rooted(distinct: DataFrame, max_bits: int, dense_key: int) -> DataFrame:
    """``distinct`` with the fingerprint that stands for each one's group as ``root``."""
    roots = components(links(distinct, max_bits, dense_key)).withColumnRenamed("node", "fp")
    return distinct.join(roots.hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, dense_key: int = DENSE_KEY
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or in steps.

    Returns (doc_id, fp, component_id) with one row per input row;
    ``component_id`` is the lowest doc_id of the group. Texts that are null,
    empty or without words have fingerprint 0 and are linked like any other.
    Repeated rows stay repeated; columns other than doc_id and text are not read.
    """
    marked = keep(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = keep(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    rooted = keep(_rooted(distinct, max_bits, dense_key), "simhash-rooted")
    # Written first, so that the skew join can split a group with very many fingerprints.
    lowest = keep(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "simhash-lowest")
    # Files of repeated fingerprints are small for their rows, so their size is no reason to send them to the driver.
    named = rooted.join(lowest.hint("merge"), "root").select("fp", "component_id")
    return marked.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of every near-duplicate group: the one with the lowest doc_id, then the lowest hash of its text.

    A row without a doc_id stands for its group only if no other row has one.
    Groups are told apart by their texts alone, so different texts all stay
    when their doc_id is null or shared.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    marked = keep(fingerprints(texts, shingle_words, "_text_hash"), "simhash-fingerprints")
    lowest = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "_text_hash")).alias("first")
    distinct = keep(marked.groupBy("fp").agg(lowest), "simhash-distinct")
    groups = _rooted(distinct, max_bits, DENSE_KEY).groupBy("root").agg(F.min("first").alias("first"))
    first = keep(groups.select("first.doc_id", "first._text_hash"), "simhash-first")
    # Packed, so that no column of the documents can clash with those added here.
    packed = docs.select(F.struct(*docs.columns).alias("_row"))
    hashed = packed.select("_row", F.col("_row.doc_id").alias("doc_id"), F.xxhash64("_row.text").alias("_text_hash"))
    same_row = hashed["doc_id"].eqNullSafe(first["doc_id"]) & (hashed["_text_hash"] == first["_text_hash"])
    copies = Window.partitionBy("doc_id", "_text_hash").orderBy("_text_hash")
    chosen = hashed.join(first, same_row, "left_semi").withColumn("_place", F.row_number().over(copies))
    return chosen.where("_place = 1").select("_row.*")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprint and lowest doc_id of the group."""
    groups = near_duplicates(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
