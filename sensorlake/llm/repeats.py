"""Removing passages that occur more than once in the corpus.

Every byte covered by a string of ``WIDTH`` bytes that also starts elsewhere is
removed. Each such string (a window) is filed under an anchor: its piece of
``GRAM`` bytes with the lowest hash. Equal windows have equal anchors, so:

1. Runs of neighbouring windows with one anchor are hashed whole. Where two
   runs are equal, all their windows are repeated. This settles the inside of
   shared passages, however many documents hold them.
2. Different runs under one anchor may still share windows, at the ends of a
   shared passage. Every window holds one of four pieces of ``INNER`` bytes that
   lie around its anchor, so runs that share none of theirs are done. The texts
   of the others are put into shards by anchor; each shard gets a suffix array
   (Larsson-Sadakane refinement) and common prefixes (Kasai), which show the
   repeated windows.
3. The runs of a crowded anchor are spread over several shards. A window that
   stands alone in its own shard is matched with the others by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import documents, keep, text_rows

WIDTH = 400
GRAM = 64
#: Steps by which the pieces around an anchor lie apart, and their length.
STEP = (WIDTH - GRAM) // 4
INNER = WIDTH - STEP
#: Bytes of text in one suffix array.
SHARD_BYTES = 2 << 20
#: Runs under one anchor that one shard takes; more are spread over several.
CROWDED = 5000
#: Longer texts are searched for anchors in pieces that overlap by a window.
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive bytes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + 1) * _powers(_BASE, len(data)), dtype=np.uint64)))
    mixed = (sums[width:] - sums[:-width]) * _powers(_INVERSE, len(data) - width + 1)
    mixed ^= mixed >> 32
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> 32


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def window_runs(text: bytes) -> list[tuple[int, int, int, int, list[int]]]:
    """(anchor, run hash, start, end, inner hashes) of all runs of windows; the end is that of the last window.

    The inner hashes are those of the up to four pieces around the anchor that
    lie in the run. A text shorter than a window has no runs.
    """
    out = []
    for begin in range(0, max(len(text) - WIDTH + 1, 0), PIECE):
        piece = text[begin : begin + PIECE + WIDTH - 1]
        grams = rolling_hashes(np.frombuffer(piece, np.uint8), GRAM)
        place = np.arange(len(grams), dtype=np.uint64)
        low = sliding_minimum(grams >> np.uint64(24) << np.uint64(24) | place, WIDTH - GRAM + 1)
        starts = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
        ends = np.append(starts[1:], len(low)) + WIDTH - 1
        places = (low[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
        anchors = grams[places].view(np.int64)
        wide = rolling_hashes(np.frombuffer(piece, np.uint8), INNER)
        at = places[:, None] - STEP * np.arange(4)
        inside = (at >= starts[:, None]) & (at + INNER <= ends[:, None])
        # 30 bits of the hash and the number of the piece.
        inner = (wide[np.where(inside, at, 0)] >> np.uint64(34) << np.uint64(2) | np.arange(4, dtype=np.uint64)).astype(np.uint32).view(np.int32)
        for anchor, a, b, hashes, held in zip(anchors.tolist(), starts.tolist(), ends.tolist(), inner.tolist(), inside.tolist()):
            whole = xxhash.xxh3_64_intdigest(piece[a:b])
            out.append((anchor, whole - (1 << 64) if whole >> 63 else whole, begin + a, begin + b, list(compress(hashes, held))))
    return out


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` (not negative) in ascending order, ties as given, and the keys in that order.

    Key and place are sorted as one number where that fits into 63 bits, which
    is many times faster than sorting places by their keys.
    """
    n = len(keys)
    if n and int(keys.max()) < (1 << 63) // n - 1:
        keys, order = np.divmod(np.sort(keys * n + np.arange(n)), n)
        return order, keys
    order = np.argsort(keys, kind="stable")
    return order, keys[order]


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted values, where the run of equal ones around each begins, and whether there are others in it."""
    like_before = np.concatenate(([False], values[1:] == values[:-1]))
    start = np.maximum.accumulate(np.where(like_before, 0, np.arange(len(values))))
    return start, like_before | np.append(like_before[1:], False)


def suffix_order(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All places sorted by what follows them in their text; ``left`` is how much that is.

    A place's rank is where its group of equal beginnings starts in the order.
    Each pass refines the groups by the ranks of what follows, twice as far as
    before; a place that stands alone keeps its rank and is not sorted again.
    Where a text ends, it sorts first; equal ends stay in their given order.
    """
    n = len(data)
    letters = np.cumsum(np.bincount(data, minlength=256) > 0)
    base = int(letters[-1]) + 1
    known = max(1, int(np.log(2.0**62 / n) / np.log(base)))  # letters that one sortable number holds
    codes, first = letters[data], np.zeros(n, np.int64)
    for i in range(known):
        letter = np.zeros(n, np.int64)
        letter[: max(n - i, 0)] = codes[i:]
        first = first * base + np.where(left > i, letter, 0)
    places, first = _sorted(first)
    ranks, (start, shared) = np.empty(n, np.int64), _groups(first)
    ranks[places] = start
    places = places[shared]
    places = places[left[places] >= known]
    while len(places):
        old = ranks[places]
        old_start, _ = _groups(old)
        group = np.cumsum(old_start == np.arange(len(places))) - 1
        ended = left[places] <= known
        order, keys = _sorted(group * (n + 1) + np.where(ended, 0, ranks[np.where(ended, 0, places + known)] + 1))
        places, ended, (start, shared) = places[order], ended[order], _groups(keys)
        # Sorting happens inside the old groups, so their own starts stay where they are.
        ranks[places] = old + start - old_start
        places = places[shared & ~ended]
        known *= 2
    return _sorted(ranks)[0]


def _eight_bytes(data: np.ndarray, beyond: int) -> np.ndarray:
    """At every place, the next eight bytes as one little-endian number; zeros follow the data."""
    padded = np.concatenate((data, np.zeros(beyond + 16 - len(data) % 8, np.uint8)))
    words = np.empty(len(padded) - 8, np.uint64)
    for i in range(8):
        words[i::8] = padded[i : i + (len(padded) - 8 - i + 7) // 8 * 8].view("<u8")
    return words


def common_prefixes(data: np.ndarray, left: np.ndarray, starts: np.ndarray, order: np.ndarray, most: int = WIDTH) -> np.ndarray:
    """For every place in ``order``, the bytes it shares with the place before it, up to ``most``.

    Walks through all texts side by side: going one place on in a text, the
    shared length falls by one at most, so only what is new is compared, eight
    bytes at a time.
    """
    words = _eight_bytes(data, most)
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(data), np.int64)
    here, held = starts, np.zeros(len(starts), np.int64)
    while len(here):
        other = before[here]
        limit = np.where(other < 0, 0, np.minimum(np.minimum(left[here], left[other]), most))
        length = np.minimum(np.maximum(held - 1, 0), limit)
        going = np.flatnonzero(length < limit)
        while len(going):
            reached = length[going]
            differ = words[here[going] + reached] ^ words[other[going] + reached]
            # The zero bits below the lowest one that differs; 64 if none does.
            length[going] = reached = reached + (np.bitwise_count(~differ & (differ - 1)) >> 3)
            going = going[(differ == 0) & (reached < limit[going])]
        held = shared[here] = np.minimum(length, limit)
        on = left[here] > 1
        here, held = here[on] + 1, held[on]
    return shared[order]


def repeated_windows(texts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """For each text, which of its windows also start elsewhere in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    repeated = np.zeros(len(data), bool)
    if len(data):
        left = np.repeat(starts + sizes, sizes) - np.arange(len(data))
        order = suffix_order(data, left)
        like_before = common_prefixes(data, left, starts[sizes > 0], order, width) >= width
        repeated[order] = like_before | np.append(like_before[1:], False)
    return [repeated[a : a + max(n - width + 1, 0)] for a, n in zip(starts.tolist(), sizes.tolist())]


def spans_of(windows: np.ndarray, width: int = WIDTH) -> list[tuple[int, int]]:
    """Byte spans covered by the marked windows."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], windows.astype(np.int8), [0]))))
    return [(a, b + width - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


DOC = ["doc_id", "text_hash"]
_RUNS = "doc_id long, text_hash long, anchor long, run long, start int, end int, inner array<int>"
_FOUND = "doc_id long, text_hash long, anchor long, digest long, start int, end int"


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in text_rows(batches):
        runs = [window_runs(t.encode()) for t in texts]
        row = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
        columns = list(zip(*(r for rs in runs for r in rs))) or [()] * 5
        fixed = [part.column(0).take(pa.array(row)), part.column(2).take(pa.array(row))]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays(
            [*fixed, *(pa.array(c, t) for c, t in zip(columns, types))], names=[*DOC, "anchor", "run", "start", "end", "inner"]
        )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over consecutive shards of rows (doc_id, text_hash, anchor, part, parts, settled, start, bytes).

    Gives the repeated spans of each run (without a digest) and, for anchors in
    several shards, one row for every different window that stands alone, plus
    one without a document for every window that does not.
    """

    def search(rows: list[tuple]) -> pa.RecordBatch:
        out = []
        for (doc_id, text_hash, anchor, _, parts, settled, start, text), windows in zip(rows, repeated_windows([r[-1] for r in rows])):
            if not settled:
                out += [(doc_id, text_hash, anchor, None, start + a, start + b) for a, b in spans_of(windows)]
            if parts > 1:
                digests = rolling_hashes(np.frombuffer(text, np.uint8), WIDTH).view(np.int64).tolist()
                for at, (digest, known) in enumerate(zip(digests, (windows | settled).tolist())):
                    own = (None, None) if known else (doc_id, text_hash)
                    out.append((*own, anchor, digest, start + at, start + at + WIDTH))
        types = [pa.int64()] * 4 + [pa.int32()] * 2
        columns = zip(*out) if out else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*DOC, "anchor", "digest", "start", "end"])

    shard: list[tuple] = []
    size, last = 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[2:4] != last:
                yield search(shard)
                shard, size = [], 0
            shard.append(row)
            size, last = size + len(row[-1]), row[2:4]
    if shard:
        yield search(shard)


def repeated_spans(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, text_hash, spans) of all documents with bytes to remove; spans can overlap."""
    texts = docs.select("doc_id", F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    runs = keep(texts.mapInArrow(_find_runs, _RUNS), "repeats-runs")
    # Counts are written before they are joined back, so that the skew join can split a common anchor.
    often = keep(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats-often")
    shared = keep(runs.join(often, "anchor", "left_semi"), "repeats-shared")
    first = F.min(F.struct(*DOC, "start", "end", "inner")).alias("first")
    different = keep(shared.groupBy("anchor", "run").agg(F.count("*").alias("n"), first), "repeats-different")
    whole = shared.join(different.where("n > 1").select("anchor", "run"), ["anchor", "run"], "left_semi").select(*DOC, "start", "end")

    inner = different.select("anchor", "run", F.explode("first.inner").alias("inner"))
    met = inner.groupBy("anchor", "inner").count().where("count > 1").select("anchor", "inner")
    meeting = inner.join(met, ["anchor", "inner"], "left_semi").select("anchor", "run").distinct()
    candidates = keep(different.join(meeting, ["anchor", "run"], "left_semi"), "repeats-candidates")
    mixed = keep(candidates.groupBy("anchor").agg(F.count("*").alias("runs")), "repeats-mixed")
    parts = F.ceil(F.col("runs") / crowded).cast("int")
    open_runs = candidates.join(mixed, "anchor").withColumn("parts", parts)
    wanted = open_runs.groupBy("first.doc_id", "first.text_hash").agg(
        F.collect_list(
            F.struct(
                "anchor",
                F.pmod(F.xxhash64("run"), F.col("parts")).cast("int").alias("part"),
                "parts",
                (F.col("n") > 1).alias("settled"),
                F.col("first.start").alias("start"),
                F.col("first.end").alias("end"),
            )
        ).alias("runs")
    )
    # Rows that repeat a doc_id and text would bring their runs twice.
    cut = texts.join(wanted, _same_doc(texts, wanted)).drop(*(wanted[c] for c in DOC))
    cut = cut.select(*DOC, F.encode("text", "UTF-8").alias("bytes"), F.explode("runs").alias("r"))
    pieces = cut.select(*DOC, "r.anchor", "r.part", "r.parts", "r.settled", "r.start", F.expr("substring(bytes, r.start + 1, r.end - r.start)").alias("bytes"))
    shards = pieces.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    found = keep(shards.mapInArrow(_search_shards, _FOUND), "repeats-found")

    alone = found.where("digest is not null")
    across = alone.groupBy("anchor", "digest").count().where("count > 1").select("anchor", "digest")
    merged = alone.where("text_hash is not null").join(across, ["anchor", "digest"], "left_semi")
    spans = whole.union(found.where("digest is null").select(*DOC, "start", "end")).union(merged.select(*DOC, "start", "end"))
    return spans.groupBy(*DOC).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _same_doc(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def remove_repeats(docs: DataFrame, make, types: dict[str, pa.DataType], schema: str, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, *make(text, spans)) for every row, ``text`` being UTF-8 bytes.

    ``spans`` are the maximal spans to remove, in order. Null texts count as
    empty; texts shorter than a window never lose anything. A row that repeats
    another one is a second place where its strings start.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            rows = []
            for text, spans in zip(texts, part.column(2).to_pylist()):
                joined: list[list[int]] = []
                for s in spans or ():
                    if joined and s["start"] <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], s["end"])
                    else:
                        joined.append([s["start"], s["end"]])
                rows.append(make(text.encode(), joined))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types.values())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *types])

    spans = keep(repeated_spans(docs, crowded), "repeats-spans")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    marked = texts.join(spans, _same_doc(texts, spans), "left").select(texts["doc_id"], "text", "spans")
    return marked.mapInArrow(run, f"doc_id long, {schema}")


def kept_bytes(text: bytes, spans: list[list[int]]) -> bytes:
    ends = [0, *(b for _, b in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(text)]))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages does to every document, and a digest of what is left."""

    def digest(text: bytes, spans: list[list[int]]) -> tuple:
        left = kept_bytes(text, spans)
        return len(text), len(text) - len(left), len(spans), hashlib.sha256(left).hexdigest()

    types = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return remove_repeats(documents(spark, data_dir), digest, types, schema)
