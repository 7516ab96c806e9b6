"""Token ids in compressed files that give quick access to single documents.

Every document's ids are one zstandard frame, compressed with a dictionary
shared by all documents, so that short documents compress well on their own.
A row of the store is a block of consecutive documents:

=========  ==============  =================================================
column     type            meaning
=========  ==============  =================================================
part       int             number of the sorted run that the block belongs to
before     long            ids in that run before this block
dict_hash  string          SHA-256 of the dictionary that the frames need
width      int             bytes per id, little-endian (2 or 4)
doc_ids    array<long>     the documents, ascending
counts     array<long>     ids per document
offsets    array<long>     where each document's frame starts in ``frames``
frames     binary          the frames, one after another
=========  ==============  =================================================

``dictionary`` and ``runs`` (first id of every run) lie beside the blocks.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm.bpe import default_vocabulary, read_vocabulary
from sensorlake.llm.tables import documents, text_rows
from sensorlake.llm.words import LineEncoder, PieceIds
from sensorlake.session import output_dir

#: Encoded pieces that a worker remembers, about 250 MB. Half as many are soon full, and then common words are encoded again.
MOST_PIECES = 1_200_000
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on about this many documents, and on this many bytes of each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 16 << 10

BLOCK_SCHEMA = (
    "part int, before long, dict_hash string, width int, doc_ids array<long>, counts array<long>, offsets array<long>, frames binary"
)

_LOADED: dict[str, tuple[str, Callable[[list[str]], list[bytes]]]] = {}


def _encoder(vocabulary: str, end_id: int) -> tuple[str, Callable[[list[str]], list[bytes]]]:
    """The id type and an encoder that appends ``end_id`` to every text; kept between tasks."""
    key = f"{hashlib.sha256(vocabulary.encode()).hexdigest()}-{end_id}"
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        kind = "<u2" if max(tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4"
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        end = np.array([end_id], kind).tobytes()

        lines = LineEncoder(tokenizer, kind)
        known = PieceIds(lines.ids, MOST_PIECES)

        def encode(texts: list[str]) -> list[bytes]:
            # A special token may contain or join spaces, so such texts are encoded whole.
            odd = [any(s in t for s in special) for t in texts]
            whole = iter(lines.whole([t for t, o in zip(texts, odd) if o]))
            rest = iter(known.ids([t for t, o in zip(texts, odd) if not o]))
            return [next(whole if o else rest) + end for o in odd]

        _LOADED[key] = kind, encode
    return _LOADED[key]


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int) -> bytes:
    """A zstandard dictionary from the serialized ids of a bounded sample of documents.

    It affects only the size of the files. A corpus too small to train on gives
    its ids as they are, an empty one an empty dictionary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encode = _encoder(vocabulary, end_id)
        for _, texts in text_rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array([i[:SAMPLE_BYTES] for i in encode(texts)], pa.binary())], names=["ids"])

    every = max(1, docs.count())
    sample = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) < SAMPLE_DOCUMENTS)
    ids = [bytes(r.ids) for r in sample.mapInArrow(run, "ids binary").toLocalIterator()]
    ids.sort()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(ids)[:DICTIONARY_BYTES]


def write_store(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 0) -> None:
    """Encode every document, append ``end_id``, and write the store to ``path``.

    Documents are stored in ascending doc_id order; rows that share a doc_id
    stay separate, in the order of their text's hash. A null text counts as
    empty and holds the end id alone. An empty table gives a store without blocks.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    dictionary = train_dictionary(docs, vocabulary, end_id)
    dict_hash = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, dictionary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, dictionary = shared.value
        kind, encode = _encoder(vocabulary, end_id)
        width = np.dtype(kind).itemsize
        compress = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)).compress
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, counts, frames = [], [], []

        def block() -> pa.RecordBatch:
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])))[:-1].tolist()
            row = {
                "part": part, "before": before, "dict_hash": dict_hash, "width": width,
                "doc_ids": doc_ids, "counts": counts, "offsets": offsets, "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        size = 0
        for rows, texts in text_rows(batches):
            for doc_id, ids in zip(rows.column(0).to_pylist(), encode(texts)):
                doc_ids.append(doc_id)
                counts.append(len(ids) // width)
                frames.append(compress(ids))
                size += len(frames[-1]) + 24
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    doc_ids, counts, frames, size = [], [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.parquet(posixpath.join(path, "blocks"))
    spark.createDataFrame([(dict_hash, bytearray(dictionary))], "dict_hash string, bytes binary").coalesce(1).write.parquet(
        posixpath.join(path, "dictionary")
    )
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(posixpath.join(path, "blocks"))
    runs = blocks.groupBy("part").agg(
        F.min(F.col("doc_ids")[0]).alias("first_doc"),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"),
    )
    # One row per written file, so a single ordering is small at any corpus size.
    earlier = Window.orderBy("first_doc", "part").rowsBetween(Window.unboundedPreceding, -1)
    runs.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_id")).write.parquet(posixpath.join(path, "runs"))


_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("before", pa.int64()), ("dict_hash", pa.string()), ("width", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
    ]
)


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def read_store(spark: SparkSession, path: str, make: Callable, types: dict[str, pa.DataType], schema: str) -> DataFrame:
    """Rows (doc_id, start, *make(ids)) for every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` is an array of
    unsigned 32-bit integers. A filter on ``doc_ids`` skips blocks, and a frame
    is found by its offset, so one document costs one frame.
    """
    known = spark.read.parquet(posixpath.join(path, "dictionary")).first()
    shared = spark.sparkContext.broadcast((known.dict_hash, bytes(known.bytes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dict_hash, dictionary = shared.value
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for block in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                if block["dict_hash"] != dict_hash:
                    raise ValueError("the block was written with another dictionary")
                frames, ends = memoryview(block["frames"]), [*block["offsets"][1:], len(block["frames"])]
                start, rows = block["first_id"] + block["before"], []
                for doc_id, n, a, b in zip(block["doc_ids"], block["counts"], block["offsets"], ends):
                    ids = np.frombuffer(decompress(frames[a:b]), f"<u{block['width']}").astype("<u4")
                    rows.append((doc_id, start, *make(ids)))
                    start += n
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), *types.values()])]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", *types])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(posixpath.join(path, "blocks"))
    runs = spark.read.schema("part int, first_id long").parquet(posixpath.join(path, "runs"))
    return blocks.join(runs, "part").mapInArrow(run, f"doc_id long, start long, {schema}")


def token_store_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and list them from its files: first id, length and checksum."""
    path = output_dir(spark, "token-store")
    write_store(documents(spark, data_dir), path, default_vocabulary())

    def checksum(ids: np.ndarray) -> tuple[int, int]:
        return len(ids), zlib.crc32(ids.tobytes())

    return read_store(spark, path, checksum, {"n_tokens": pa.int64(), "ids_crc32": pa.int64()}, "n_tokens long, ids_crc32 long")
