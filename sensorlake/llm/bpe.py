"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many distinct words lie in one flat array. In each round every
word merges its lowest-ranked adjacent pair, wherever it occurs in the word;
ranks are found by binary search over the sorted pair keys. The vocabulary file
is the JSON format of the ``tokenizers`` library.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import documents, text_rows
from sensorlake.llm.words import PieceIds

VOCABULARY = "byte_bpe_50k.json"
NO_RANK = np.iinfo(np.int64).max
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary; small enough to ship to every task."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        ids = model["model"]["vocab"]
        letters = byte_letters()
        back = {c: b for b, c in enumerate(letters)}
        self.size = max([*ids.values(), *(t["id"] for t in model["added_tokens"])]) + 1
        self.token_bytes = [b""] * self.size
        for token, at in ids.items():
            self.token_bytes[at] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        for token, at in self.special.items():
            self.token_bytes[at] = token.encode()
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: PieceIds | None = None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and the number of ids of each (non-empty) word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), NO_RANK)
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            over = np.repeat(lowest == NO_RANK, sizes)
            if over.any():
                done.append((word[over], symbols[over]))
                going = ~over
                symbols, word, ranks = symbols[going], word[going], ranks[going]
                lowest, sizes = lowest[lowest != NO_RANK], sizes[lowest != NO_RANK]
                if not len(symbols):
                    break
            best = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping occurrences (a letter repeated), every other one merges, from the left.
            run = np.concatenate(([True], (best[1:] != best[:-1] + 1) | (word[best[1:]] != word[best[:-1]])))
            place = np.arange(len(best))
            best = best[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbols[best] = self.merged[ranks[best]]
            stay = np.ones(len(symbols), bool)
            stay[best + 1] = False
            moved = np.cumsum(stay) - 1
            symbols, word, ranks = symbols[stay], word[stay], ranks[stay]
            fresh = moved[best]
            fresh = np.unique(np.concatenate((fresh, fresh[fresh > 0] - 1)))
            ranks[fresh] = NO_RANK
            fresh = fresh[fresh < len(symbols) - 1]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            ranks[fresh] = self._ranks(symbols[fresh], symbols[fresh + 1])
        word = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        symbols = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def _encode_pieces(self, texts: list[str]) -> list[bytes]:
        """Ids of short texts without special tokens, as little-endian 32-bit integers."""
        cut = [WORDS.findall(t) for t in texts]
        words = [w.encode() for c in cut for w in c]
        ids, sizes = self.merge(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        flat = ids.astype("<u4").tobytes()
        word_ends = np.concatenate(([0], np.cumsum(sizes))) * 4
        ends = word_ends[np.cumsum([0, *map(len, cut)])].tolist()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; special tokens in a text count as such."""
        if self.known is None:
            self.known = PieceIds(self._encode_pieces)
        if not self.cut_special or not any(s in t for s in self.special for t in texts):
            return self.known.ids(texts)
        parts = [self.cut_special.split(t) for t in texts]
        plain = iter(self.known.ids([p for ps in parts for p in ps[::2]]))
        special = {s: np.array([i], "<u4").tobytes() for s, i in self.special.items()}
        return [b"".join(special[p] if k % 2 else next(plain) for k, p in enumerate(ps)) for ps in parts]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit ids; broken UTF-8 becomes U+FFFD."""
        token = self.token_bytes
        return b"".join([token[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


_LOADED: dict[str, ByteBpe] = {}


def loaded(vocabulary: str) -> ByteBpe:
    """One encoder per worker and vocabulary, kept between tasks."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(vocabulary)
    return _LOADED[key]


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids, exact) for every row: whole texts encoded, then decoded from the ids.

    ``ids`` holds little-endian unsigned 32-bit integers; ``exact`` tells
    whether they decode to the text. A null text counts as empty and gives no
    ids. Repeated rows stay; other columns are not read.
    """
    types = {"n_tokens": pa.int64(), "ids": pa.binary(), "exact": pa.bool_()}
    return _over_texts(
        docs, vocabulary_path, lambda text, ids, back: (len(ids) // 4, ids, text == back), types, "n_tokens long, ids binary, exact boolean"
    )


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row, as ``encode_documents`` but with digests."""

    def digest(text: str, ids: bytes, back: str) -> tuple:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back.encode()).hexdigest()

    types = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    return _over_texts(docs, vocabulary_path, digest, types, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _over_texts(docs: DataFrame, vocabulary_path: str, make, types: dict[str, pa.DataType], schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(shared.value)
        for part, texts in text_rows(batches):
            rows = [make(text, ids, bpe.decode(ids)) for text, ids in zip(texts, bpe.encode(texts))]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types.values())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *types])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, f"doc_id long, {schema}")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded again."""
    return round_trip_digests(documents(spark, data_dir), default_vocabulary())
