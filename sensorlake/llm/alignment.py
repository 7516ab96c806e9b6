"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut a text into tokens. Where a token of each ends at the same
byte, the text falls into groups, and the tokens of a group are linked. The
tokens' decoded bytes must give the text again, so their lengths tell where each
token ends, also where tokens share a character. The first tokenizer is
byte-level BPE in the format of the ``tokenizers`` library, the second a
``sentencepiece`` model.

How many documents link a pair of ids shows which id of the other vocabulary an
id corresponds to. Documents are handled in blocks of a few megabytes: only a
block's distinct pairs are shuffled to be counted, and only their counts return.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sensorlake.llm.bpe import byte_letters, default_vocabulary, read_vocabulary
from sensorlake.llm.tables import documents, keep, text_rows

PIECE_MODEL = "piece_bpe_32k.model"
#: Aligned pieces that a worker remembers.
MOST_PIECES = 400_000
#: Blocks have hundreds of thousands of links, so few go into one file.
BLOCKS_A_FILE = 4
#: Both tokenizers start a token at a space between something else and a character that isn't white space.
_CUT = re.compile(r"(?<=[^ ]) (?=[^\s\x1c-\x1f\x85])")
_SPACE_IN_RUN = re.compile(r"^ | (?=[\s\x1c-\x1f\x85]|$)")

BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, totals array<array<long>>, groups array<string>, "
    "pairs array<long>, holders array<int>, sizes array<int>, at array<int>, times array<int>"
)
TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


def default_piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _distinct(group: np.ndarray, ids: np.ndarray, n_groups: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group with their counts, and where each group's begin and how many it has."""
    keys, counts = np.unique(group * size + ids, return_counts=True)
    held = np.bincount(keys // size, minlength=n_groups)
    return keys % size, counts, np.cumsum(held) - held, held


def _spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The places ``first``, ``first + 1``, ... of every entry, ``n`` each."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(int(n.sum()))


class Aligner:
    """The two tokenizers, and the pieces of text they have aligned so far.

    Pieces are numbered; ``totals`` holds their tokens of either kind, groups,
    links and distinct id pairs, or -1 first where a tokenizer doesn't keep all bytes. Links are id
    pairs with counts, so a long group costs its distinct ids, not all pairs.
    """

    def __init__(self, vocabulary: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(vocabulary)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        back = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self.b = SentencePieceProcessor(model_proto=model)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.a_lengths, self.b_lengths = (np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.totals = np.zeros((0, len(TOTALS) + 1), np.int64)
        self.pairs, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _aligned(self, pieces: list[str], a_list: list[int], b_list: list[int]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray] | None:
        """Totals, groups and links of pieces that were encoded as one text; None if a tokenizer changed it."""
        encoded = [p.encode() for p in pieces]
        whole = b" " + b" ".join(encoded)
        if b"".join([self.a_bytes[i] for i in a_list]) != whole or b"".join([self.b_bytes[i] for i in b_list]) != whole:
            return None
        a_ids, b_ids = np.array(a_list), np.array(b_list)
        a_ends, b_ends = np.cumsum(self.a_lengths[a_ids]), np.cumsum(self.b_lengths[b_ids])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        n_groups = int(a_last.sum())
        piece_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(pieces)) + 1)
        piece = np.searchsorted(piece_ends, a_ends[a_last])  # of each group
        in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        x, x_counts, x_first, x_held = _distinct(a_group, a_ids, n_groups, len(self.a_bytes))
        y, y_counts, y_first, y_held = _distinct(b_group, b_ids, n_groups, len(self.b_bytes))
        left = _spread(x_first, x_held)
        partners = np.repeat(y_held, x_held)
        right = _spread(np.repeat(y_first, x_held), partners)
        left = np.repeat(left, partners)
        owner = np.repeat(piece, x_held * y_held)
        n_pairs = len(self.a_bytes) * len(self.b_bytes)
        keys, of = np.unique(owner * n_pairs + x[left] * len(self.b_bytes) + y[right], return_inverse=True)
        counts = np.bincount(of, x_counts[left] * y_counts[right], len(keys)).astype(np.int64)

        shown = np.empty(len(a_ids) + len(b_ids), object)
        shown[np.arange(len(a_ids)) + (np.cumsum(in_b) - in_b)[a_group]] = [f"{i}{'|' if e else ','}" for i, e in zip(a_list, a_last.tolist())]
        shown[np.arange(len(b_ids)) + np.cumsum(in_a)[b_group]] = [f"{i}{';' if e else ','}" for i, e in zip(b_list, b_last.tolist())]
        tokens = [np.bincount(piece, w, len(pieces)).astype(np.int64) for w in (in_a, in_b, np.ones(n_groups), in_a * in_b)]
        cuts = np.append(0, np.cumsum(tokens[0] + tokens[1])).tolist()
        shown = shown.tolist()
        groups = ["".join(shown[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]
        links = np.bincount(keys // n_pairs, minlength=len(pieces))
        return np.stack([*tokens, links], 1), groups, keys % n_pairs, counts

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces, put together to long texts where they stay tokens of their own."""
        plain = [p for p in pieces if p and not p[0].isspace() and not p[-1].isspace()]
        others = [[p] for p in pieces if not p or p[0].isspace() or p[-1].isspace()]
        texts = [plain[i : i + 2000] for i in range(0, len(plain), 2000)] + others
        added = [[self.totals], [self.pairs], [self.counts]]
        while texts:
            part, texts = texts[:50], texts[50:]
            joined = [" ".join(t) for t in part]
            encoded = self.a.encode_batch_fast([" " + t for t in joined], add_special_tokens=False)
            for t, a, b in zip(part, encoded, self.b.encode(joined, num_threads=1)):
                result = self._aligned(t, a.ids, b) if t != [""] else None
                if result is None and len(t) > 1:  # find the pieces that don't survive
                    texts += [t[: len(t) // 2], t[len(t) // 2 :]]
                    continue
                totals, groups, pairs, counts = result or (np.array([[-1, 0, 0, 0, 0]]), [""], *[np.zeros(0, np.int64)] * 2)
                self.known.update(zip(t, range(len(self.groups), len(self.groups) + len(t))))
                self.groups += groups
                for to, new in zip(added, (totals, pairs, counts)):
                    to.append(new)
        self.totals, self.pairs, self.counts = map(np.concatenate, added)

    def block(self, texts: list[str], describe: Callable[[str], str]) -> dict[str, object]:
        """Totals and groups of each text, the block's distinct id pairs, and which of them each text links how often."""
        cut = [(_CUT.split(t) if _SPACE_IN_RUN.search(t) else t.split(" ")) if t else [] for t in texts]
        wanted = set(chain.from_iterable(cut))
        new = [p for p in wanted if p not in self.known]
        if len(self.known) + len(new) > MOST_PIECES and self.known:
            self.forget()
            new = list(wanted)
        self.learn(new)
        sizes = np.array(list(map(len, cut)))
        held = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(texts)), sizes)
        whole = sizes > 0
        whole[owner[self.totals[held, 0] < 0]] = False
        held, owner = held[whole[owner]], owner[whole[owner]]
        ends = np.cumsum(sizes * whole).tolist()
        shown = list(map(self.groups.__getitem__, held.tolist()))
        n = self.totals[held, 4]
        places = _spread((np.cumsum(self.totals[:, 4]) - self.totals[:, 4])[held], n)
        pairs, pair = np.unique(self.pairs[places], return_inverse=True)
        links, of = np.unique(np.repeat(owner, n) * len(pairs) + pair, return_inverse=True)
        at, document = links % max(len(pairs), 1), links // max(len(pairs), 1)
        return {
            "totals": [np.bincount(owner, self.totals[held, k], len(texts)).astype(np.int64) for k in range(len(TOTALS))],
            "groups": [describe(";".join(shown[i:j])) if j > i else "" for i, j in zip([0, *ends], ends)],
            "pairs": pairs,
            "holders": np.bincount(at, minlength=len(pairs)),
            "sizes": np.bincount(document, minlength=len(texts)),
            "at": at,
            "times": np.bincount(of, self.counts[places], len(links)).astype(np.int64),
        }


_LOADED: dict[str, Aligner] = {}


def loaded(vocabulary: str, model: bytes) -> Aligner:
    """One aligner per worker and pair of tokenizers, kept between tasks."""
    key = hashlib.sha256(vocabulary.encode() + model).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Aligner(vocabulary, model)
    return _LOADED[key]


def linked_blocks(docs: DataFrame, vocabulary: str, model: bytes, describe: Callable[[str], str]) -> DataFrame:
    """Blocks of documents with their totals, described groups, and links as ``Aligner.block`` gives them."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(*shared.value)
        block = TaskContext.get().partitionId() << 33
        for part, texts in text_rows(batches):
            row = aligner.block(texts, describe) | {"block": block, "doc_ids": part.column(0)}
            yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in _ARROW], schema=_ARROW)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCK_SCHEMA)


_INTS, _LONGS = pa.list_(pa.int32()), pa.list_(pa.int64())
_ARROW = pa.schema(
    [
        ("block", pa.int64()), ("doc_ids", _LONGS), ("totals", pa.list_(_LONGS)), ("groups", pa.list_(pa.string())),
        ("pairs", _LONGS), ("holders", _INTS), ("sizes", _INTS), ("at", _INTS), ("times", _INTS),
    ]
)


def pair_counts(blocks: DataFrame, n_b: int) -> DataFrame:
    """(pair, n_documents, best) for every linked pair ``a * n_b + b``; ``best`` marks the most frequent of ``a``."""
    held = blocks.select(F.inline(F.arrays_zip("pairs", "holders")))
    counts = keep(held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("holders").alias("n_documents")), "alignment-counts")
    a = F.floor(F.col("pair") / n_b).alias("a")
    # One row per id of the first vocabulary at most.
    highest = F.broadcast(counts.groupBy(a).agg(F.max("n_documents").alias("highest")))
    rated = counts.withColumn("a", a).join(highest, "a")
    return rated.select("pair", "n_documents", (F.col("n_documents") == F.col("highest")).alias("best"))


def align_tokens(
    docs: DataFrame, vocabulary_path: str, model_path: str, describe: Callable[[str], str] = str
) -> DataFrame:
    """How the two tokenizers' tokens of every document correspond.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)
    with one row per input row. A link is a pair of tokens in one group; its
    count is the number of documents that link its two ids. ``n_best`` is the
    number of links whose count is the highest of their first id, ``count_sum``
    the sum of all links' counts. ``groups`` is what ``describe`` makes of the
    groups, written ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that
    a tokenizer can't give back byte by byte, have no tokens, zeros, and '' as
    groups. Repeated rows stay and count as documents of their own; columns
    other than doc_id and text are not read.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    with open(model_path, "rb") as file:
        model = file.read()
    n_b = SentencePieceProcessor(model_proto=model).get_piece_size()
    blocks = keep(linked_blocks(docs, vocabulary, model, describe), "alignment-blocks", BLOCKS_A_FILE)
    rated = keep(pair_counts(blocks, n_b), "alignment-rated")
    held = blocks.select("block", F.posexplode("pairs").alias("place", "pair"))
    rates = F.array_sort(F.collect_list(F.struct("place", "n_documents", "best")))
    rates = held.join(rated, "pair").groupBy("block").agg(rates.alias("rates"))
    joined = blocks.join(rates, "block", "left").select(
        "doc_ids", "totals", "groups", "sizes", "at", "times", F.col("rates.n_documents").alias("counts"), F.col("rates.best").alias("best")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                doc_ids, totals, groups, *links = (column[k].values for column in batch.columns)
                sizes, at, times, counts, best = (np.zeros(0, np.int64) if c is None else c.to_numpy(zero_copy_only=False) for c in links)
                owner = np.repeat(np.arange(len(doc_ids)), sizes)
                sums = [np.bincount(owner, times * rate[at], len(doc_ids)) for rate in (best, counts)] if len(at) else [np.zeros(len(doc_ids))] * 2
                totals = totals.flatten().to_numpy().reshape(len(TOTALS), -1)
                numbers = [pa.array(c.astype(np.int64)) for c in (*totals, *sums)]
                yield pa.RecordBatch.from_arrays([doc_ids, *numbers, groups], names=["doc_id", *TOTALS, "n_best", "count_sum", "groups"])

    return joined.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in (*TOTALS, "n_best", "count_sum")) + ", groups string")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correspondence of two public tokenizers over all documents, groups as their SHA-256."""
    found = align_tokens(
        documents(spark, data_dir), default_vocabulary(), default_piece_model(), lambda groups: hashlib.sha256(groups.encode()).hexdigest()
    )
    return found.withColumnRenamed("groups", "groups_sha256")
