"""Aligned tokens against both tokenizers run on whole texts, every pair of tokens compared."""

import collections
import itertools
import random

import sentencepiece
from tokenizers import Tokenizer

from sensorlake.llm import alignment
from sensorlake.llm.bpe import byte_letters, default_vocabulary, read_vocabulary


def tokens(text: str, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> list[list[tuple[int, bytes]]]:
    back = {c: i for i, c in enumerate(byte_letters())}
    ours = [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    theirs = [
        (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    return [ours, theirs]


def every_link(texts: list) -> list[tuple]:
    a = Tokenizer.from_file(default_vocabulary())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=alignment.default_piece_model())
    rows, holders = [], collections.Counter()
    for text in texts:
        both = tokens(text or "", a, b)
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in both):
            rows.append(((0, 0, 0), [], ""))
            continue
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in both]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        sides = [[[i for (i, _), e in zip(side, end) if lo < e <= hi] for lo, hi in zip([0, *cuts], cuts)] for side, end in zip(both, ends)]
        links = [(x, y) for p, q in zip(*sides) for x in p for y in q]
        holders.update(set(links))
        listed = ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in zip(*sides))
        rows.append(((len(both[0]), len(both[1]), len(cuts)), links, listed))
    best = collections.defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [
        (i, *sizes, len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links), listed)
        for i, (sizes, links, listed) in enumerate(rows)
    ]


def test_alignment_equals_whole_texts(spark):
    rng = random.Random(12)
    letters = [*"aabcdeTh  \n\t'stre19é\x1c\x85　ß!?", "'ll", "   ", "🎉", "漢字", "<|endoftext|>", "<s>", "<0x0A>", " the", " and", "\r\n"]
    texts = [None, "", " ", "  two  spaces ", "▁ mark", "a\x00b", "z" * 3000, "漢" * 300, "same text", "same text"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, block int")
    found = alignment.align_tokens(docs.repartition(3), default_vocabulary(), alignment.default_piece_model())
    for got, want in zip(sorted(map(tuple, found.collect())), every_link(texts), strict=True):
        assert got == want, texts[want[0]]
    assert alignment.align_tokens(docs.limit(0), default_vocabulary(), alignment.default_piece_model()).count() == 0
    assert [r.n_a for r in alignment.align_tokens(docs.limit(2), default_vocabulary(), alignment.default_piece_model()).collect()] == [0, 0]


def test_files_hold_few_blocks(spark, monkeypatch):
    """A reader unpacks a file's rows together, so a task's memory must not grow with the blocks that one task writes."""
    kept = {}

    def keep(df, step, *limit):
        kept[step] = alignment_keep(df, step, *limit)
        return kept[step]

    alignment_keep = alignment.keep
    monkeypatch.setattr(alignment, "keep", keep)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(11)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        found = alignment.align_tokens(docs, default_vocabulary(), alignment.default_piece_model())
        assert found.count() == 11
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = kept["alignment-blocks"].groupBy("_metadata.file_path").count().collect()
    assert sorted(r["count"] for r in files) == [3, 4, 4]


def test_token_ids_alone_tell_where_tokens_end():
    """Asking the second tokenizer for spans costs more than encoding, so only ids are read."""
    with open(alignment.default_piece_model(), "rb") as file:
        aligner = alignment.Aligner(read_vocabulary(default_vocabulary()), file.read())
    tokenizer = aligner.b

    class OnlyIds:
        def encode(self, texts: list[str], num_threads: int) -> list[list[int]]:
            return tokenizer.encode(texts, num_threads=num_threads)

    aligner.b = OnlyIds()
    text = "漢字 and more, the end"
    _, n_a, n_b, n_groups, n_links, *_, listed = every_link([text])[0]
    found = aligner.block([text], str)
    assert [int(t[0]) for t in found["totals"]] == [n_a, n_b, n_groups, n_links]
    assert found["groups"] == [listed]
