"""Operators on single texts against plain restatements, with odd rows built here."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import bpe, mixing, quality, repeats, secrets, token_store, toxicity, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, spans string"


def table(spark, texts, source=lambda i: "s"):
    return spark.createDataFrame([(i, t, "en", source(i), None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "é🎉 漢字  a   b \r\n c", "aaaaaaa" * 50, "it's <|endoftext|> here ", "word " * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(bpe.default_vocabulary())


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_bpe_equals_the_tokenizers_library(spark, tokenizer):
    rng = random.Random(1)
    letters = [*"aabcdeTh  \n\t'stre19é\x1c\x85　ß!?", "'ll", "   ", "🎉", "漢", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    rows = {r.doc_id: r for r in bpe.encode_documents(table(spark, texts), bpe.default_vocabulary()).collect()}
    for i, text in enumerate(texts):
        assert bytes(rows[i].ids) == ids_of(tokenizer, text).tobytes(), text
        assert rows[i].exact
    assert bpe.encode_documents(table(spark, ODD).limit(0), bpe.default_vocabulary()).count() == 0


def test_token_store_gives_back_ids_in_order(spark, tokenizer, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    token_store.write_store(table(spark, ODD).orderBy(F.desc("doc_id")), path, bpe.default_vocabulary(), end_id=0)
    read = token_store.read_store(spark, path, lambda ids: (zlib.crc32(ids.tobytes()),), {"crc": pa.int64()}, "crc long")
    start, expected = 0, []
    for i, text in enumerate(ODD):
        ids = np.append(ids_of(tokenizer, text), 0).astype("<u4")
        expected.append((i, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read.collect())) == expected


def test_words_share_calls_and_used_ones_are_not_encoded_again(tokenizer):
    calls = []

    class Counted:
        get_vocab_size, id_to_token = tokenizer.get_vocab_size, tokenizer.id_to_token

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = words.PieceIds(words.LineEncoder(Counted(), "<u4", words=50).ids, most=150)
    for start in (0, 90):  # the second text doesn't fit into the memory with the first
        text = " ".join(f"word{i},\nnext" for i in range(start, start + 100)) + "  two é "
        calls.clear()
        assert encoder.ids([text]) == [ids_of(tokenizer, text).tobytes()]
        assert len(calls) < 10
        assert start == 0 or not any("word95," in c for c in calls)


@pytest.mark.parametrize("crowded", [5000, 2])
def test_repeats_equal_counting_every_window(spark, crowded):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdé ", k=900))
    texts = [*ODD, passage, passage[100:700] + "x" * 10, "y" + passage[300:], "z" * 399, passage[:450] + passage[500:]]
    texts += ["".join(rng.choices("abc", k=300)) + passage[200:640] + "".join(rng.choices("abc", k=300)) for _ in range(6)]
    data, width = [(t or "").encode() for t in texts], repeats.WIDTH
    seen = collections.Counter(t[i : i + width] for t in data for i in range(len(t) - width + 1))
    expected = []
    for i, t in enumerate(data):
        covered = np.zeros(len(t), bool)
        for at in range(len(t) - width + 1):
            if seen[t[at : at + width]] > 1:
                covered[at : at + width] = True
        expected.append((i, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~covered])).hexdigest()))
    left = repeats.remove_repeats(
        table(spark, texts), lambda t, s: (hashlib.sha256(repeats.kept_bytes(t, s)).hexdigest(),), {"kept": pa.string()}, "kept string", crowded
    )
    assert sorted(map(tuple, left.collect())) == expected


def test_secrets_and_their_owners(spark):
    # All credentials here are made up for the test.
    copied, own = "AKIA" + "EXAMPLEEXAMPLE00", "AKIA" + "Q7W8E9R0T1Y2U3I4"
    texts = [f"é🎉 key {copied}", f"{copied} and {own}", f"see {copied}", None, "", "secret=token:abcdefg password : 'hunter22'", "pwd=correcthorse1"]
    docs = table(spark, texts, source=lambda i: None if i == 0 else f"s{i}")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert [(s.start, s.end, s.live) for s in found[1]] == [(0, 20, False), (25, 45, True)]
    assert [(s.start, s.end) for s in found[0]] == [(7, 27)]
    assert found[3] == found[4] == []
    assert [(s.kind, s.start) for s in found[5]] == [(0, 21)]
    assert [s.kind for s in found[6]] == [3]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, F.col("source"), F.col("source")).collect()}
    assert clean[1] == f"{copied} and [SECRET]" and clean[3] is None and clean[0] == texts[0]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(3)
    texts = ["w " * rng.randint(0, 60) for _ in range(900)] + [None, ""]
    docs = table(spark, texts, source=lambda i: None if i % 50 == 0 else "big" if i % 3 else f"s{i % 4}")
    rows = mixing.mix(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), own=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by["own"]).all() and (by["target"] <= 3 * by["own"]).all()
    assert abs(by["target"].sum() - by["own"].sum()) < 1e-6 * by["own"].sum()
    assert ((by["taken"] - by["target"]).abs() <= 31).all()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    again = mixing.mix(docs.repartition(7)).toPandas()
    assert sorted(zip(rows.doc_id, rows.taken)) == sorted(zip(again.doc_id, again.taken))
    assert mixing.mixed_documents(docs).count() == int((rows["taken"] / rows["size"].where(rows["size"] > 0)).sum())


def test_mix_takes_documents_without_ids_like_others(spark):
    texts = [f"w{i} " + "w " * 19 for i in range(1200)]
    docs = table(spark, texts, source=lambda i: f"s{i % 3}").withColumn("doc_id", F.expr("if(doc_id % 2 = 0, doc_id, null)"))
    rows = mixing.mix(docs).toPandas()
    mixed = mixing.mixed_documents(docs).toPandas()
    assert len(mixed) == (rows["taken"] / rows["size"]).sum()
    small = mixed[mixed.source == "s0"]  # half of this source's documents fit
    assert 0.4 < small.doc_id.isna().mean() < 0.6


def test_quality_counts_and_outliers(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ab cd efg hijk lmnop".split()) + str(rng.random())[2:5] for _ in range(rng.randint(60, 300))) for _ in range(300)]
    texts += ["# ".join(texts[0].split()), "same line\n" * 60, None, ""]
    rows = {r.doc_id: r for r in quality.rate_quality(table(spark, texts)).collect()}
    assert all(rows[i].kept for i in range(300))
    assert not rows[300].kept and not rows[300].base_failed
    assert rows[301].base_failed and rows[301].n_dup_lines == 59 and rows[301].n_repeat_words == 120
    assert rows[302].n_words == rows[303].n_words == 0 and rows[302].base_failed
    words = re.findall(r"[^\x20\x09-\x0D]+", texts[5])
    assert (rows[5].n_words, rows[5].word_chars) == (len(words), sum(map(len, words)))


def test_many_repeated_words_alone_reject_a_text(spark):
    texts = [" ".join(f"w{i:03}{j:03}" for j in range(150 + i % 100)) for i in range(200)]
    passage = " ".join(f"p{j:06}" for j in range(45))
    texts.append(" ".join([passage, *(f"q{j:06}" for j in range(110)), passage]))
    rows = {r.doc_id: r for r in quality.rate_quality(table(spark, texts)).collect()}
    assert rows[200].n_repeat_words == 90 and not rows[200].base_failed
    assert [i for i, r in rows.items() if not r.kept] == [200]


def test_texts_of_rare_languages_are_judged(spark):
    texts = [" ".join(f"w{i:03}{j:03}" for j in range(150 + i % 100)) for i in range(200)]
    texts += [" ".join(f"{'longer' * 3}{i}{j:03}" for j in range(100)) for i in range(5)]
    texts.append(texts[-1].replace(" ", " # "))
    docs = table(spark, texts).withColumn("lang", F.expr("if(doc_id < 200, 'en', 'xx')"))
    few = quality.rate_quality(docs.where("lang = 'xx'")).where("not kept").collect()
    assert [r.doc_id for r in few] == [r.doc_id for r in quality.rate_quality(docs).where("not kept").collect()] == [205]


def test_toxicity_on_held_out_documents(spark, data_root):
    found = toxicity.toxicity_scores(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).where("toxic is not null")
    rows = found.join(labels, "doc_id").where("held_out").toPandas()
    hit = ((rows.toxic == 1) & (rows.predicted == 1)).sum()
    assert hit / (rows.toxic == 1).sum() > 0.75 and hit / (rows.predicted == 1).sum() > 0.85


def test_toxicity_without_examples(spark):
    docs = table(spark, ODD)
    classifier = toxicity.train(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert toxicity.without_toxic(docs, classifier).count() == len(ODD)
