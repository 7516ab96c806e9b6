"""Columns of the documents that bear the names of helper columns come through unharmed."""

from sensorlake.llm import mixing, simhash, toxicity

EXTRA = "toxic string, text_hash string, _text_hash string, _times string, words string"


def test_extra_columns_are_kept(spark):
    texts = [" ".join(f"{i}w{j}" for j in range(60)) for i in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", "a", "b", "c", "d", "e") for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {EXTRA}")
    left = simhash.one_per_group(docs)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == rows[:-1]
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} <= set(rows) and mixed.count() > 20
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(20)], "doc_id long, toxic int")
    clean = toxicity.without_toxic(docs, toxicity.train(docs, labels))
    assert clean.columns == docs.columns
