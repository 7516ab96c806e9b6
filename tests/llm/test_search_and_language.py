"""Neighbour search against all distances; page languages from made-up pages."""

import random

from sensorlake.llm import hamming, language


def test_neighbours_equal_all_distances(spark):
    rng = random.Random(7)
    codes = {i: [rng.getrandbits(16), rng.getrandbits(16)] for i in range(120)}
    codes |= {i: codes[0] for i in range(120, 150)}  # one code held by many rows
    table = spark.createDataFrame(list(codes.items()), "id long, code array<int>")
    found = hamming.top_k(table, table.where("id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    for query in (0, 50, 100):
        apart = sorted((sum((a ^ b).bit_count() for a, b in zip(codes[query], c)), i) for i, c in codes.items() if i != query)
        assert [(r.distance, r.neighbour_id) for r in found if r.query_id == query] == apart[:5]
    assert hamming.top_k(table.limit(0), table.limit(0)).count() == 0


def test_evidence_decides_where_text_is_missing(spark):
    texts = [("en", "the cat and the dog of the house"), ("de", "der hund und die katze in dem haus"), (None, "x"), ("en", None)]
    docs = spark.createDataFrame(texts, "lang string, text string")
    page = '<html lang="{0}"><script>var der=1</script><p>{1}</p></html>'
    rows = [(i, f"http://a.example/{i}", page.format("de", texts[1][1])) for i in range(9)]
    rows += [(i, f"http://b.example/{i}", page.format("en", texts[0][1])) for i in range(10, 19)]
    rows += [(20, "http://a.example/x", '<html lang="de"></html>'), (21, None, None), (22, "http://[", "")]
    found = {r.page_id: r for r in language.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert len(found) == len(rows)
    assert found[0].lang == "de" and found[10].lang == "en" and found[20].lang == "de"
    assert found[20].text_lang is None
