"""The corpus pipeline over rows made up for the test."""

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark):
    text = " ".join(f"the word{i} of it" for i in range(60))
    rows = [(1, text, "en", "a", 0), (2, text + " more", "en", "b", 0), (3, None, None, None, None), (4, "123 !!", "en", "a", 0),
            (5, "le chat et la souris " * 3 + "\nune autre ligne\nencore une", "fr", "a", 0),
            (6, "le chat et la souris " * 3 + "\nune autre ligne\nencore une", "fr", "a", 0), (None, "ein Text ohne Nummer", "de", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_stages_take_effect(spark, docs):
    kept, stages = docs, dict(corpus_pipeline.STAGES)
    ids = {}
    for name, stage in stages.items():
        kept = stage(spark, kept, "")
        ids[name] = {r["doc_id"] for r in kept.select("doc_id").collect()}
        if name != "packing":
            assert kept.schema.names == docs.schema.names
    assert ids["language_id"] == {1, 2, 5, 6, None}
    assert ids["line_dedup"] == {1, 2, 5, None}
    assert ids["near_duplicates"] == {1, 5, None}
    assert ids["packing"] <= {1, 5, None}


def test_empty_table(spark, docs):
    kept = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, "")
        assert kept.count() == 0
