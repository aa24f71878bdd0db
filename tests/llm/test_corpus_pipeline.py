"""The stages on the small tables and on rows made up to be odd."""

import corpus_pipeline


def test_stages_keep_columns_and_have_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    kept = out.collect()
    assert 0 < len(kept) < docs.count()
    assert all(r.lossless and r.n_tokens == len(r.ids) for r in kept)
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf0001}/labels.parquet").collect()}
    assert not any(labels[r.doc_id].toxic for r in kept if r.doc_id in labels)


def test_odd_rows(spark, sf0001):
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "s", 0, None), (None, "fine words here", "en", None, 3, "y"), (3, "a b c d e f", "en", "s", 1, "y"), (3, "a b c d e f", "en", "s", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns and out.count() == len(rows)
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.tokenise(spark, docs, sf0001).filter("lossless").count() == len(rows)
