"""The runners over whole tables: columns, held-out rows and thresholds."""

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import queries


def held_out(doc_id, folds, left_out):
    return crc32(str(doc_id).encode()) % folds == left_out


@pytest.mark.parametrize("run,threshold", [(queries.run_quality_scores, 0.3), (queries.run_toxicity_scores, 0.5)])
def test_classifiers(spark, sf0001, run, threshold):
    out = run(spark, sf0001)
    assert out.dtypes[:4] == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    for r in rows:
        assert r.held_out == held_out(r.doc_id, 5, 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= threshold)


def test_language_predictions(spark, sf0001):
    out = queries.run_language_predictions(spark, sf0001)
    assert out.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    assert all(r.held_out == held_out(r.doc_id, 4, 2) for r in out.collect())


def test_labels_of_held_out_rows_are_never_learned(spark, sf0001, monkeypatch):
    seen = []

    def train(docs, labels):
        seen.extend(r.doc_id for r in labels.select("doc_id").collect())

    monkeypatch.setattr(queries.toxicity, "train", train)
    monkeypatch.setattr(queries.toxicity, "score_toxicity", lambda docs, model: docs.withColumn("score", F.lit(0.5)))
    assert all(r.predicted == 1 for r in queries.run_toxicity_scores(spark, sf0001).collect())
    assert seen and not any(held_out(doc_id, 5, 0) for doc_id in seen)


@pytest.mark.parametrize("run,columns", [
    (queries.run_jaccard_components, ["doc_id", "n_shingles", "component_id"]),
    (queries.run_fingerprint_edits, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]),
    (queries.run_page_archives, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    (queries.run_main_text, ["page_id", "url", "text", "n_chars"]),
    (queries.run_bpe_round_trip, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    (queries.run_rank_bpe_round_trip, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]),
    (queries.run_collocations, ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]),
])
def test_columns(spark, sf0001, run, columns):
    out = run(spark, sf0001)
    assert out.columns[: len(columns)] == columns and out.count() > 0
