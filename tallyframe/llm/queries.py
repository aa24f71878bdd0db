"""Runners that apply each operator, with its production parameters, to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import language_id, quality, toxicity
from tallyframe.llm.archives import read_archives, write_archives
from tallyframe.llm.bpe import decode_column, encode_column, read_definition
from tallyframe.llm.collocations import collocations
from tallyframe.llm.decontamination import find_items
from tallyframe.llm.fingerprints import compare_with_next
from tallyframe.llm.jaccard_join import jaccard_components
from tallyframe.llm.main_text import extract_main_text
from tallyframe.llm.packing import pack_documents, write_packed
from tallyframe.llm.rank_bpe import decode_packed, encode_packed
from tallyframe.session import fresh_name, workspace_root
from tallyframe.sources.tables import Tables

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Rows that Spark hands to Python at once.  Texts are long, so its default of 10,000 takes much memory.
BATCH_ROWS = 2_000


def text_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The tables of a folder, for a session that passes texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return Tables(spark, tables_dir)


def tokenizer_definition(spark: SparkSession) -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_definition(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def run_jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard_components(text_tables(spark, tables_dir).documents)


def run_fingerprint_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return compare_with_next(text_tables(spark, tables_dir).documents)


def run_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    definition = tokenizer_definition(spark)
    ids = text_tables(spark, tables_dir).documents.select("doc_id", encode_column(definition, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_column(definition, F.col("ids")), 256).alias("decoded_sha256"),
    )


def run_rank_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document by a vocabulary for many languages, with digests of its ids and of the bytes they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii") as file:
        rank_file = file.read()
    ids = text_tables(spark, tables_dir).documents.select("doc_id", encode_packed(rank_file, F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode_packed(rank_file, F.col("ids")), 256).alias("decoded_sha256"),
    )


def run_packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids, written to the workspace and read back."""
    packed = pack_documents(text_tables(spark, tables_dir).documents, tokenizer_definition(spark), length=2048)
    return write_packed(packed, f"{workspace_root(spark)}/{fresh_name('packed')}")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and position."""
    t = text_tables(spark, tables_dir)
    return find_items(t.documents, t.benchmark)


def run_language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    docs = text_tables(spark, tables_dir).documents
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def _classified(spark: SparkSession, tables_dir: str, train, score, threshold: float) -> DataFrame:
    """Scores of all documents by a model that has not seen the labels of one fifth of them."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5) == 0
    t = text_tables(spark, tables_dir)
    model = train(t.documents, t.labels.filter(~held_out))
    scored = score(t.documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from its lines."""
    return _classified(spark, tables_dir, quality.train, quality.score_quality, 0.3)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return _classified(spark, tables_dir, toxicity.train, toxicity.score_toxicity, 0.5)


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    path = f"{workspace_root(spark)}/{fresh_name('archives')}"
    write_archives(text_tables(spark, tables_dir).pages, path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = text_tables(spark, tables_dir).pages.select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two or three words of each language, of those that occur at least ten times."""
    return collocations(text_tables(spark, tables_dir).documents)
