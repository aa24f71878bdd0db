"""Turns raw documents into a clean tokenised corpus, one stage after another.

Each stage takes the documents that the one before it kept and writes its own
as Parquet.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import quality, toxicity
from tallyframe.llm.bpe import decode_column, encode_column
from tallyframe.llm.decontamination import decontaminate
from tallyframe.llm.jaccard_join import jaccard_components
from tallyframe.llm.queries import text_tables, tokenizer_definition
from tallyframe.session import fresh_name, workspace_root

#: Documents that score at least this much for toxicity go, and those under this quality.
TOXIC_FROM = 0.5
QUALITY_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; null and empty texts stay."""
    model = toxicity.train(docs, text_tables(spark, tables_dir).labels)
    scored = toxicity.score_toxicity(docs, model, score_col="_toxicity", keep_text=True)
    return scored.filter(F.col("_toxicity") < TOXIC_FROM).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null text is judged like an empty one."""
    model = quality.train(docs, text_tables(spark, tables_dir).labels)
    scored = quality.score_quality(docs, model, score_col="_quality", keep_text=True)
    return scored.filter(F.col("_quality") >= QUALITY_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of copies and near copies.

    Rows that repeat an id stay or go together, and rows without an id stay.
    """
    copies = jaccard_components(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate(docs, text_tables(spark, tables_dir).benchmark)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text (a null text counts as empty)."""
    definition = tokenizer_definition(spark)
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "lang", "source", text.alias("text"), encode_column(definition, F.col("text")).alias("ids"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", (decode_column(definition, F.col("ids")) == F.col("text")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenised corpus."""
    folder = f"{workspace_root(spark)}/{fresh_name('corpus')}"
    docs = text_tables(spark, tables_dir).documents
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
