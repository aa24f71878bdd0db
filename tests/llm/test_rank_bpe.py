"""Packed ids and decoded bytes against the tiktoken library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyframe.llm.queries import RANK_FILE
from tallyframe.llm.rank_bpe import SPLIT_PATTERN, RankCodec, decode_packed, encode_packed


@pytest.fixture(scope="module")
def rank_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), encoding="ascii") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec(rank_file):
    return RankCodec(rank_file)


def check(codec, texts):
    library = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    packed = codec.encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, packed.to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or ""), repr((text or "")[:80])
    assert codec.decode(packed).to_pylist() == [(text or "").encode() for text in texts]


def test_every_character(codec):
    check(codec, [f"a{chr(k)}1 {chr(k)}{chr(k)}b" for k in range(0x110000) if not 0xD800 <= k < 0xE000])


def test_long_pieces(codec):
    """Pieces beyond the widest matrix, with ties, give the same ids."""
    rng = random.Random(2)
    check(codec, [None, "", "a" * 5000, "ab" * 3000, "日本語" * 1000, " " * 700, "!" * 257, *("".join(rng.choices("abcdefghinorst", k=rng.randint(200, 900))) for _ in range(300))])


def test_random_texts(codec):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "1", "23", "!", "?!", "é", "ß", "日本", "🙂", "Z", "\x00", "\x85", "\x1f", "l", "ve", "<|endoftext|>", "ing", "привет", "со", "қ", "한국"]
    check(codec, ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(5000)])


def test_columns(spark, rank_file):
    df = spark.createDataFrame([(1, "some text's words", "x"), (1, "some text's words", "y"), (2, None, None), (None, "", "")], "doc_id long, text string, ids string")
    out = df.withColumn("tokens", encode_packed(rank_file, F.col("text"))).withColumn("back", decode_packed(rank_file, F.col("tokens")).cast("string"))
    assert sorted((r.ids or "", len(r.tokens) // 4, r.back) for r in out.collect()) == [("", 0, ""), ("", 0, ""), ("x", 4, "some text's words"), ("y", 4, "some text's words")]
    assert df.limit(0).select(encode_packed(rank_file, F.col("text"))).count() == 0
    nothing = df.select(F.lit(None).cast("binary").alias("ids"))
    assert nothing.select(decode_packed(rank_file, F.col("ids")).alias("t")).filter("t is not null").count() == 0
