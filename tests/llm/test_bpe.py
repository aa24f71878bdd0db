"""Ids and decoded texts against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(open(PATH, encoding="utf-8").read())


def check(codec, texts):
    library = Tokenizer.from_file(PATH)
    ids, bounds = codec.encode(pa.array(texts, pa.string()))
    decoded = codec.decode(ids, bounds).to_pylist()
    for k, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[bounds[k] : bounds[k + 1]].tolist() == expected, repr(text)
        assert decoded[k] == library.decode(expected, skip_special_tokens=False)


def test_chosen_texts(codec):
    check(codec, [
        None, "", " ", "  ", "a", "a  b", "a   b\n\nc", "\n\n a", " \n", "x \n y", "  b", "a   b　　c", "a\x1cb \x1d",
        "don't they'll we've I'm he'd she's you're", "'tis 'S !'s 's\n's '' 'll'll a'", "'re", "x're1've 'd", "aaaaaaaaaaaaaaa" * 40, "word" * 3000,
        "<|endoftext|>", "a <|endoftext|> b  <|endoftext|>  <|endoftext|><|endoftext|>c's", "<|endoftext", "日本語のテキスト 123４５", "naïve café ÉÀ ß№½²", "🙂🙂👩‍👩‍👧 x", "՘࢏ ꟝1 é",
    ])


def test_random_texts(codec):
    rng = random.Random(1)
    pieces = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "1", "23", "!", "?!", "é", "ß", "日", " ", " ", "🙂", "Z", "<|endoftext|>", "\x00", "\x85", "\x1f", "l", "ve"]
    check(codec, ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 30))) for _ in range(4000)])


def test_columns(spark, codec):
    definition = bpe.read_definition(spark, PATH)
    df = spark.createDataFrame([(1, "some text's words", 1), (2, None, 2), (3, "", 3)], "doc_id long, text string, ids int")
    out = df.withColumn("tokens", bpe.encode_column(definition, F.col("text"))).withColumn("back", bpe.decode_column(definition, F.col("tokens")))
    assert [(r.ids, len(r.tokens), r.back) for r in out.orderBy("doc_id").collect()] == [(1, 4, "some text's words"), (2, 0, ""), (3, 0, "")]
    assert df.limit(0).select(bpe.encode_column(definition, F.col("text"))).count() == 0
