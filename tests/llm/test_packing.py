"""Packed rows give back every document, and rows are as full as a plain best fit makes them."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallyframe.llm.bpe import read_definition
from tallyframe.llm.packing import best_fit, pack_documents, write_packed

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_best_fit_equals_linear_search():
    rng = random.Random(2)
    for length in (1, 7, 64, 100):
        sizes = np.array([rng.randint(1, length) for _ in range(300)])
        room = []
        for size in sorted(sizes.tolist(), reverse=True):
            fits = [r for r in room if r >= size]
            if fits:
                room.remove(min(fits))
                room.append(min(fits) - size)
            else:
                room.append(length - size)
        rows = best_fit(sizes, length)
        assert sorted(p for row in rows for p in row) == list(range(300))
        assert sorted(length - sizes[row].sum() for row in rows) == sorted(room)


def test_round_trip(spark, scratch):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["red", "blue", "x1", "É"]) for _ in range(rng.randint(1, 90))), "z") for i in range(60)]
    rows += [(100, None, "z"), (101, "", None), (102, "long text " * 300, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row_id string").repartition(2)
    packed = write_packed(pack_documents(df, read_definition(spark, PATH), length=64), f"{scratch}/packed")
    back = defaultdict(dict)
    for r in packed.collect():
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == 64 and r.cu_seqlens[-1] == r.n_tokens <= 64
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            back[doc][offset] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    library = Tokenizer.from_file(PATH)
    for i, text, _ in rows:
        assert [x for _, part in sorted(back[i].items()) for x in part] == library.encode(text or "").ids
    assert pack_documents(df.limit(0), read_definition(spark, PATH)).count() == 0
