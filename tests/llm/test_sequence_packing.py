"""Packed documents against the tokenizers library, a round trip and the fewest possible sequences."""

import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracklab.llm.sentencepiece_codec import model_bytes
from tracklab.llm.sequence_packing import RANKS_FILE, fill_sequences, join_sequences, pack_pieces, token_pieces


def library() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks(spark):
    return model_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_sequences_give_the_documents_back(spark, ranks):
    # Made-up texts: null, empty, blank, special token, long, repeated.
    texts = [None, "", " \n\t ", "it's I'LL  漢é\x00\r\n x", "a<|endoftext|> b", "word " * 700, "z" * 3000, "same", "same", "0 " * 64]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    packed = pack_pieces(token_pieces(docs, ranks, 64), 64)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 64
    found = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids = found.setdefault(r.doc_id, [])
        assert r.start == len(ids) and (r.length == 64 or r.piece == 0)
        ids += sequences[r.sequence_id][r.offset:r.offset + r.length]
    want = {i: library().encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    assert found == want
    assert len(sequences) == -(-sum(map(len, want.values())) // 64)


def fewest(lengths: list[int], capacity: int) -> int:
    """By trying every assignment."""
    for n in range(1, len(lengths) + 1):
        for choice in product(range(n), repeat=len(lengths)):
            if all(sum(x for x, c in zip(lengths, choice) if c == b) <= capacity for b in range(n)):
                return n
    return 0


def test_few_sequences_hold_every_piece():
    rng = np.random.default_rng(1)
    more = 0
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 7)).tolist()
        filled = list(fill_sequences({n: lengths.count(n) for n in lengths}, 20))
        assert sorted(n for taken, times in filled for n, c in taken.items() for _ in range(c * times)) == sorted(lengths)
        assert all(sum(n * c for n, c in taken.items()) <= 20 for taken, _ in filled)
        more += sum(times for _, times in filled) - fewest(lengths, 20)
    assert more <= 1


def test_one_length_may_hold_most_pieces(spark, monkeypatch):
    monkeypatch.setattr("tracklab.llm.sequence_packing.NUMBERED_ROWS", 100)
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 90 + 1).alias("length"))
    rows = pack_pieces(pieces, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert len(rows) == 3000 and rows.groupby("sequence_id").length.sum().max() <= 100
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    # Sevens alone fill 98 of 100.
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 98)


def test_no_pieces_and_unfit_lengths(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_pieces(token_pieces(none, ranks)).count() == 0
    for length in (0, 9, None):
        with pytest.raises(ValueError):
            pack_pieces(spark.createDataFrame([(1, 0, length)], "doc_id long, piece int, length long"), 8)
