"""The corpus pipeline, stage by stage, over made-up documents."""

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tracklab.llm.sentencepiece_codec import MODEL_FILE
from tracklab.session import materialize, run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
COPY, NEAR, QUOTING, EMPTY, NOTHING = 1000, 1001, 1002, 1003, 1004


def prose(seed: int, n: int) -> str:
    """Made-up words, ten in a line."""
    words = [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]
    return "\n".join(" ".join(words[i:i + 10]) for i in range(0, n, 10))


@pytest.fixture(scope="module")
def folder(spark):
    # Every fourth text is junk: words with bars between.
    rows = [(i, prose(i, 100).replace(" ", " | ") if i % 4 == 0 else prose(i, 100), i % 4 != 0) for i in range(400)]
    # A copy, a near copy, a text that quotes 60 words of another, one without characters, and a null.
    rows += [(COPY, prose(1, 100), True), (NEAR, prose(2, 100).replace("w", "W", 1) + " more", True),
             (QUOTING, prose(5000, 100) + "\n" + "\n".join(prose(3, 100).split("\n")[2:8]), True), (EMPTY, "", True), (NOTHING, None, True)]
    path = run_dir(spark, "made-up-tables")
    spark.createDataFrame([(i, t, "en" if i % 3 else None, f"s{i % 5 // 3}", len(t or "")) for i, t, _ in rows], SCHEMA) \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(good), 0) for i, _, good in rows[:400]], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
        results.append(docs)
    assert all(d.columns == columns for d in results[:-1])
    good, lines, single, mixed = [{r.doc_id: r for r in d.collect()} for d in results[:-1]]

    clean = {i for i in range(400) if i % 4}
    junk = set(range(400)) - clean
    assert len(clean & set(good)) > 0.97 * len(clean) and len(junk & set(good)) < 0.03 * len(junk)

    assert set(lines) <= set(good) and not {COPY, EMPTY, NOTHING} & set(lines)
    assert all(r.text and r.n_chars == len(r.text) for r in lines.values())
    if {3, QUOTING} <= set(good):
        assert lines[3].text == good[3].text and lines[QUOTING].text == prose(5000, 100)
    assert set(single) <= set(lines) and clean & set(lines) <= set(single)
    assert set(mixed) <= set(single) and all(mixed[i] == single[i] for i in mixed)

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    encoded = results[-1].collect()
    assert len(encoded) == results[-2].count()
    assert all(list(r.ids) == model.encode(mixed[r.doc_id].text) and r.n_tokens == len(r.ids) for r in encoded)


def test_near_copies_leave_one_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.select("doc_id").collect()} - {COPY, NEAR}


def test_no_documents(spark, folder):
    path = run_dir(spark, "made-up-tables")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{path}/{name}.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0
