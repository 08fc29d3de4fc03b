"""A training corpus from raw documents, in stages that each read what the one before wrote."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.llm.near_duplicates import group_near_duplicates
from tracklab.llm.quality_rules import keep_good
from tracklab.llm.repeated_lines import remove_repeated_lines
from tracklab.llm.sentencepiece_codec import MODEL_FILE, encode_texts, model_bytes
from tracklab.llm.source_mixing import mixture
from tracklab.llm.text import documents
from tracklab.session import materialize
from tracklab.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that stand earlier; those with no text, or none left, go."""
    kept = remove_repeated_lines(docs).where("text != ''")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return docs.join(group_near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture in which large sources, languages and topics weigh less; documents of small ones may repeat."""
    return mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents."""
    model = model_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode_texts(docs, model).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", balance_sources),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
