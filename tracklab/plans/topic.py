"""Jobs over the message topic and the consumer-group commit log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.config import BATCH_SIZE, FEATURES, MAX_BATCHES, SOURCE_COLUMNS
from tracklab.functions.records import encode_record
from tracklab.operators import batching, messages as msg, topic_health as th
from tracklab.operators.tracks import type_tracks
from tracklab.functions.parsing import is_missing
from tracklab.session import join_small, materialize, run_dir
from tracklab.sources import topic
from tracklab.sources.tables import (CONSUMER_COMMITS, TRACK_MESSAGES, TRACK_ROWS, read_table,
                                     table_path)
from tracklab.streaming import ingest as ing, live

RESUME_GROUP = "batch-writer"
log = logging.getLogger("tracklab")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACK_MESSAGES)


def batched(spark: SparkSession, tables_dir: str, size: int = BATCH_SIZE, keep=("value",)) -> DataFrame:
    """Accepted messages numbered into batches (all of them, no cap).

    Numbering reads the accepted messages twice (bucket counts, then row
    numbers), so they are judged once and written first; the regular
    expressions never run twice over the topic.
    """
    valid = materialize(msg.accepted(messages(spark, tables_dir), keep=keep), "accepted-messages")
    return batching.assign_batches(valid, size)


def capped(spark: SparkSession, tables_dir: str, keep=("value",), size: int = BATCH_SIZE,
           max_batches: int = MAX_BATCHES) -> DataFrame:
    """Accepted messages of the first `max_batches` batches, with their batch_no.

    Where these batches end is found first, from keys alone; the scan of the values then
    stops there.
    """
    topic_rows = messages(spark, tables_dir)
    keys = materialize(msg.accepted(topic_rows), "accepted-positions")
    ranges = batching.batch_ranges(keys, size, max_batches)
    return msg.accepted(topic_rows.where(ranges.up_to(max_batches)), keep=keep).withColumn("batch_no", ranges.number())


# ------------------------------------------------------------------ queries

def split_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every message; rejected ones are written to a quarantine table."""
    path = run_dir(spark, "verdicts")
    (msg.with_verdict(messages(spark, tables_dir))
     .select(*msg.KEY, "timestamp", "valid", "reason",
             F.when(~F.col("valid"), F.col("value")).alias("value"))
     .write.parquet(path))
    verdicts = spark.read.parquet(path)
    verdicts.where(~F.col("valid")).drop("valid").write.parquet(f"{path}-quarantine")
    return verdicts.select(*msg.KEY, "valid", "reason")


def decode_track_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 source fields of every valid message."""
    return msg.decode_messages(messages(spark, tables_dir))


def assign_track_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ordinals and batch numbers of accepted messages (no cap)."""
    return batched(spark, tables_dir, keep=()).select("partition", "offset", "ordinal", "batch_no")


def ingest_topic(spark: SparkSession, tables_dir: str) -> ing.IngestLayout:
    """Stream the whole topic into numbered batches under a new folder."""
    stream = topic.read_topic(spark, path=table_path(tables_dir, TRACK_MESSAGES))
    return ing.ingest(spark, stream, run_dir(spark, "ingest"))


def ingest_track_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into three numbered CSV batches; return the batched rows."""
    layout = ingest_topic(spark, tables_dir)
    return ing.batched_rows(spark, layout).select(
        "batch_no", "partition", "offset", *SOURCE_COLUMNS)


def ingest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the whole topic, carried from micro-batch to micro-batch and published with each one's progress."""
    stream = topic.read_topic(spark, path=table_path(tables_dir, TRACK_MESSAGES))
    return ing.running_totals(stream, run_dir(spark, "ingest-totals"))[0]


def live_source(spark: SparkSession, tables_dir: str):
    """The topic's stream from given offsets on, as live ingest wants it."""
    return lambda start: topic.read_topic(spark, path=table_path(tables_dir, TRACK_MESSAGES), start=start)


def live_track_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save batches while the topic is read, and the short last one at its end."""
    state = live.ingest_live(live_source(spark, tables_dir), run_dir(spark, "live-ingest"), close=True)
    return live.positions(spark, state).drop("run")


def batch_ingest_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How old the records of each batch were when its files were complete."""
    return live.batch_times(spark, live.ingest_live(live_source(spark, tables_dir), run_dir(spark, "live-ingest"), close=True))


def resume_track_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest up to the batch writer's commits, then resume from the saved state.

    The second run knows the first only by its ledger: it skips the messages taken there,
    fills the batch left short, and goes on from its number.
    """
    commits = th.resume_offsets(read_table(spark, tables_dir, CONSUMER_COMMITS), RESUME_GROUP)
    # One row per topic partition.
    committed = {r["partition"]: r["resume_offset"] for r in commits.collect()}
    source, root = live_source(spark, tables_dir), run_dir(spark, "resumed-ingest")
    first = live.ingest_live(lambda start: topic.below_offsets(source(start), committed), root)
    state = live.ingest_live(source, root)
    return live.positions(spark, state).where(F.col("run") > first.run).drop("run")


def batch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches ingest writes: row count and whether each is full."""
    return batching.manifest(capped(spark, tables_dir, keep=()))


def overflow_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records past the batch cap, with ordinal and raw value."""
    path = run_dir(spark, "overflow")
    (batching.overflow(batched(spark, tables_dir))
     .select("partition", "offset", "ordinal", "value").write.parquet(path))
    return spark.read.parquet(path)


def batch_rows_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = msg.decode(capped(spark, tables_dir), keep=["batch_no"])
    return type_tracks(rows, keep=["batch_no"])


def batch_genre_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each genre within each ingested batch."""
    rows = batch_rows_typed(spark, tables_dir)
    per = rows.groupBy("batch_no", "genre").agg(F.count(F.lit(1)).alias("n_rows"))
    sizes = rows.groupBy("batch_no").agg(F.count(F.lit(1)).alias("__size"))
    # One row per batch, at most the cap: broadcast after the size check.
    return (join_small(per, sizes, "batch_no")
            .select("batch_no", "genre", "n_rows", (F.col("n_rows") / F.col("__size")).alias("share")))


def batch_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and feature: usable values and their mean."""
    rows = batch_rows_typed(spark, tables_dir)
    aggs = []
    for c in FEATURES:
        usable = F.when(~is_missing(c), F.col(c))
        aggs += [F.count(usable).alias(f"{c}__n_values"), F.avg(usable).alias(f"{c}__mean")]
    per = rows.groupBy("batch_no").agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__n_values").alias("n_values"),
                        F.col(f"{f}__mean").alias("mean")) for f in FEATURES]
    return per.select("batch_no", F.explode(F.array(*structs)).alias("r")).select("batch_no", "r.*")


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than a minute older than an earlier one of their partition."""
    return th.late_messages(messages(spark, tables_dir))


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered more than once."""
    return th.resent_messages(messages(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's distance from the end of each partition."""
    return th.consumer_lag(read_table(spark, tables_dir, CONSUMER_COMMITS),
                           messages(spark, tables_dir))


def commit_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return th.commit_rewinds(read_table(spark, tables_dir, CONSUMER_COMMITS))


def publish_track_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every source row as one message and publish it to a message log.

    Offsets follow ascending numeric id; the record text is returned per id.
    """
    rows = read_table(spark, tables_dir, TRACK_ROWS)
    records = rows.select("id", encode_record(SOURCE_COLUMNS).alias("value"),
                          F.col("id").cast("long").alias("__order"))
    numbered = batching.dense_ordinal(records.withColumn("partition", F.lit(0)),
                                      "partition", "__order", out="offset")
    path = run_dir(spark, "published-topic")
    sent = topic.publish(numbered.withColumn("timestamp", F.current_timestamp()), path=path)
    log.info("published %d records to %s", sent, path)
    return numbered.select("id", "value")


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and partition, with the first and last offset.

    Shows which producer defects dominate and where they start.
    """
    rejected = msg.with_verdict(messages(spark, tables_dir)).where(~F.col("valid"))
    return rejected.groupBy("reason", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"))


def reconcile_topic_with_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the source and the accepted messages don't hold equally often.

    A lost record has fewer messages than source rows, a re-sent one more, and an
    altered one counts as lost and as a record that the source lacks.
    """
    sent = read_table(spark, tables_dir, TRACK_ROWS).select(
        encode_record(SOURCE_COLUMNS).alias("value"), F.lit(1).alias("source"), F.lit(0).alias("message"))
    got = msg.accepted(messages(spark, tables_dir), keep=("value",)).select(
        F.col("value").cast("string").alias("value"), F.lit(0).alias("source"), F.lit(1).alias("message"))
    return (sent.unionAll(got).groupBy("value")
            .agg(F.sum("source").alias("n_source"), F.sum("message").alias("n_messages"))
            .where("n_source != n_messages"))
