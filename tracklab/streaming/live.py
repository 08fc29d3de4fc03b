"""Ingest of a continuing feed: batches are saved while it goes on.

Accepted messages are numbered as they arrive, and each micro-batch writes its part of a batch at once:
headed CSV files for records within the cap, and a log of positions that also holds
rejected messages with their reason and records past the cap.  The entry that
the ledger gets afterwards makes these files count.  A batch is saved once it is full, or
when the feed is closed, and never changes from then on.

A run continues from the ledger alone.  It doesn't need the messages that earlier runs
have read, so the topic may delete them.
"""

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.config import BATCH_SIZE, MAX_BATCHES, SOURCE_COLUMNS
from tracklab.operators.batching import batch_ranges
from tracklab.operators.messages import decode, with_verdict
from tracklab.sources.csv_files import read_source_csv, write_batches
from tracklab.streaming.ledger import Batch, Entry, Ledger

LOG_SCHEMA = "run INT, batch_no INT, partition INT, offset BIGINT, timestamp TIMESTAMP, reason STRING, value BINARY"


def now() -> int:
    return time.time_ns() // 1000


def take(messages: DataFrame, state: Entry, root: str, size: int, max_batches: int) -> Entry:
    """Write one micro-batch's messages, and return the state with them.

    Accepted ones are numbered in (partition, offset) order from `state` on.  Records past
    the cap get no batch.
    """
    folder = f"{root}/files/run={state.run}-{state.epoch}-{uuid.uuid4().hex[:8]}"
    judged = with_verdict(messages).persist()
    try:
        ranges = batch_ranges(judged.where("valid"), size, max_batches, state.next_ordinal)
        batched = F.col("valid") & ranges.up_to(max_batches)
        write_batches(decode(judged.where(batched).withColumn("batch_no", ranges.number()), keep=["batch_no"]), f"{folder}/batches")
        (judged.select(F.lit(state.run).alias("run"), F.when(batched, ranges.number()).alias("batch_no"), "partition", "offset", "timestamp", "reason",
                       F.when(~batched, F.col("value")).alias("value")).write.parquet(f"{folder}/log"))
    finally:
        judged.unpersist()
    log = messages.sparkSession.read.schema(LOG_SCHEMA).parquet(f"{folder}/log")
    state.logs.append(f"{folder}/log")
    # One row per partition, and one per batch up to the cap.
    for r in log.groupBy("partition").agg(F.max("offset").alias("last")).collect():
        state.offsets[r["partition"]] = max(r["last"] + 1, state.offsets.get(r["partition"], 0))
    for r in log.groupBy("batch_no", F.isnotnull("reason").alias("rejected")).agg(
            F.count(F.lit(1)).alias("n"), F.unix_micros(F.min("timestamp")).alias("oldest"), F.unix_micros(F.max("timestamp")).alias("newest")).collect():
        state.n_messages += r["n"]
        if r["rejected"]:
            state.n_rejected += r["n"]
            continue
        state.n_accepted += r["n"]
        state.next_ordinal += r["n"]
        if r["batch_no"] is None:
            state.n_overflow += r["n"]
            continue
        state.n_batched += r["n"]
        batch = state.batches.setdefault(r["batch_no"], Batch(oldest_at=r["oldest"], newest_at=r["newest"]))
        batch.n_rows += r["n"]
        batch.oldest_at, batch.newest_at = min(batch.oldest_at, r["oldest"]), max(batch.newest_at, r["newest"])
        batch.folders.append(f"{folder}/batches/batch_no={r['batch_no']}")
    for number, batch in state.batches.items():
        if batch.written_at is None and state.next_ordinal >= number * size:
            batch.written_at = now()
    return state


def ingest_live(source: Callable[[dict], DataFrame], root: str, size: int = BATCH_SIZE, max_batches: int = MAX_BATCHES,
                close: bool = False, trigger: dict = None) -> Entry:
    """Take from the topic what the ledger under `root` doesn't hold yet, and return its state.

    `source` gives the topic's stream from the next offset of each partition on.  Runs until
    the backlog is drained, or as long as `trigger` says.  `close` ends the feed: its last batch
    is saved though short, and messages that come later start a new one.  A run
    that was stopped is continued by the next call.  Messages of one partition have to arrive in
    the order of their offsets, and one run at a time may use a ledger.
    """
    start = read_state(root)
    ledger, run = Ledger(SparkSession.active(), f"{root}/ledger"), start.run + 1

    def save(messages: DataFrame, epoch: int) -> None:
        state = ledger.last()
        state.run, state.epoch = run, epoch
        ledger.add(take(messages, state, root, size, max_batches))

    query = (source(start.offsets).writeStream.foreachBatch(save)
             .option("checkpointLocation", f"{root}/_checkpoints/run={run}-{uuid.uuid4().hex[:8]}")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination()
    state = ledger.last()
    if close and any(b.written_at is None for b in state.batches.values()):
        state.run, state.epoch = run, state.epoch + 1 if state.run == run else 0
        for batch in state.batches.values():
            batch.written_at = batch.written_at or now()
        state.next_ordinal = max(state.batches) * size
        ledger.add(state)
    return state


def read_state(root: str) -> Entry:
    """The state of the ingest job under `root`, from its ledger."""
    return Ledger(SparkSession.active(), f"{root}/ledger").last()


def positions(spark: SparkSession, state: Entry) -> DataFrame:
    """(run, batch_no, partition, offset) of every record in a batch."""
    return ingest_log(spark, state).where("batch_no IS NOT NULL").select("run", "batch_no", "partition", "offset")


def ingest_log(spark: SparkSession, state: Entry) -> DataFrame:
    """All messages taken: those in a batch by position, all others with their value."""
    if not state.logs:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*state.logs)


def saved_batch(spark: SparkSession, state: Entry, number: int) -> DataFrame:
    """The 20 source columns of a saved batch, from its CSV files."""
    batch = state.batches[number]
    if batch.written_at is None:
        raise LookupError(f"batch {number} is still open")
    return read_source_csv(spark, batch.folders).select(SOURCE_COLUMNS)


def batch_times(spark: SparkSession, state: Entry) -> DataFrame:
    """Per saved batch: the span of its records' producer times, and the delay from the newest one until it was written."""
    rows = [(n, b.oldest_at, b.newest_at, b.written_at) for n, b in state.batches.items() if b.written_at is not None]
    at = lambda c: F.timestamp_micros(c).alias(c)
    seconds = lambda a, b: (F.col(a) - F.col(b)) / 1_000_000
    return spark.createDataFrame(rows, "batch_no INT, oldest_at BIGINT, newest_at BIGINT, written_at BIGINT").select(
        "batch_no", at("oldest_at"), at("newest_at"), seconds("newest_at", "oldest_at").alias("span_seconds"),
        at("written_at"), seconds("written_at", "newest_at").alias("delay_seconds"))
