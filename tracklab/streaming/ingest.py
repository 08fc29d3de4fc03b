"""Streaming batch ingest of the track topic.

The stream is read from the earliest offset.  Each micro-batch is judged
(valid or rejected with a reason) and staged under `verdicts/epoch=<id>`;
writing a micro-batch overwrites its own epoch folder, so a replayed
micro-batch changes nothing, and the checkpoint records progress only after
the write.  The per-micro-batch counts are published as observed metrics in
the query progress.  Once the backlog is drained (trigger availableNow),
accepted records are numbered exactly in (partition, offset) order, the first
`max_batches` batches are written as headed CSV folders `batch_no=<n>`,
records past the cap go to an overflow table and rejected records to a
quarantine table.  Numbering depends only on the staged set, so it is the
same for any trigger size and after a stop and restart.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklab.config import BATCH_SIZE, MAX_BATCHES
from tracklab.operators import batching
from tracklab.operators.messages import decode, with_verdict
from tracklab.session import latest_version, next_version, path_exists, write_text
from tracklab.sources.csv_files import write_batches

log = logging.getLogger("tracklab")
COMPLETE = "_COMPLETE"


@dataclass
class IngestLayout:
    """Folders of one ingest job under its root.

    Staged verdicts and the stream checkpoint live under the root; every run
    writes its batches, overflow and quarantine tables to a new version folder
    `outputs/v=<n>` (`out`), so a later run never deletes an earlier one.
    """
    root: str
    out: str = None

    @property
    def verdicts(self):
        return f"{self.root}/verdicts"

    @property
    def checkpoint(self):
        return f"{self.root}/_checkpoint"

    @property
    def outputs(self):
        return f"{self.root}/outputs"

    @property
    def numbered(self):
        return f"{self.out}/numbered"

    @property
    def batches(self):
        return f"{self.out}/batches"

    @property
    def overflow(self):
        return f"{self.out}/overflow"

    @property
    def quarantine(self):
        return f"{self.out}/quarantine"


def observed_counts(messages: DataFrame) -> DataFrame:
    """Attach per-micro-batch totals (consumed, accepted, rejected) to a stream."""
    return messages.observe("ingest",
                            F.count(F.lit(1)).alias("n_messages"),
                            F.count_if(F.col("valid")).alias("n_accepted"),
                            F.count_if(~F.col("valid")).alias("n_rejected"))


def stage_messages(stream: DataFrame, layout: IngestLayout, trigger: dict = None):
    """Run the staging stream until the backlog is drained; returns the query."""
    judged = observed_counts(with_verdict(stream).select("partition", "offset", "timestamp", "valid",
                                           "reason", "value"))

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{layout.verdicts}/epoch={epoch_id}")

    q = (judged.writeStream.foreachBatch(write_epoch)
         .option("checkpointLocation", layout.checkpoint)
         .trigger(**(trigger or {"availableNow": True}))
         .start())
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(f"ingest stream failed: {q.exception()}")
    return q


STAGED_SCHEMA = ("partition INT, offset BIGINT, timestamp TIMESTAMP, valid BOOLEAN, "
                 "reason STRING, value BINARY")


def staged(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """All staged messages with their verdicts (each message once).

    An empty topic stages nothing; the result is then an empty table.
    """
    if not path_exists(spark, layout.verdicts):
        return spark.createDataFrame([], STAGED_SCHEMA)
    return spark.read.parquet(layout.verdicts).drop("epoch")


def number_batches(spark: SparkSession, layout: IngestLayout, size: int = BATCH_SIZE) -> DataFrame:
    """Accepted staged messages with ordinal and batch_no."""
    valid = staged(spark, layout).where("valid").select("partition", "offset", "value")
    return batching.assign_batches(valid, size)


def write_outputs(spark: SparkSession, layout: IngestLayout, size: int = BATCH_SIZE,
                  max_batches: int = MAX_BATCHES) -> IngestLayout:
    """Write batch CSV folders, the overflow table and the quarantine table.

    They go to a new version folder, marked complete at the end.
    """
    layout.out = next_version(spark, layout.outputs)
    number_batches(spark, layout, size).write.parquet(layout.numbered)
    numbered = spark.read.parquet(layout.numbered)
    write_batches(decode(batching.cap(numbered, max_batches), keep=["batch_no"]), layout.batches)
    (batching.overflow(numbered, max_batches).select("partition", "offset", "ordinal", "value")
     .write.parquet(layout.overflow))
    (staged(spark, layout).where(~F.col("valid"))
     .select("partition", "offset", "timestamp", "reason", "value")
     .write.parquet(layout.quarantine))
    write_text(spark, f"{layout.out}/{COMPLETE}", "complete\n")
    return layout


def latest_outputs(spark: SparkSession, root: str) -> IngestLayout:
    """The layout of the newest complete ingest run under `root`, or None."""
    layout = IngestLayout(root)
    layout.out = latest_version(spark, layout.outputs, COMPLETE)
    return layout if layout.out else None


def ingest(spark: SparkSession, stream: DataFrame, root: str, size: int = BATCH_SIZE,
           max_batches: int = MAX_BATCHES, trigger: dict = None) -> IngestLayout:
    """Consume the topic stream into numbered batches under `root`."""
    layout = IngestLayout(root)
    stage_messages(stream, layout, trigger)
    return write_outputs(spark, layout, size, max_batches)


def batched_rows(spark: SparkSession, layout: IngestLayout,
                 max_batches: int = MAX_BATCHES) -> DataFrame:
    """Rows ingest wrote to batches: batch_no, partition, offset, 20 fields."""
    numbered = spark.read.parquet(layout.numbered)
    return decode(batching.cap(numbered, max_batches), keep=["batch_no", "partition", "offset"])


def totals(spark: SparkSession, layout: IngestLayout, max_batches: int = MAX_BATCHES) -> DataFrame:
    """Final totals of the ingest job (one row)."""
    numbered = spark.read.parquet(layout.numbered)
    zero = F.lit(False)
    flags = staged(spark, layout).select(
        F.lit(True).alias("message"), F.col("valid").alias("accepted"),
        (~F.col("valid")).alias("rejected"), zero.alias("batched"), zero.alias("overflow"))
    batch_flags = numbered.select(
        zero.alias("message"), zero.alias("accepted"), zero.alias("rejected"),
        (F.col("batch_no") <= max_batches).alias("batched"),
        (F.col("batch_no") > max_batches).alias("overflow"))
    # One aggregation over both tables' flags.
    return flags.unionByName(batch_flags).agg(
        *[F.count_if(c).alias(f"n_{n}") for c, n in
          [("message", "messages"), ("accepted", "accepted"), ("rejected", "rejected"),
           ("batched", "batched"), ("overflow", "overflow")]])


def running_totals(stream: DataFrame, root: str, size: int = BATCH_SIZE, max_batches: int = MAX_BATCHES, trigger: dict = None):
    """Totals of all messages so far, after each micro-batch; returns (the last totals, the query).

    Two counts are all the state there is.  The totals are published with the progress of the
    query as the observed metrics `totals`, and written for readers of the result.
    """
    counts = with_verdict(stream).groupBy().agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("valid").alias("n_accepted"))
    batched = F.least("n_accepted", F.lit(max_batches * size))
    totals = counts.select("n_messages", "n_accepted", (F.col("n_messages") - F.col("n_accepted")).alias("n_rejected"),
                           batched.alias("n_batched"), (F.col("n_accepted") - batched).alias("n_overflow"))
    query = run_complete(totals.observe("totals", *[F.max(c).alias(c) for c in totals.columns]), root, trigger)
    zeros = [(0,) * len(totals.columns)]
    return last_result(stream.sparkSession, root, ", ".join(f"{c} BIGINT" for c in totals.columns), zeros), query


def run_complete(result: DataFrame, root: str, trigger: dict = None):
    """Run a complete-mode aggregation until the backlog is drained; returns the query.

    Each micro-batch writes the whole (small) result to its own folder, which is rewritten
    only when that micro-batch is replayed.
    """
    def write_all(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/counts/epoch={epoch_id}")

    q = (result.writeStream.outputMode("complete").foreachBatch(write_all)
         .option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(f"stream failed: {q.exception()}")
    return q


def last_result(spark: SparkSession, root: str, schema: str, otherwise=()) -> DataFrame:
    """What the last micro-batch of `run_complete` wrote; the rows `otherwise` if there was none."""
    if not path_exists(spark, f"{root}/counts"):
        return spark.createDataFrame(list(otherwise), schema)
    last = spark.read.parquet(f"{root}/counts").agg(F.max("epoch")).first()[0]
    return spark.read.parquet(f"{root}/counts/epoch={last}")


def minute_counts(stream: DataFrame, root: str, trigger: dict = None) -> DataFrame:
    """Messages and accepted messages per minute of producer time.

    A complete-mode streaming aggregation keeps one small state row per
    minute, so a late message still counts in its own minute; every
    micro-batch rewrites the (small) result table, which is returned once the
    backlog is drained.
    """
    counts = (with_verdict(stream)
              .groupBy(F.window("timestamp", "1 minute").start.alias("window_start"))
              .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("valid").alias("n_accepted")))

    run_complete(counts, root, trigger)
    return last_result(stream.sparkSession, root, "window_start TIMESTAMP, n_messages BIGINT, n_accepted BIGINT")
