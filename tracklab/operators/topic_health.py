"""Health of the message topic and of its consumer groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.session import join_small

SPAN = 1 << 16


def late_messages(messages: DataFrame, tolerance_s: int = 60, span: int = SPAN) -> DataFrame:
    """Messages more than `tolerance_s` older than an earlier message of their partition.

    prior_max is the greatest timestamp among smaller offsets of the same
    partition.  A topic partition can hold a large share of all rows, so the
    running maximum is computed in two levels: the maximum of each bucket of
    `span` offsets (a small table, scanned in order), then a running maximum
    inside each bucket, whose size is bounded.
    """
    m = messages.select("partition", "offset", "timestamp").withColumn(
        "__bucket", F.floor(F.col("offset") / F.lit(span)))
    bucket_max = m.groupBy("partition", "__bucket").agg(F.max("timestamp").alias("__bmax"))
    earlier = (Window.partitionBy("partition").orderBy("__bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = bucket_max.select("partition", "__bucket", F.max("__bmax").over(earlier).alias("__carry"))
    inside = (Window.partitionBy("partition", "__bucket").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    prior = F.greatest(F.col("__carry"), F.max("timestamp").over(inside))
    lateness = F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("timestamp"))
    return (join_small(m, carried, ["partition", "__bucket"])
            .withColumn("prior_max", prior)
            .withColumn("lateness_us", lateness)
            .where(F.col("lateness_us") > F.lit(tolerance_s * 1_000_000))
            .select("partition", "offset", "timestamp", "prior_max", "lateness_us"))


def resent_messages(messages: DataFrame) -> DataFrame:
    """Values delivered two or more times, with the first copy's position.

    Copies are rare, so values are first grouped by a 64-bit hash (an 8-byte
    shuffle instead of the whole value); only messages whose hash repeats are
    then grouped by the value itself, which also separates hash collisions.
    """
    keyed = messages.where(F.col("value").isNotNull()).select(
        F.xxhash64("value").alias("__h"), "partition", "offset", "value")
    repeated = (keyed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") >= 2).select("__h"))
    candidates = join_small(keyed, repeated, "__h", "left_semi")
    first = F.min(F.struct("partition", "offset"))
    return (candidates.groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_copies"), first.alias("__first"))
            .where(F.col("n_copies") >= 2)
            .select("value", "n_copies", F.col("__first.partition").alias("first_partition"),
                    F.col("__first.offset").alias("first_offset")))


def end_offsets(messages: DataFrame) -> DataFrame:
    """(partition, end_offset): the next offset after the last message."""
    return messages.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit of each (group, partition): greatest time, then offset."""
    key = F.struct("committed_at", "committed_offset")
    return (commits.groupBy("group_id", "partition")
            .agg(F.max_by(F.struct("committed_offset", "committed_at"), key).alias("c"))
            .select("group_id", "partition", "c.committed_offset", "c.committed_at"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's latest commit is behind the end of each partition."""
    lag = join_small(latest_commits(commits), end_offsets(messages), "partition", "left")
    return lag.select("group_id", "partition", "committed_offset", "committed_at", "end_offset",
                      (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def commit_rewinds(commits: DataFrame, span_s: int = 3600) -> DataFrame:
    """Commits whose offset is below the previous commit of the same group and partition.

    A busy group can hold a large share of all commits, so each is compared with
    the one before it within `span_s` seconds' commits only; the first of a span
    is compared with the last of the span before, in a table with a row per span.
    """
    # In order of time; of several at one time the largest offset comes first.
    place = F.struct("committed_at", F.col("committed_offset").isNull().alias("unknown"), (-F.col("committed_offset")).alias("back"))
    c = commits.select("group_id", "partition", place.alias("place"),
                       F.floor(F.unix_seconds("committed_at") / F.lit(span_s)).alias("span"))
    key = ["group_id", "partition"]
    inside = c.withColumn("prior", F.lag("place").over(Window.partitionBy(*key, "span").orderBy("place")))
    edges = (c.groupBy(*key, "span").agg(F.min("place").alias("place"), F.max("place").alias("last"))
             .withColumn("prior", F.lag("last").over(Window.partitionBy(*key).orderBy("span"))))
    pairs = inside.select(*key, "place", "prior").unionAll(edges.select(*key, "place", "prior"))
    return (pairs.select(*key, "place.committed_at", (-F.col("prior.back")).alias("from_offset"),
                         (-F.col("place.back")).alias("to_offset"))
            .where(F.col("to_offset") < F.col("from_offset"))
            .withColumn("replayed", F.col("from_offset") - F.col("to_offset")))


def resume_offsets(commits: DataFrame, group: str) -> DataFrame:
    """(partition, resume_offset) from a group's latest commits."""
    return (latest_commits(commits.where(F.col("group_id") == F.lit(group)))
            .select("partition", F.col("committed_offset").alias("resume_offset")))
