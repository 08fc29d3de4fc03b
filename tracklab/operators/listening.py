"""Ratings from the listening log, and integer ids for their users and tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.functions.parsing import is_finite
from tracklab.session import join_small, materialize

# Parts that ids are numbered in; their totals are summed in one small scan.
ID_PARTS = 1024


def rated_plays(events: DataFrame) -> DataFrame:
    """(user_id, track_id, rating, event_id, rated_at) of plays by a known user with a finite rating."""
    return (events.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull() & is_finite("rating"))
            .select("user_id", "track_id", "rating", "event_id", F.col("played_at").alias("rated_at")))


def merge_ratings(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest rating of each (user, track) in both tables; `current` may be None.

    Latest is by rated_at, then event_id, so the order of merges and repeated
    merges don't matter.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    latest = F.max(F.struct("rated_at", "event_id", "rating")).alias("r")
    return (rows.groupBy("user_id", "track_id").agg(latest)
            .select("user_id", "track_id", "r.rating", "r.event_id", "r.rated_at"))


def dense_ids(df: DataFrame, key: str, out: str, parts: int = ID_PARTS) -> DataFrame:
    """(key, out): each distinct value of `key` with an integer of its own, from 0.

    Values are numbered within hash parts of bounded size; no task sees them all.
    """
    keys = materialize(df.select(key).distinct().withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts))), f"{key}-values")
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # At most `parts` rows.
    firsts = (keys.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
              .select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__first")))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(key))
    return (keys.join(F.broadcast(firsts), "__part")
            .select(key, (F.col("__first") + within - 1).cast("int").alias(out)))


def with_model_ids(ratings: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Ratings with the integer ids `user` and `item`; those with an unknown user or track go."""
    return join_small(join_small(ratings, tracks, "track_id"), users, "user_id")


def add_history(events: DataFrame, key: str, name: str) -> DataFrame:
    """Add <name>_plays and <name>_mean_rating over the events of the same `key` at earlier instants.

    A key may hold a large share of all events, so its hours are summed first, and only
    the events of one hour are gone through in order.  Plays count rated or not; a mean
    without finite ratings is NULL.
    """
    instant = F.unix_micros("played_at")
    finite = F.col("rating").isNotNull() & is_finite("rating")
    marked = events.withColumns({"__at": instant, "__hour": F.floor(instant / 3_600_000_000), "__plays": F.lit(1).cast("long"),
                                 "__rated": finite.cast("long"), "__stars": F.when(finite, F.col("rating")).otherwise(0.0)})
    sums = ["__plays", "__rated", "__stars"]
    hours = marked.groupBy(key, "__hour").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(key, "__hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_carried") for c in sums])
    within = Window.partitionBy(key, "__hour").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    plays, rated, stars = (F.col(f"{c}_carried") + F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums)
    return (join_small(marked, carried, [key, "__hour"])
            .withColumns({f"{name}_plays": plays, f"{name}_mean_rating": F.when(rated > 0, stars / rated)})
            .select(*events.columns, f"{name}_plays", f"{name}_mean_rating"))


def rating_history(events: DataFrame) -> DataFrame:
    """Every rating by a known user, with what the user's and the track's earlier events told when it was given."""
    events = materialize(events.dropDuplicates(["event_id"]).select("event_id", "user_id", "track_id", "played_at", "rating"), "distinct-plays")
    known = add_history(events, "track_id", "track").where("user_id IS NOT NULL")
    rated = add_history(known, "user_id", "user").where(F.col("rating").isNotNull() & is_finite("rating"))
    return rated.select("event_id", "user_id", "track_id", "rating", "user_plays", "user_mean_rating", "track_plays", "track_mean_rating")
