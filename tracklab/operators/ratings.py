"""Item ids, pseudo-users and the stand-in explicit ratings.

There are no real listening events: every cleaned track becomes one rating
by the pseudo-user its id hashes to, from its popularity plus keyed noise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.config import RATING_SCALE, USER_BUCKETS
from tracklab.functions.hashing import item_id, keyed_noise, pseudo_user
from tracklab.functions.parsing import is_finite


def hash_track_ids(track_ids: DataFrame, col: str = "track_id") -> DataFrame:
    """One row per distinct non-NULL track id with its item id and user bucket."""
    ids = track_ids.select(col).where(F.col(col).isNotNull()).distinct()
    return ids.select(F.col(col).alias("track_id"), item_id(col).alias("item_id_int"),
                      pseudo_user(col).alias("user_id"))


def synthesize_ratings(clean: DataFrame, buckets: int = USER_BUCKETS,
                       scale: float = RATING_SCALE) -> DataFrame:
    """One rating per cleaned track: popularity / scale + noise keyed by id.

    Non-finite ratings (NaN or infinite popularity) are dropped.
    """
    rating = F.col("popularity_numeric") / F.lit(scale) + keyed_noise("id")
    return (clean.select(pseudo_user("track_id", buckets).alias("user_id"),
                         item_id("track_id").alias("item_id_int"),
                         rating.alias("rating"))
            .where(is_finite("rating")))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings counted in half-point bins."""
    return (ratings.groupBy((F.floor(F.col("rating") * 2) / 2).cast("double").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("n_ratings")))


def preview_ratings(ratings: DataFrame, n: int = 5) -> DataFrame:
    """The first n ratings by item id, user id and rating, ranked 1..n."""
    order = [F.col("item_id_int"), F.col("user_id"), F.col("rating")]
    first = ratings.orderBy(*order).limit(n)
    return first.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                        "user_id", "item_id_int", "rating")


def item_id_collisions(ids: DataFrame) -> DataFrame:
    """Item ids shared by two or more distinct track ids, with those ids."""
    return (ids.groupBy("item_id_int")
            .agg(F.count(F.lit(1)).alias("n_track_ids"),
                 F.array_sort(F.collect_list("track_id")).alias("track_ids"))
            .where(F.col("n_track_ids") >= 2))


def pseudo_user_collisions(ids: DataFrame) -> DataFrame:
    """Histogram: how many users hold each number of distinct track ids."""
    per_user = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_track_ids"))
    return per_user.groupBy("n_track_ids").agg(F.count(F.lit(1)).alias("n_users"))
