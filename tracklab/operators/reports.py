"""Data-quality and profile reports over track records.

Each report is one grouped aggregation (map-side partial aggregation, then a
shuffle on the group key).  Reports over the nine features aggregate all
features in one pass and unpivot the single result row afterwards.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklab.config import FEATURES, IMPUTED_FEATURES, SOURCE_COLUMNS
from tracklab.functions.parsing import empty_to_null, is_finite, parse_decimal, popularity_kind
from tracklab.session import join_small


def _unpivot(row_df: DataFrame, features, fields) -> DataFrame:
    """Turn one wide row `<feature>__<field>` into one row per feature."""
    structs = [F.struct(F.lit(f).alias("feature"),
                        *[F.col(f"{f}__{k}").alias(k) for k in fields]) for f in features]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def feature_missing_report(raw: DataFrame) -> DataFrame:
    """Per feature: rows, NULL after typing, NaN, and non-empty text typed NULL.

    `raw` has the feature columns as text; they are typed here with the track
    schema, so one pass over the raw rows is enough.
    """
    aggs = []
    for c in FEATURES:
        t = parse_decimal(empty_to_null(c))
        aggs += [F.count(F.lit(1)).alias(f"{c}__n_rows"),
                 F.count_if(t.isNull()).alias(f"{c}__n_null"),
                 F.count_if(F.isnan(t)).alias(f"{c}__n_nan"),
                 F.count_if(t.isNull() & (F.col(c) != F.lit(""))).alias(f"{c}__n_unparsable")]
    return _unpivot(raw.agg(*aggs), FEATURES, ["n_rows", "n_null", "n_nan", "n_unparsable"])


def popularity_parse_report(raw: DataFrame) -> DataFrame:
    """How many rows of each popularity kind there are, and which survive."""
    return (raw.groupBy(popularity_kind("popularity").alias("kind"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("kept", F.col("kind").isin("number", "nan")))


def genre_feature_profile(prepared: DataFrame) -> DataFrame:
    """Per genre: tracks, mean finite popularity and mean imputed energy."""
    return prepared.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg(F.when(is_finite("popularity_numeric"), F.col("popularity_numeric"))).alias("mean_popularity"),
        F.avg("energy_imputed").alias("mean_energy"))


def popularity_by_year(clean: DataFrame) -> DataFrame:
    """Per release year (text): tracks and mean finite popularity."""
    return clean.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg(F.when(is_finite("popularity_numeric"), F.col("popularity_numeric"))).alias("mean_popularity"))


def duplicate_track_ids(raw: DataFrame) -> DataFrame:
    """Track ids listed more than once, with their number of distinct versions.

    A version is the combination of the 18 columns other than id and
    track_id, NULLs equal.  Repeats are rare, so the ids listed twice or more
    are found first by shuffling only the id; the full rows of those ids are
    then counted.  The distinct count is planned as two aggregations (by id
    and version, then by id), each combining map-side, so a hot track id does
    not gather its rows in one place.
    """
    others = [c for c in SOURCE_COLUMNS if c not in ("id", "track_id")]
    repeated = (raw.groupBy("track_id").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") >= 2).select("track_id"))
    rows = join_small(raw.select("track_id", *others), repeated, "track_id", "left_semi")
    return rows.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*others)).alias("n_variants"))


def _artists(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("artist_name").isNotNull() & (F.col("artist_name") != F.lit("")))


def artist_track_counts(raw: DataFrame, top: int = 20) -> DataFrame:
    """Top artists by distinct track ids, then rows, then name."""
    counts = _artists(raw).groupBy("artist_name").agg(
        F.count_distinct("track_id").alias("n_tracks"),
        F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_tracks").desc(), F.col("n_rows").desc(), F.col("artist_name").asc()]
    best = counts.orderBy(*order).limit(top)
    # The window runs over the `top` rows left after the top-k, not the table.
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "artist_name", "n_tracks", "n_rows")


def artist_genre_spread(raw: DataFrame) -> DataFrame:
    """Per artist: rows and distinct non-empty genre texts."""
    genre = F.when(F.col("genre") != F.lit(""), F.col("genre"))
    return _artists(raw).groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(genre).alias("n_genres"))


def approx_artists_per_genre(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per genre: exact rows and a HyperLogLog++ estimate of distinct artists."""
    return typed.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("artist_name", rsd).cast("double").alias("approx_artists"))


def approx_feature_quantiles(prepared: DataFrame, qs=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each imputed feature (Greenwald-Khanna sketch).

    Rank error is at most 1/accuracy of the row count; all nine sketches
    are built in one pass.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for f, c in zip(FEATURES, IMPUTED_FEATURES):
        aggs.append(F.percentile_approx(c, list(qs), accuracy).alias(f"{f}__values"))
    row = prepared.agg(*aggs)
    structs = [F.struct(F.lit(f).alias("feature"), F.lit(q).alias("q"),
                        F.get(F.col(f"{f}__values"), i).alias("value"), F.col("n").alias("n"))
               for f in FEATURES for i, q in enumerate(qs)]
    return row.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
