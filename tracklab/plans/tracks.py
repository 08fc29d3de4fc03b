"""Jobs over the source track table: typing, cleaning and reports.

Every job takes the session and the folder holding the tables and returns a
DataFrame; nothing is collected except the nine feature means, which
imputation needs as constants.
"""

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tracklab.config import IMPUTED_FEATURES
from tracklab.config import RATING_SCALE
from tracklab.functions.hashing import item_id, keyed_noise, pseudo_user
from tracklab.functions.parsing import is_finite, parse_popularity
from tracklab.sources.snapshots import SnapshotTable
from tracklab.operators import catalog as cat
from tracklab.operators import features as feat
from tracklab.operators import ratings as rt
from tracklab.operators import reports as rep
from tracklab.operators.similar_tracks import similar_tracks
from tracklab.operators.tracks import clean_popularity as _clean
from tracklab.operators.tracks import prepare_tracks, type_tracks
from tracklab.session import log, materialize, run_dir
from tracklab.sources.catalog import read_catalog, write_catalog
from tracklab.sources.tables import TRACK_ROWS, read_table


def raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRACK_ROWS)


def typed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_tracks(raw_tracks(spark, tables_dir))


def clean_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(typed_tracks(spark, tables_dir))


def prepared(spark: SparkSession, tables_dir: str):
    """(prepared tracks, feature means) for the tables in `tables_dir`."""
    return prepare_tracks(typed_tracks(spark, tables_dir))


def save_means(spark: SparkSession, means: dict, path: str) -> None:
    """Write the nine imputation means as a small table (one row per feature)."""
    spark.createDataFrame([(f, float(m)) for f, m in means.items()],
                          "feature STRING, mean DOUBLE").coalesce(1).write.parquet(path)


def load_means(spark: SparkSession, path: str) -> dict:
    return {r["feature"]: r["mean"] for r in spark.read.parquet(path).collect()}


# ------------------------------------------------------------------ queries

def read_typed_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rows under the fixed 20-column schema; unparsable numbers NULL."""
    return typed_tracks(spark, tables_dir)


def clean_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks with a numeric popularity (NaN kept), with that number."""
    return clean_tracks(spark, tables_dir).select("id", "popularity_numeric")


def impute_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features with gaps filled by the mean over cleaned tracks; means saved."""
    df, means = prepared(spark, tables_dir)
    save_means(spark, means, f"{run_dir(spark, 'imputation-means')}")
    return df.select("id", *IMPUTED_FEATURES)


def feature_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, NaN and unparsable counts of each feature before cleaning."""
    return rep.feature_missing_report(raw_tracks(spark, tables_dir))


def popularity_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per kind of popularity text and whether the filter keeps them."""
    return rep.popularity_parse_report(raw_tracks(spark, tables_dir))


def genre_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: usable tracks, mean popularity, mean imputed energy."""
    df, _ = prepared(spark, tables_dir)
    return rep.genre_feature_profile(df)


def popularity_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: cleaned tracks and their mean popularity."""
    return rep.popularity_by_year(clean_tracks(spark, tables_dir))


def duplicate_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids listed more than once and their number of versions."""
    return rep.duplicate_track_ids(raw_tracks(spark, tables_dir))


def artist_track_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 artists by distinct tracks."""
    return rep.artist_track_counts(raw_tracks(spark, tables_dir))


def artist_genre_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: rows and distinct genres."""
    return rep.artist_genre_spread(raw_tracks(spark, tables_dir))


def approx_artists_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: rows and estimated distinct artists."""
    return rep.approx_artists_per_genre(typed_tracks(spark, tables_dir))


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of each imputed feature."""
    df, _ = prepared(spark, tables_dir)
    return rep.approx_feature_quantiles(df)


def hash_track_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct track ids with item id and pseudo-user."""
    return rt.hash_track_ids(raw_tracks(spark, tables_dir))


def item_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids shared by several distinct track ids."""
    return rt.item_id_collisions(hash_track_ids(spark, tables_dir))


def pseudo_user_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of distinct tracks per pseudo-user."""
    return rt.pseudo_user_collisions(hash_track_ids(spark, tables_dir))


def synthesize_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in ratings: one per cleaned track with a finite rating."""
    return rt.synthesize_ratings(clean_tracks(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per half-point bin."""
    return rt.rating_histogram(synthesize_ratings(spark, tables_dir))


def preview_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five ratings by item id, user id, rating."""
    return rt.preview_ratings(synthesize_ratings(spark, tables_dir))


def training_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of each training preparation stage, in one pass.

    Every stage is a filter of the source rows (cleaned rows, rows with a
    finite rating), so all counts come from one aggregation of flags.
    """
    typed = typed_tracks(spark, tables_dir)
    pop = parse_popularity("popularity")
    rating = pop / F.lit(RATING_SCALE) + keyed_noise("id")
    rated = pop.isNotNull() & is_finite(rating)
    return typed.agg(
        F.count(F.lit(1)).alias("n_source"),
        F.count_if(pop.isNotNull()).alias("n_clean"),
        F.count_if(rated).alias("n_ratings"),
        F.count_distinct(F.when(rated, pseudo_user("track_id"))).alias("n_users"),
        F.count_distinct(F.when(rated, item_id("track_id"))).alias("n_items"),
        F.count_if(pop.isNotNull()).alias("n_catalog"))


def build_track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog scoring reads, overwritten as a Parquet table."""
    df, _ = prepared(spark, tables_dir)
    path = run_dir(spark, "catalog")
    write_catalog(cat.build_catalog(df), path)
    return read_catalog(spark, path)


def index_genre_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre labels numbered by descending frequency; NULL genre last."""
    return feat.index_labels(feat.genre_counts(clean_tracks(spark, tables_dir)))


def assemble_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine imputed features of each cleaned track as one array; tracks left out are counted in the log."""
    df, _ = prepared(spark, tables_dir)
    left_out = Observation("left-out")
    vectors = materialize(feat.assemble_features(df, left_out=left_out), "feature-vectors")
    log.info("tracks left out for missing features: %d", left_out.get["rows"])
    return vectors


def scaled_tracks(spark: SparkSession, tables_dir: str, keep=("id",)) -> DataFrame:
    """The columns `keep` of cleaned tracks and their features, each divided by its sample deviation."""
    df, _ = prepared(spark, tables_dir)
    vecs = feat.assemble_features(df, keep=keep).withColumn("fv", array_to_vector("features"))
    scaler = StandardScaler(inputCol="fv", outputCol="sv", withMean=False, withStd=True).fit(vecs)
    scaler.write().save(run_dir(spark, "feature-scaler"))
    return scaler.transform(vecs).select(*keep, vector_to_array("sv").alias("scaled"))


def scale_audio_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features divided by their sample deviation, without centring."""
    return scaled_tracks(spark, tables_dir)


def similar_sounding_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every track the ten that sound most like it, by its latest listing."""
    latest = F.max_by("scaled", "id").alias("position")
    return similar_tracks(scaled_tracks(spark, tables_dir, ("id", "track_id")).groupBy("track_id").agg(latest))


def upsert_track_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track id, the listing with the largest id winning.

    The cleaned rows are merged into an empty catalog and the result is
    written as the catalog's first snapshot.
    """
    df, _ = prepared(spark, tables_dir)
    table = SnapshotTable(spark, run_dir(spark, "latest-catalog"))
    table.merge(cat.latest_rows(df), lambda cur, inc: cat.merge_latest(cur, inc))
    return table.read()
