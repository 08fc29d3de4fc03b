"""The catalog that scoring uses to describe recommended items.

`build_catalog` keeps every cleaned track (repeats included), as training
exports it.  `merge_latest` maintains a catalog with one row per track id
where the listing with the largest source id wins; merging is associative,
commutative and idempotent, so chunks can arrive in any order or twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.config import IMPUTED_FEATURES
from tracklab.functions.hashing import item_id

CATALOG_COLUMNS = ["artist_name", "track_name", "track_id", "item_id_int", "genre",
                   "popularity_numeric", *IMPUTED_FEATURES]
LATEST_COLUMNS = ["track_id", "id", "artist_name", "track_name", "genre",
                  "popularity_numeric", "item_id_int", "energy_imputed"]


def build_catalog(prepared: DataFrame) -> DataFrame:
    """Catalog rows from prepared tracks: display columns, item id, features."""
    return prepared.withColumn("item_id_int", item_id("track_id")).select(*CATALOG_COLUMNS)


def latest_rows(prepared: DataFrame) -> DataFrame:
    """Rows in the shape of the one-row-per-track catalog, before merging."""
    return prepared.withColumn("item_id_int", item_id("track_id")).select(*LATEST_COLUMNS)


def merge_latest(current: DataFrame, incoming: DataFrame, key: str = "track_id",
                 version: str = "id") -> DataFrame:
    """Merge incoming rows into the current table: largest `version` per key wins.

    `max_by` is aggregated partially on each executor before the shuffle, so
    a hot key is reduced map-side instead of gathering all its rows.
    """
    rows = incoming if current is None else current.unionByName(incoming)
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(F.col(version), *[F.col(c) for c in others if c != version]))
    return rows.groupBy(key).agg(best.alias("r")).select(key, *[F.col(f"r.{c}").alias(c) for c in others])
