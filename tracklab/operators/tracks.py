"""Typing, cleaning and imputation of track records.

Track records arrive as 20 text fields.  `type_tracks` applies the fixed
track schema, `clean_popularity` drops tracks without a numeric popularity,
and `impute_features` fills missing audio features with the mean over the
cleaned tracks, as training does.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklab.config import (DOUBLE_COLUMNS, FEATURES, INT_COLUMNS, SOURCE_COLUMNS)
from tracklab.functions.parsing import (empty_to_null, is_missing, parse_decimal, parse_int,
                                        parse_popularity)


def type_tracks(raw: DataFrame, keep=()) -> DataFrame:
    """Apply the 20-column track schema to text records.

    Empty text is NULL everywhere.  Integers and decimals that do not parse
    become NULL while the row is kept; 'NaN' is NaN.  Columns in `keep` are
    carried along unchanged in front.
    """
    cols = [F.col(k) for k in keep]
    for c in SOURCE_COLUMNS:
        v = empty_to_null(c)
        if c in INT_COLUMNS:
            v = parse_int(v)
        elif c in DOUBLE_COLUMNS:
            v = parse_decimal(v)
        cols.append(v.alias(c))
    return raw.select(*cols)


def clean_popularity(tracks: DataFrame) -> DataFrame:
    """Add `popularity_numeric` and drop tracks where it is NULL (NaN stays)."""
    return (tracks.withColumn("popularity_numeric", parse_popularity("popularity"))
            .where(F.col("popularity_numeric").isNotNull()))


class FeatureError(ValueError):
    """A feature cannot be imputed: it has no usable value or an infinite one."""


def feature_means(tracks: DataFrame, features=FEATURES, where: str = "") -> dict:
    """Mean of each feature over values that are neither NULL nor NaN.

    One aggregation pass over the table; the result is nine numbers.  Raises
    FeatureError naming the feature if it has no usable value or an infinite
    one, since its mean would be meaningless.
    """
    aggs = []
    for c in features:
        usable = F.when(~is_missing(c), F.col(c))
        aggs += [F.avg(usable).alias(f"{c}__mean"),
                 F.count(usable).alias(f"{c}__n"),
                 F.count(F.when(F.abs(usable) == F.lit(float("inf")), 1)).alias(f"{c}__inf")]
    row = tracks.agg(*aggs).first()
    means = {}
    for c in features:
        if row[f"{c}__n"] == 0:
            raise FeatureError(f"feature {c!r}{where} has no usable value to impute from")
        if row[f"{c}__inf"] > 0:
            raise FeatureError(f"feature {c!r}{where} has infinite values; its mean is undefined")
        means[c] = float(row[f"{c}__mean"])
    return means


def impute_features(tracks: DataFrame, means: dict) -> DataFrame:
    """Add `<feature>_imputed`: the value when present, else the given mean."""
    return tracks.withColumns({
        f"{c}_imputed": F.when(is_missing(c), F.lit(m)).otherwise(F.col(c))
        for c, m in means.items()
    })


def prepare_tracks(typed: DataFrame, features=FEATURES):
    """Clean and impute typed tracks: returns (prepared DataFrame, means)."""
    clean = clean_popularity(typed)
    means = feature_means(clean, features)
    return impute_features(clean, means), means
