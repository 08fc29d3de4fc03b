"""Feature vectors, genre labels and scaling for the models."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tracklab.config import IMPUTED_FEATURES
from tracklab.functions.parsing import is_missing


def feature_array(cols=IMPUTED_FEATURES):
    """The nine features as one ordered ARRAY<DOUBLE>."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def incomplete(cols=IMPUTED_FEATURES) -> Column:
    """Whether a feature of the row is NULL or NaN."""
    return reduce(or_, [is_missing(c) for c in cols])


def assemble_features(prepared: DataFrame, cols=IMPUTED_FEATURES, keep=("id",), left_out: Observation = None) -> DataFrame:
    """Rows with all features present, each with its feature array.

    Rows with a NULL or NaN feature are left out rather than failing the
    job.  `left_out` counts them, as its metric `rows`, when the result is computed.
    """
    if left_out is not None:
        prepared = prepared.observe(left_out, F.count_if(incomplete(cols)).alias("rows"))
    return prepared.where(~incomplete(cols)).select(*keep, feature_array(cols).alias("features"))


def genre_counts(prepared: DataFrame, col: str = "genre") -> DataFrame:
    """Rows per genre label (NULL is one group)."""
    return prepared.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def index_labels(counts: DataFrame, col: str = "genre") -> DataFrame:
    """Number labels from 0 by descending count, ties by label text.

    The NULL label, if present, comes last, so its index equals the number of
    labels.  `counts` has one row per distinct label, so the ordering window
    runs over that small table, not over the tracks.
    """
    order = Window.orderBy(F.col(col).isNull(), F.col("n_rows").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(order) - 1).cast("int").alias("genre_index"),
                         "n_rows")


def label_list(counts: DataFrame, col: str = "genre") -> list:
    """Labels in index order (NULL excluded); one entry per distinct label."""
    rows = (counts.where(F.col(col).isNotNull())
            .orderBy(F.col("n_rows").desc(), F.col(col).asc()).collect())
    return [r[col] for r in rows]


def decode_label(index_col, labels: list, default: str) -> F.Column:
    """Label for a class index; the missing-label class or out of range gives default."""
    arr = F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")
    idx = F.col(index_col) if isinstance(index_col, str) else index_col
    return F.coalesce(F.get(arr, idx.cast("int")), F.lit(default))
