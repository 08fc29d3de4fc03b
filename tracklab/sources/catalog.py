"""The catalog table scoring reads: Parquet, written anew by each training run."""

from pyspark.sql import DataFrame, SparkSession


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog to a new folder `path`.

    Training writes each catalog into its own version folder, so a newer
    catalog replaces an older one for readers without deleting it.
    """
    catalog.write.parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The catalog at `path`, read with its stored schema."""
    return spark.read.parquet(path)
