"""Parquet tables of the workload, read by name from a folder."""

from pyspark.sql import DataFrame, SparkSession

TRACK_ROWS = "track_rows"
TRACK_MESSAGES = "track_messages"
CONSUMER_COMMITS = "consumer_commits"
API_REQUESTS = "api_requests"
CLUSTER_DESCRIPTIONS = "cluster_descriptions"
LISTENING_EVENTS = "listening_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` (a Parquet file or folder) under `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))
