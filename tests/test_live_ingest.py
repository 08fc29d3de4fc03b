"""Live ingest: saved batches stay as they are, and later runs need nothing but the ledger."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklab.operators import messages as msg
from tracklab.plans import topic as plans
from tracklab.streaming import live

SIZE = 97


@pytest.fixture(scope="module")
def feed(spark):
    """The topic as files in order of their arrival."""
    folder = tempfile.mkdtemp(prefix="feed-")
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "track_messages.parquet"))
    src.repartitionByRange(6, "partition", "offset").write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1000 + i, 1000 + i))
    return src, folder, files


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def files_below(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names}


def test_lag_counts_from_the_newest_record(spark):
    folder = data_dir("sf0.001")
    begun = live.now()
    got = plans.batch_ingest_lag(spark, folder).collect()
    times = msg.accepted(plans.messages(spark, folder), keep=("timestamp",)).agg(F.min("timestamp"), F.max("timestamp")).first()
    assert [(r.batch_no, r.oldest_at, r.newest_at) for r in got] == [(1, *times)]
    assert got[0].span_seconds == (times[1] - times[0]).total_seconds()
    written = spark.createDataFrame(got).select(F.unix_micros("written_at")).first()[0]
    assert begun <= written <= live.now()
    assert got[0].delay_seconds == pytest.approx((got[0].written_at - got[0].newest_at).total_seconds())


def test_scan_stops_where_the_cap_falls(spark):
    kept = plans.capped(spark, data_dir("sf0.01"), size=500)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(LessThan(partition," in plan and "LessThan(offset," in plan
    assert kept.groupBy("batch_no").count().orderBy("batch_no").collect() == [(1, 500), (2, 500), (3, 500)]
