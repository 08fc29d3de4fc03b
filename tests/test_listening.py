"""The listening log's ratings and recommender, and the audits of topic and requests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklab.operators.catalog import build_catalog
from tracklab.operators.distributions import compare_columns
from tracklab.operators.listening import dense_ids, merge_ratings, rated_plays
from tracklab.operators.tracks import prepare_tracks
from tracklab.plans import topic, training

AT = dt.datetime(2024, 5, 1)
EVENTS = "event_id long, user_id long, track_id string, played_at timestamp, rating double"


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_latest_rating_wins_in_any_order_of_merges(spark):
    # Made-up plays: a late row, a tie in time, an unrated replay, NaN, no user, and a copy.
    hour = dt.timedelta(hours=1)
    rows = [(1, 7, "a", AT + hour, 4.0), (2, 7, "a", AT, 1.0), (3, 7, "b", AT, 2.0), (4, 7, "b", AT, 3.0), (5, 7, "a", AT + 2 * hour, None),
            (6, 8, "a", AT, float("nan")), (7, None, "a", AT, 5.0), (8, 8, " a", AT, 0.5), (8, 8, " a", AT, 0.5)]
    want = {(7, "a", 4.0, 1), (7, "b", 3.0, 4), (8, " a", 0.5, 8)}
    parts = [rated_plays(spark.createDataFrame(rows[i:j], EVENTS)) for i, j in [(0, 9), (4, 9), (0, 4), (2, 6)]]
    for order in ([0], [1, 2], [2, 1, 2], [3, 0, 1]):
        merged = None
        for i in order:
            merged = merge_ratings(merged, parts[i])
        assert {tuple(r)[:4] for r in merged.collect()} == want


def test_ids_are_dense_and_distinct(spark):
    ids = dense_ids(spark.range(5000).select((F.col("id") % 1000 - 500).alias("k")), "k", "n", parts=7).collect()
    assert sorted(r.n for r in ids) == list(range(1000)) and len({r.k for r in ids}) == 1000


def test_gap_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    a, b = rng.normal(0, 1, 300).round(1), rng.normal(0.5, 2, 500).round(1)
    frame = lambda x: spark.createDataFrame([(float(v), 0.0) for v in x], "x double, same double")
    got = {r.feature: r for r in compare_columns(frame(a), frame(b), ["x", "same"]).collect()}
    gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in [*a, *b])
    assert (got["x"].n_a, got["x"].n_b) == (300, 500) and got["same"].gap == 0
    assert [got["x"].gap, got["x"].mean_a, got["x"].mean_b] == pytest.approx([gap, a.mean(), b.mean()])
    none = compare_columns(frame([]), frame(b), ["x"]).first()
    assert (none.n_a, none.mean_a, none.gap) == (0, None, None) and none.n_b == 500


def test_reconciled_counts_explain_the_difference(spark):
    folder = data_dir("sf0.01")
    off = topic.reconcile_topic_with_source(spark, folder).agg(F.sum(F.col("n_messages") - F.col("n_source"))).first()[0]
    accepted = topic.split_malformed_messages(spark, folder).where("valid").count()
    assert off == accepted - topic.publish_track_file(spark, folder).count()


def test_models_of_ingested_files_equal_those_of_the_records(spark):
    folder = data_dir("sf0.001")
    records, _ = prepare_tracks(topic.batch_rows_typed(spark, folder))
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    assert same_rows(rounded(training.train_ingested_tracks(spark, folder)), rounded(build_catalog(records)))
