"""Empty tables, lost parts of a model set, and results that must not depend on the machine."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_tracks import SCHEMA, _track
from tracklab.functions.parsing import parse_decimal, parse_int, popularity_kind
from tracklab.operators import features as feat
from tracklab.operators import models as M
from tracklab.operators.tracks import clean_popularity, feature_means, impute_features, type_tracks
from tracklab.plans import training
from tracklab.session import spread


def test_a_number_ends_before_a_line_break(spark):
    df = spark.createDataFrame([("0.5\n",), ("4\n",), ("34\n",)], "t STRING")
    for r in df.select(parse_decimal("t").alias("d"), parse_int("t").alias("i"), popularity_kind("t").alias("k")).collect():
        assert (r.d, r.i, r.k) == (None, None, "text")


def test_forest_does_not_depend_on_input_partitions(spark):
    clean = clean_popularity(training.typed_tracks(spark, data_dir("sf0.01")))
    rows = impute_features(clean, feature_means(clean)).persist()
    labels = feat.label_list(feat.genre_counts(rows))
    got = []
    for n in (4, 16):
        model = M.fit_classifier(spread(rows.repartition(n), "id"), labels)
        got.append({r.id: r.g for r in M.predict_genres(model, rows, labels, out="g").select("id", "g").collect()})
    rows.unpersist()
    assert got[0] == got[1]


def test_a_lost_recommender_is_an_error_and_a_skipped_one_is_not(spark, tmp_path):
    for part in (training.COMPLETE, "classifier", "clusterer", "labels", "catalog", "means", "ratings"):
        (tmp_path / part).mkdir()
    with pytest.raises(FileNotFoundError, match="recommender"):
        training.load(spark, str(tmp_path))
    (tmp_path / training.NO_RECOMMENDER).mkdir()
    models = training.load(spark, str(tmp_path))
    assert models.recommender is None and models.top_items().count() == 0


def test_a_batch_without_clean_rows_is_named(spark, tmp_path):
    rows = spark.createDataFrame([_track(1), _track(2, pop="n/a")], SCHEMA)
    typed = type_tracks(rows).withColumn("batch_no", F.col("id").cast("int"))
    with pytest.raises(ValueError, match="batch 2"):
        training.train_per_batch(spark, typed, str(tmp_path))
