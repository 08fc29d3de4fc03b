import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tracklab.config import FEATURES, OK
from tracklab.operators import models as M
from tracklab.plans import training, tracks


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def models(spark, folder):
    return training.models_for(spark, folder)


def test_holdout_accuracy_beats_majority(spark, folder):
    r = training.genre_holdout_accuracy(spark, folder).first()
    assert r["n_train"] > 0 and r["n_test"] > 0
    assert r["accuracy"] > r["baseline_accuracy"]


def test_recommender_fits_better_than_constant(spark, folder, models):
    r = training.recommender_training_error(spark, folder).first()
    assert r["n_ratings"] == tracks.synthesize_ratings(spark, folder).count()
    assert r["rmse"] < r["rating_sd"] and r["min_prediction"] >= 0


def test_top_items_are_ranked_dot_products(spark, folder, models):
    top = training.top_items_per_user(spark, folder)
    users = models.recommender.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    items = models.recommender.itemFactors.select(F.col("id").alias("item_id_int"), F.col("features").alias("v"))
    joined = top.join(users, "user_id").join(items, "item_id_int")
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    bad = joined.where(F.abs(dot - F.col("score")) > 1e-4 * F.greatest(F.lit(1.0), F.abs("score"))).count()
    assert bad == 0
    n_items = items.count()
    per_user = top.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("item_id_int").alias("d"),
                                          F.collect_list(F.struct("rank", "score")).alias("rs"))
    for r in per_user.collect():
        assert r["n"] == r["d"] == min(10, n_items)
        scores = [s for _, s in sorted((x["rank"], x["score"]) for x in r["rs"])]
        assert all(a >= b for a, b in zip(scores, scores[1:])) and scores[-1] >= 0
    assert per_user.count() == users.count()


def test_clusters_are_a_converged_two_means(spark, folder, models):
    fit = {r["cluster_id"]: r for r in training.fit_audio_clusters(spark, folder).collect()}
    assert set(fit) == {0, 1}
    assert fit[0]["centre"][FEATURES.index("energy")] > fit[1]["centre"][FEATURES.index("energy")]
    scaled = models.clusterer.transform(models.prepared())
    scaled = M.assign_clusters(models.clusterer, models.prepared(), keep_scaled=True)
    means = scaled.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.get("scaled", i)).alias(f"m{i}") for i in range(len(FEATURES))]).collect()
    assert sum(r["n"] for r in means) == models.prepared().count()
    for r in means:
        assert r["n"] == fit[r["cluster_id"]]["n_tracks"]
        for i, c in enumerate(fit[r["cluster_id"]]["centre"]):
            assert r[f"m{i}"] == pytest.approx(c, rel=1e-4, abs=1e-9)
    catalog = training.cluster_catalog_tracks(spark, folder)
    counts = {r["cluster_id"]: r["count"] for r in catalog.groupBy("cluster_id").count().collect()}
    assert counts == {k: v["n_tracks"] for k, v in fit.items()}


def test_round_trip_scores_identically(spark, folder):
    got = {r["model"]: (r["n_scored"], r["n_equal"]) for r in training.model_round_trip(spark, folder).collect()}
    n_catalog = tracks.build_track_catalog(spark, folder).count()
    n_ratings = tracks.synthesize_ratings(spark, folder).count()
    assert got == {"classifier": (n_catalog, n_catalog), "clusterer": (n_catalog, n_catalog),
                   "recommender": (n_ratings, n_ratings)}


def test_added_model_reports(spark, folder, models):
    cov = training.recommendation_coverage(spark, folder).first()
    top = training.top_items_per_user(spark, folder)
    assert cov["n_recommended_items"] == top.select("item_id_int").distinct().count()
    assert 0 < cov["coverage"] <= 1 and 0 < cov["top_item_share"] <= 1
    prof = {r["cluster_id"]: r for r in training.cluster_profile(spark, folder).collect()}
    fit = {r["cluster_id"]: r["n_tracks"] for r in training.fit_audio_clusters(spark, folder).collect()}
    assert {k: v["n_tracks"] for k, v in prof.items()} == fit
    assert prof[0]["mean_energy"] > prof[1]["mean_energy"]


def test_missing_models_fail_clearly(spark):
    import tempfile
    with pytest.raises(FileNotFoundError, match="_COMPLETE"):
        training.load(spark, tempfile.mkdtemp(prefix="empty-"))


def test_catalog_genre_scores_beat_majority(spark, folder, models):
    scored = training.score_catalog_genres(spark, folder)
    n = scored.count()
    assert n == models.catalog().count()
    hits = scored.where(F.col("predicted_genre") == F.col("genre")).count()
    top = scored.groupBy("genre").count().agg(F.max("count")).first()[0]
    assert hits / n > top / n
    labels = set(models.labels) | {"unknown_genre_label"}
    assert {r[0] for r in scored.select("predicted_genre").distinct().collect()} <= labels


def test_genre_confusion_agrees_with_holdout(spark, folder):
    conf = training.genre_confusion(spark, folder).collect()
    hold = training.genre_holdout_accuracy(spark, folder).first()
    assert sum(r["n_test"] for r in conf) == hold["n_test"]
    hits = sum(r["accuracy"] * r["n_test"] for r in conf)
    assert hits / hold["n_test"] == pytest.approx(hold["accuracy"])
    for r in conf:
        assert r["top_confusion"] != r["genre"]
        assert (r["top_confusion"] is None) == (r["accuracy"] == 1.0)
