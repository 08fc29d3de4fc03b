"""Best items by factor length against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import Observation

from tracklab.config import IMPUTED_FEATURES, SOURCE_COLUMNS
from tracklab.operators import features as feat, models as M
from tracklab.operators.top_items import best_items, try_items
from tracklab.operators.tracks import type_tracks
from tracklab.plans.training import prepare_and_persist
from tracklab.session import fit_blocks, fit_partitions, spread

FACTORS = "id int, features array<float>"


@pytest.mark.parametrize("chunk", [1_000_000, 900])
def test_best_items_equal_full_scoring(spark, chunk):
    rng = np.random.default_rng(1)
    users = rng.random((300, 8)).astype(np.float32)
    items = (rng.random((5000, 8)) * rng.lognormal(0, 1, (5000, 1))).astype(np.float32)
    users[7] = 0
    table = lambda x: spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], FACTORS)
    found = {}
    for r in best_items(table(users), table(items), 10, chunk).orderBy("id", "rank").collect():
        found.setdefault(r.id, []).append((r.item, r.score))
    full = users @ items.T
    assert found.keys() == set(range(300))
    for i, best in found.items():
        at, scores = zip(*best)
        assert len(set(at)) == 10 and np.allclose(scores, -np.sort(-full[i])[:10], rtol=1e-5)
        assert np.allclose(scores, full[i, list(at)], rtol=1e-5)


def test_only_the_longest_items_reach_the_driver(spark, monkeypatch):
    collected, frame = [], type(spark.range(0))
    to_arrow = frame.toArrow

    def counted(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(frame, "toArrow", counted)
    monkeypatch.setattr(frame, "toPandas", lambda df: counted(df).to_pandas())
    # The longest items point away from the user, so all others have to be tried.
    items = spark.range(4000).selectExpr("int(id) id", "IF(id < 400, array(0f, float(9000 - id)), array(float(id), 0f)) features")
    one = spark.createDataFrame([(1, [1.0, 0.0])], FACTORS)
    best = best_items(one, items, 10, 300).orderBy("rank").collect()
    assert [(r.item, r.score) for r in best] == [(i, float(i)) for i in range(3999, 3989, -1)]
    assert sum(len(t) for t in collected) < 400


def test_long_items_spare_most_products():
    rng = np.random.default_rng(2)
    users, items = rng.random((500, 8)), rng.random((20_000, 8)) * rng.lognormal(0, 1, (20_000, 1))
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    scores, ids, more, products = try_items(users, items, np.full((500, 10), -np.inf), np.full((500, 10), -1))
    assert np.allclose(scores, -np.sort(-(users @ items.T), 1)[:, :10])
    assert not more.any() and products < 0.2 * len(users) * len(items)


def test_few_or_no_items(spark):
    one = spark.createDataFrame([(3, [1.0, 2.0])], FACTORS)
    assert [tuple(r) for r in best_items(one, one, 10).collect()] == [(3, 1, 3, 5.0)]
    assert best_items(one, one.limit(0), 10).count() == best_items(one.limit(0), one, 10).count() == 0


def test_fits_grow_with_the_rows(spark):
    assert fit_partitions(1000) == 32 and fit_partitions(10**9) == 1000
    assert fit_blocks(1000) == 10 and fit_blocks(10**9) == 1000
    assert spread(spark.range(10).withColumnRenamed("id", "k"), "k").rdd.getNumPartitions() == 32


def test_models_are_fitted_on_tracks_without_their_texts(spark, tmp_path):
    row = {c: "0.5" for c in SOURCE_COLUMNS} | {"popularity": "40", "genre": "folk", "track_id": "a" * 22}
    tracks = spark.createDataFrame([row | {"id": str(i)} for i in range(5)]).select(*SOURCE_COLUMNS)
    fitted, ratings, _ = prepare_and_persist(spark, type_tracks(tracks), str(tmp_path / "models"))
    assert sorted(fitted.columns) == sorted(["id", "genre", *IMPUTED_FEATURES])
    assert fitted.count() == ratings.count() == 5


def test_equally_near_clusters_give_the_first(spark):
    rows = [tuple([float(v)] * 9) for v in (0, 0, 4, 4, 2)]
    table = spark.createDataFrame(rows, IMPUTED_FEATURES)
    model = M.fit_clusterer(table.where("energy_imputed != 2"))
    centres = M.cluster_centres(model)
    middle = [(a + b) / 2 * s for a, b, s in zip(*centres, model.stages[1].std)]
    got = M.assign_clusters(model, spark.createDataFrame([tuple(map(float, middle)), rows[0], rows[2]], IMPUTED_FEATURES)).collect()
    assert [r.cluster_id for r in got] == [0, 1, 0]


def test_left_out_rows_are_counted(spark):
    rows = spark.createDataFrame([(1, *[0.5] * 9), (2, *[0.5] * 8, None), (3, float("nan"), *[0.5] * 8)], ["id", *IMPUTED_FEATURES])
    seen = Observation("left-out-test")
    assert [r.id for r in feat.assemble_features(rows, left_out=seen).collect()] == [1]
    assert seen.get["rows"] == 2
