"""Tracks heard together and similar tracks against comparisons of all pairs."""

from collections import defaultdict

import numpy as np
import pytest
from tracklab.operators.similar_tracks import near_lists, similar_tracks

PLAYS = "user_id long, track_id string"


def all_overlaps(plays: list[tuple]) -> list[tuple]:
    listeners = defaultdict(set)
    for user, track in plays:
        if user is not None:
            listeners[track].add(user)
    rows = []
    for a, own in listeners.items():
        both = [(len(own & theirs), len(own | theirs), b) for b, theirs in listeners.items() if b != a and own & theirs]
        best = sorted(both, key=lambda x: (-x[0] / x[1], -x[0], x[2].encode()))[:10]
        rows += [(a, i + 1, b, n, n / either) for i, (n, either, b) in enumerate(best)]
    return sorted(rows)


def test_similar_tracks_are_near_and_exact(spark):
    rng = np.random.default_rng(2)
    at = np.concatenate([rng.normal(size=(900, 5)), np.zeros((60, 5)), rng.normal(5, 0.1, (240, 5))]).round(3)
    rows = [(f"t{i:04d}", p.tolist()) for i, p in enumerate(at)]
    distances = np.sqrt(((at[:, None] - at) ** 2).sum(2))
    np.fill_diagonal(distances, np.inf)
    limit = np.sort(distances, 1)[:, 9]
    found = defaultdict(list)
    for r in similar_tracks(spark.createDataFrame(rows, "track_id string, position array<double>"), cell_rows=100).orderBy("track_id", "rank").collect():
        found[int(r.track_id[1:])].append((r.rank, int(r.other_track_id[1:]), r.distance))
    within = 0
    for i in range(len(at)):
        ranks, others, far = zip(*found[i])
        assert ranks == tuple(range(1, 11)) and len({i, *others}) == 11 and list(far) == sorted(far)
        assert np.allclose(far, distances[i, list(others)], rtol=0, atol=1e-12)
        within += sum(far <= limit[i] + 1e-12)
    assert within >= 0.95 * 10 * len(at)


def test_visits_bring_back_nothing_further_than_the_limit():
    far, ids = np.array([[1.0, 2.0, 3.0], [2.0, 5.0, 6.0], [1.0, 1.0, 4.0]]), np.arange(9).reshape(3, 3)
    assert [[x["other"] for x in near] for near in near_lists(far, ids, np.array([2.0, 1.0, np.inf])).to_pylist()] == [[0, 1], [], [6, 7, 8]]
    assert [len(near) for near in near_lists(far, ids).to_pylist()] == [3, 3, 3]


def test_neighbour_lists_are_not_sent_to_the_driver(spark):
    rows = spark.range(100).selectExpr("string(id) track_id", "array(double(id)) position")
    assert "rightHint=(strategy=broadcast)" not in similar_tracks(rows)._jdf.queryExecution().optimizedPlan().toString()


def test_few_tracks_name_all_others(spark):
    rows = [("a", [0.0, 0.0]), ("b", [3.0, 4.0]), ("c", [0.0, -0.0])]
    got = similar_tracks(spark.createDataFrame(rows, "track_id string, position array<double>"))
    assert sorted((r.track_id, r.other_track_id, r.distance) for r in got.collect()) == [
        ("a", "b", 5.0), ("a", "c", 0.0), ("b", "a", 5.0), ("b", "c", 5.0), ("c", "a", 0.0), ("c", "b", 5.0)]
    assert similar_tracks(spark.createDataFrame([], "track_id string, position array<double>")).count() == 0
