import math

import pytest

from tracklab.config import FEATURES, SOURCE_COLUMNS
from tracklab.functions.parsing import parse_decimal, parse_int, popularity_kind
from tracklab.operators import catalog as cat
from tracklab.operators import features as feat
from tracklab.operators.tracks import FeatureError, clean_popularity, feature_means, impute_features, type_tracks

SCHEMA = ", ".join(f"{c} STRING" for c in SOURCE_COLUMNS)


def _track(i, pop="10", genre="rock", **feats):
    row = {c: None for c in SOURCE_COLUMNS}
    row.update(id=str(i), artist_name="A", track_name="T", track_id=f"t{i}", popularity=pop,
               year="2001", genre=genre, key="1", mode="0", duration_ms="1000", time_signature="4")
    for f in FEATURES:
        row[f] = feats.get(f, "0.5")
    return tuple(row[c] for c in SOURCE_COLUMNS)


def test_number_parsing(spark):
    texts = ["1", "-2.5", "+3", "2.58e-05", "1E3", "NaN", "nan", "0,512", " 1", "1.", ".5", "", None,
             "215000.0", "2147483648", "-2147483648", "abc"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = df.select("t", parse_decimal("t").alias("d"), parse_int("t").alias("i"),
                    popularity_kind("t").alias("k")).collect()
    d = {r["t"]: r["d"] for r in got}
    i = {r["t"]: r["i"] for r in got}
    k = {r["t"]: r["k"] for r in got}
    assert d["1"] == 1.0 and d["-2.5"] == -2.5 and d["+3"] == 3.0 and d["2.58e-05"] == 2.58e-05
    assert math.isnan(d["NaN"]) and d["nan"] is None and d["0,512"] is None and d[" 1"] is None
    assert d["1."] is None and d[".5"] is None and d["abc"] is None
    assert i["215000.0"] is None and i["2147483648"] is None and i["-2147483648"] == -2147483648
    assert i["+3"] == 3 and i[" 1"] is None
    assert k[""] == "missing" and k[None] == "missing" and k["NaN"] == "nan" and k["abc"] == "text"
    assert k[" 1"] == "number" and k["0,512"] == "text"


def test_clean_keeps_nan_and_trims(spark):
    rows = [_track(1, " 34 "), _track(2, "34.0"), _track(3, "NaN"), _track(4, "n/a"), _track(5, ""),
            _track(6, None), _track(7, "unknown")]
    typed = type_tracks(spark.createDataFrame(rows, SCHEMA))
    got = {r["id"]: r["popularity_numeric"] for r in clean_popularity(typed).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == 34.0 and got[2] == 34.0 and math.isnan(got[3])


def test_imputation_uses_clean_rows_and_skips_nan(spark):
    rows = [_track(1, energy="0.2"), _track(2, energy="NaN"), _track(3, energy=""),
            _track(4, energy="0.4"), _track(5, pop="x", energy="100")]
    clean = clean_popularity(type_tracks(spark.createDataFrame(rows, SCHEMA)))
    means = feature_means(clean)
    assert means["energy"] == pytest.approx(0.3)
    got = {r["id"]: r["energy_imputed"] for r in impute_features(clean, means).collect()}
    assert got == {1: 0.2, 2: pytest.approx(0.3), 3: pytest.approx(0.3), 4: 0.4}


def test_imputation_errors_name_the_feature(spark):
    rows = [_track(1, tempo=""), _track(2, tempo="NaN")]
    clean = clean_popularity(type_tracks(spark.createDataFrame(rows, SCHEMA)))
    with pytest.raises(FeatureError, match="tempo"):
        feature_means(clean)
    rows = [_track(1, loudness="1e400"), _track(2)]
    clean = clean_popularity(type_tracks(spark.createDataFrame(rows, SCHEMA)))
    with pytest.raises(FeatureError, match="loudness"):
        feature_means(clean)


def test_label_index_ties_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("Rock",), (" rock",)], "genre STRING")
    counts = feat.genre_counts(df)
    got = {r["genre"]: r["genre_index"] for r in feat.index_labels(counts).collect()}
    assert got == {"a": 0, "b": 1, " rock": 2, "Rock": 3, None: 4}
    assert feat.label_list(counts) == ["a", "b", " rock", "Rock"]


def test_merge_latest_is_order_free_and_idempotent(spark):
    rows = [("t1", 1, "x"), ("t1", 5, "y"), ("t2", 2, "z"), ("t1", 3, "w"), ("t3", 4, None)]
    schema = "track_id STRING, id INT, v STRING"
    full = cat.merge_latest(None, spark.createDataFrame(rows, schema))
    expected = sorted(map(tuple, full.collect()))
    assert expected == [("t1", 5, "y"), ("t2", 2, "z"), ("t3", 4, None)]
    state = None
    for chunk in ([rows[3], rows[1]], [rows[0]], [rows[2], rows[4]], [rows[1]]):
        state = cat.merge_latest(state, spark.createDataFrame(chunk, schema))
        state = spark.createDataFrame(state.collect(), schema)
    assert sorted(map(tuple, state.collect())) == expected
