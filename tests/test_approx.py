from tests.conftest import data_dir
from tracklab.config import FEATURES, IMPUTED_FEATURES
from tracklab.plans import tracks as plans


def test_quantiles_fall_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = plans.approx_feature_quantiles(spark, folder).collect()
    imputed = plans.impute_audio_features(spark, folder).collect()
    n = len(imputed)
    for r in got:
        assert r["n"] == n
        values = sorted(row[IMPUTED_FEATURES[FEATURES.index(r["feature"])]] for row in imputed)
        below = sum(1 for v in values if v < r["value"])
        at_or_below = sum(1 for v in values if v <= r["value"])
        assert at_or_below > below, "value must be one of the feature's values"
        target, tol = r["q"] * n, 0.01 * n
        assert below - tol <= target <= at_or_below + tol
