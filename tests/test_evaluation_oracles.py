import pytest

from parcelwise.plans import evaluation as ev
from tests.oracle import assert_same, duck

CASES = [
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL, ["run_name"]),
    (ev.custom_losses, ev.CUSTOM_LOSSES_SQL, ["run_name"]),
    (ev.residual_stats, ev.RESIDUAL_STATS_SQL, ["run_name", "metric"]),
    (ev.segment_errors, ev.SEGMENT_ERRORS_SQL, ["addr1_1"]),
    (ev.residual_outliers, ev.RESIDUAL_OUTLIERS_SQL, ["listing_id"]),
    (ev.feature_bin_errors, ev.FEATURE_BIN_ERRORS_SQL, ["bin"]),
    (ev.error_bias_profile, ev.ERROR_BIAS_PROFILE_SQL, ["band"]),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL, ["age_min", "area_min"]),
    (ev.model_compare, ev.MODEL_COMPARE_SQL, ["run_name", "band"]),
    (ev.error_grid, ev.ERROR_GRID_SQL, ["price_band", "area_band"]),
    (ev.worst_predictions, ev.WORST_PREDICTIONS_SQL, ["listing_id"]),
    (ev.cohort_compare, ev.COHORT_COMPARE_SQL, ["cohort", "bukken_type"]),
    (ev.low_price_detection, ev.LOW_PRICE_DETECTION_SQL, ["run_name"]),
    (ev.run_ensemble, ev.RUN_ENSEMBLE_SQL, ["method", "run_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), key, rel=1e-6, abs_=1e-6)


def test_weight_grid_is_complete():
    grid = ev.weight_grid(3, 0.25)
    assert len(grid) == 15
    assert all(abs(sum(w) - 1) < 1e-12 and min(w) >= 0 for w in grid)
    assert len(set(grid)) == len(grid)
