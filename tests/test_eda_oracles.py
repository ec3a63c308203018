import pytest

from parcelwise.plans import eda
from tests.oracle import assert_same, duck

CASES = [
    (eda.value_counts_top_k, eda.VALUE_COUNTS_TOP_K_SQL, ["value"]),
    (eda.category_target_stats, eda.CATEGORY_TARGET_STATS_SQL, ["addr1_1"]),
    (eda.encoding_potential, eda.ENCODING_POTENTIAL_SQL, ["column_name"]),
    (eda.category_overlap, eda.CATEGORY_OVERLAP_SQL, ["column_name"]),
    (eda.split_count_compare, eda.SPLIT_COUNT_COMPARE_SQL, ["addr1_1"]),
    (eda.group_period_pivot, eda.GROUP_PERIOD_PIVOT_SQL, ["addr1_1"]),
    (eda.seasonal_compare, eda.SEASONAL_COMPARE_SQL, ["addr1_1"]),
    (eda.period_trend, eda.PERIOD_TREND_SQL, ["target_ym"]),
    (eda.unit_price_by_band, eda.UNIT_PRICE_BY_BAND_SQL, ["band"]),
    (eda.distribution_shape, eda.DISTRIBUTION_SHAPE_SQL, ["series", "stat"]),
    (eda.iqr_outliers, eda.IQR_OUTLIERS_SQL, ["listing_id"]),
    (eda.histogram, eda.HISTOGRAM_SQL, ["bin"]),
    (eda.qq_table, eda.QQ_TABLE_SQL, ["series", "p"]),
    (eda.distance_band_stats, eda.DISTANCE_BAND_STATS_SQL, ["ring"]),
    (eda.per_capita_coverage, eda.PER_CAPITA_COVERAGE_SQL, ["pref_code"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), key)
