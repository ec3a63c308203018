import pytest

from parcelwise.plans import encoding as enc
from tests.oracle import assert_same, duck

CASES = [
    (enc.label_encode, enc.LABEL_ENCODE_SQL),
    (enc.label_encode_sorted, enc.LABEL_ENCODE_SORTED_SQL),
    (enc.count_encode, enc.COUNT_ENCODE_SQL),
    (enc.top_n_encode, enc.TOP_N_ENCODE_SQL),
    (enc.one_hot_encode, enc.ONE_HOT_ENCODE_SQL),
    (enc.hash_encode, enc.HASH_ENCODE_SQL),
    (enc.category_nunique, enc.CATEGORY_NUNIQUE_SQL),
    (enc.target_encode_oof, enc.TARGET_ENCODE_OOF_SQL),
    (enc.target_encode_smoothed, enc.TARGET_ENCODE_SMOOTHED_SQL),
    (enc.target_encode_median, enc.TARGET_ENCODE_MEDIAN_SQL),
    (enc.target_encode_hierarchical, enc.TARGET_ENCODE_HIERARCHICAL_SQL),
    (enc.target_encode_crossed, enc.TARGET_ENCODE_CROSSED_SQL),
    (enc.target_encode_min_support, enc.TARGET_ENCODE_MIN_SUPPORT_SQL),
    (enc.target_encode_leave_one_out, enc.TARGET_ENCODE_LEAVE_ONE_OUT_SQL),
    (enc.group_stats_features, enc.GROUP_STATS_FEATURES_SQL),
    (enc.group_relative_features, enc.GROUP_RELATIVE_FEATURES_SQL),
    (enc.group_ratio_oof, enc.GROUP_RATIO_OOF_SQL),
    (enc.percentile_bin, enc.PERCENTILE_BIN_SQL),
    (enc.group_percentile_bin, enc.GROUP_PERCENTILE_BIN_SQL),
    (enc.density_features, enc.DENSITY_FEATURES_SQL),
    (enc.impute_standardize, enc.IMPUTE_STANDARDIZE_SQL),
    (enc.clip_scale_fill, enc.CLIP_SCALE_FILL_SQL),
]


def _key(df):
    cols = list(df.columns)
    if cols[:2] == ["split", "row_id"]:
        return ["split", "row_id"] + (["value"] if "value" in cols else [])
    return [cols[0]]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    got = job(spark, base)
    assert_same(got, duck(base, sql), _key(got))
