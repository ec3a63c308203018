"""Factor jobs against NumPy decompositions of the same training matrix."""

import numpy as np
import pytest
from parcelwise.plans import factors
from tests.oracle import assert_same, duck

STACK = """
SELECT 'train' AS split, listing_id AS row_id, {cols} FROM (SELECT DISTINCT listing_id, {cols} FROM home_listings)
UNION ALL SELECT 'test', id, {cols} FROM open_listings
"""


def _standardised(base):
    cols = factors.FACTOR_COLUMNS
    pdf = duck(base, STACK.format(cols=", ".join(cols)))
    train = pdf[pdf.split == "train"]
    z = np.zeros((len(pdf), len(cols)))
    for j, c in enumerate(cols):
        m = train[c].mean()
        s = train[c].std(ddof=0)
        s = s if s and s > 0 else 1.0
        z[:, j] = (pdf[c].fillna(m).to_numpy(dtype=float) - m) / s
    return pdf, z, (pdf.split == "train").to_numpy()


def _signed(v):
    for c in range(v.shape[1]):
        i = np.argmax(np.abs(v[:, c]))
        if v[i, c] < 0:
            v[:, c] = -v[:, c]
    return v


def _compare(got, pdf, expected, names):
    merged = pdf[["split", "row_id"]].copy()
    for j, n in enumerate(names):
        merged[n] = expected[:, j]
    merged = merged.merge(got, on=["split", "row_id"], suffixes=("", "_got"))
    assert len(merged) == len(pdf) == len(got)
    for n in names:
        np.testing.assert_allclose(merged[n + "_got"], merged[n], rtol=1e-6, atol=1e-7)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_pca_and_svd_match_numpy(spark, request, which):
    base = request.getfixturevalue(which)
    pdf, z, train = _standardised(base)
    zt = z[train]
    _, s, vt = np.linalg.svd(zt, full_matrices=False)
    v = _signed(vt.T.copy())
    _compare(factors.pca_features(spark, base).toPandas(), pdf, z @ v[:, :2], ["pc1", "pc2"])
    _compare(factors.svd_features(spark, base).toPandas(), pdf, z @ v[:, :2], ["svd1", "svd2"])
    ev = factors.explained_variance(spark, base).toPandas().sort_values("component")
    ratio = s ** 2 / (s ** 2).sum()
    np.testing.assert_allclose(ev["ratio"], ratio[:2], rtol=1e-6)
    np.testing.assert_allclose(ev["cumulative"], np.cumsum(ratio)[:2], rtol=1e-6)
    # law: training components are centred and uncorrelated
    pcs = (zt @ v[:, :2])
    assert abs(pcs.mean(axis=0)).max() < 1e-8
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-6


def _numpy_factors(rows, codes_of, k_max):
    train = [codes_of(r) for r in rows if r[0] == "train"]
    vocab = sorted({c for cs in train for c in cs})
    index = {c: i for i, c in enumerate(vocab)}
    x = np.zeros((len(train), len(vocab)))
    for i, cs in enumerate(train):
        for c in cs:
            x[i, index[c]] = 1.0
    k = max(1, min(k_max, min(len(train), len(vocab)) - 1))
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    v = _signed(vt.T[:, :k].copy())
    out = {}
    for r in rows:
        vec = np.zeros(k)
        for c in set(codes_of(r)):
            if c in index:
                vec += v[index[c]]
        out[(r[0], r[1])] = vec
    return out, s[:k + 1]


def _check_arrays(got, ref, sing, column):
    # components whose singular values tie are not compared
    keep = [i for i in range(len(sing) - 1)
            if abs(sing[i] - sing[i + 1]) > 1e-6 * sing[0] and (i == 0 or abs(sing[i] - sing[i - 1]) > 1e-6 * sing[0])]
    assert len(got) == len(ref)
    for r in got.itertuples():
        want = ref[(r.split, r.row_id)]
        have = np.array(getattr(r, column))
        assert len(have) == len(want)
        np.testing.assert_allclose(have[keep], want[keep], rtol=1e-6, atol=1e-7)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_one_hot_svd_matches_numpy(spark, request, which):
    base = request.getfixturevalue(which)
    cols = factors.ONE_HOT_COLUMNS
    pdf = duck(base, STACK.format(cols=", ".join(cols)))
    rows = list(pdf.itertuples(index=False, name=None))

    def codes_of(r):
        return [f"{c}=" + ("_" if v is None or v == "" else str(v)) for c, v in zip(cols, r[2:])]

    ref, sing = _numpy_factors(rows, codes_of, 10)
    _check_arrays(factors.one_hot_svd(spark, base).toPandas(), ref, sing, "f")


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_multi_hot_svd_matches_numpy(spark, request, which):
    from parcelwise.plans.listings import TAG_PARSE_SQL
    base = request.getfixturevalue(which)
    train_tags = duck(base, TAG_PARSE_SQL)
    open_sql = TAG_PARSE_SQL.replace(
        "SELECT DISTINCT listing_id, building_tag_id, unit_tag_id, statuses FROM home_listings",
        "SELECT id AS listing_id, building_tag_id, unit_tag_id, statuses FROM open_listings")
    assert open_sql != TAG_PARSE_SQL
    open_tags = duck(base, open_sql)
    rows = [("train", r.listing_id, list(r.tags)) for r in train_tags.itertuples()]
    rows += [("test", r.listing_id, list(r.tags)) for r in open_tags.itertuples()]
    ref, sing = _numpy_factors(rows, lambda r: r[2], 10)
    _check_arrays(factors.multi_hot_svd(spark, base).toPandas(), ref, sing, "svd")


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_tfidf_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(factors.tfidf_features(spark, base), duck(base, factors.TFIDF_FEATURES_SQL),
                ["split", "row_id", "term"], rel=1e-9, abs_=1e-9)
