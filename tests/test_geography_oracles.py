import math
import random

import pytest
from parcelwise.plans import eda
from tests.oracle import duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_approx_city_quantiles_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = eda.approx_city_price_quantiles(spark, base).toPandas()
    ref = duck(base, "SELECT addr1_1, addr1_2, list(money_room ORDER BY money_room) AS v FROM "
                     "(SELECT DISTINCT listing_id, addr1_1, addr1_2, money_room FROM home_listings) GROUP BY ALL")
    merged = got.merge(ref, on=["addr1_1", "addr1_2"], how="outer")
    assert len(merged) == len(ref) == len(got)
    for r in merged.itertuples():
        values = list(r.v)
        n = len(values)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, val in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < val) + 1
            hi = sum(1 for x in values if x <= val)
            assert hi >= lo, "returned value does not occur in the group"
            want = math.ceil(q * n)
            err = 0 if lo <= want <= hi else min(abs(lo - want), abs(hi - want))
            assert err <= 0.01 * n
