import random
from statistics import median

import pytest
from parcelwise.operators.stats import BROADCAST_ROWS, column_statistics, correlation_matrix, guarded_corr, lookup, running_totals
from parcelwise.plans import eda
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_numeric_summary_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    columns = {t: [c for c, d in spark.read.parquet(f"{base}/{t}.parquet").dtypes if d in eda.NUMERIC] for t in ("home_listings", "open_listings")}
    assert_same(eda.numeric_summary(spark, base), duck(base, eda.numeric_summary_sql(columns)), ["table_name", "column_name"])


def test_statistics_of_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, 2.0)], "a int, b double, c double")
    got = {s["column"]: (s["count"], s["nulls"], s["mean"], s["std"], s["values"]) for s in column_statistics(df, df.columns, [0.5])}
    assert got == {"a": (2, 0, 1.0, 0.0, [1.0]), "b": (0, 2, None, None, [None]), "c": (1, 1, 2.0, None, [2.0])}
    assert [(s["count"], s["nulls"], s["values"]) for s in column_statistics(df.limit(0), ["a", "c"], [0.5])] == [(0, 0, [None])] * 2


def test_running_totals_over_a_hot_and_many_small_groups(spark):
    rng = random.Random(1)
    rows = {(0, rng.randrange(10**6)): 1 for _ in range(3000)} | {(g, v): g for g in range(1, 200) for v in range(3)}
    got = running_totals(spark.createDataFrame([(*k, n) for k, n in rows.items()], "g int, v int, n int"), ["g"], "v", ["n"]).collect()
    totals = {}
    for (g, v), n in sorted(rows.items()):
        totals[g] = totals.get(g, 0) + n
        rows[g, v] = totals[g]
    assert {(r.g, r.v): (r.n_to, r.n_all) for r in got} == {k: (n, totals[k[0]]) for k, n in rows.items()}


def test_correlation_matrix_matches_single_pairs(spark):
    rows = [(float(i), 5.0, 1e5 + i % 7, None if i % 3 else i * i, float("nan") if i == 4 else 1.0 * i, 3.0 if i < 30 else 4.0 + i, None if i >= 30 else i)
            for i in range(40)]
    df = spark.createDataFrame(rows, "a double, constant double, far double, gaps int, odd double, flat_start double, start int")
    got = correlation_matrix(df, df.columns)
    pairs = [(i, j) for i in range(len(df.columns)) for j in range(len(df.columns)) if i != j]
    want = df.agg(*[guarded_corr(df.columns[i], df.columns[j]).alias(f"r{i}_{j}") for i, j in pairs]).first()
    for (i, j), r in zip(pairs, want):
        assert got[i, j] == pytest.approx(r, abs=1e-9, nan_ok=True), (df.columns[i], df.columns[j])


@pytest.mark.parametrize("rows, sent", [(10, True), (BROADCAST_ROWS + 1, False)])
def test_only_short_lookup_tables_are_broadcast(spark, rows, sent):
    listings = spark.range(BROADCAST_ROWS * 2)
    found = listings.join(lookup(spark.range(rows).selectExpr("id", "1 AS state")), "id", "left")
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()) == sent
    assert found.where("state = 1").count() == rows
