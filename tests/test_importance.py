"""Permutation importance and gains of small models trained here."""

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import models as ML
from parcelwise.plans.training import permutation_table

FEATURES = ["a", "b", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    u = lambda seed: F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(1000)) / 1000.0
    df = spark.range(1500).withColumnRenamed("id", "row_id").withColumns({"a": u(1), "b": u(2), "noise": F.lit(3.0)})
    return df.withColumn("y", 100 + 80 * F.col("a") + 20 * F.col("b"))


@pytest.fixture(scope="module")
def model(table):
    return ML.gbt_regressor(maxIter=5, maxDepth=4).fit(ML.assemble(table, FEATURES).withColumn("_label", F.col("y")))


def test_donors_are_a_permutation_per_repeat(spark, table):
    rows = ML.random_donors(table, 3, 42).collect()
    for repeat in range(3):
        pairs = {r.row_id: r.donor_id for r in rows if r.repeat == repeat}
        assert sorted(pairs) == sorted(pairs.values()) == list(range(1500))
        assert sum(k == v for k, v in pairs.items()) < 10
    assert len({(r.row_id, r.donor_id) for r in rows}) > 4400


def test_importance_matches_the_expectation_over_permutations(spark, table, model):
    got = {r.feature: r for r in permutation_table(spark, model, table, FEATURES, ML.IDENTITY).collect()}
    assert (got["noise"].mean, got["noise"].std) == (0.0, 0.0)
    rows = ML.assemble(table, FEATURES)
    base = model.transform(rows).agg(F.avg(100 * F.abs(F.col("y") - F.col("_score")) / F.col("y"))).first()[0]
    # every 15th row is a donor to all rows, which comes close to all pairs
    donors = table.where("row_id % 15 = 0").select(*[F.col(f).alias(f"d_{f}") for f in FEATURES])
    for f in ("a", "b"):
        mixed = table.join(donors, F.lit(True)).withColumn(f, F.col(f"d_{f}"))
        expected = model.transform(ML.assemble(mixed, FEATURES)).agg(F.avg(100 * F.abs(F.col("y") - F.col("_score")) / F.col("y"))).first()[0] - base
        assert got[f].mean == pytest.approx(expected, rel=0.15)
    assert got["a"].mean > 2 * got["b"].mean > 0


def test_shuffle_partitions_do_not_change_the_values(spark, table, model):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "50")
        many = {r.feature: r.mean for r in permutation_table(spark, model, table, FEATURES, ML.IDENTITY, repeats=2).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    few = {r.feature: r.mean for r in permutation_table(spark, model, table, FEATURES, ML.IDENTITY, repeats=2).collect()}
    assert many == pytest.approx(few)


def test_total_gains_are_read_from_saved_models(spark, model, tmp_path):
    paths = ML.save_models([model, model], str(tmp_path / "models"))
    one, two = ML.total_gains(spark, paths[:1], 3), ML.total_gains(spark, paths, 3)
    assert two == pytest.approx([2 * g for g in one]) and one[0] > one[1] > one[2] == 0
