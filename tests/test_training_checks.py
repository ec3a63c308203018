"""Training, scoring, stacking and importance jobs: exact oracles where they exist, laws elsewhere."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.functions.columns import fold_of
from parcelwise.plans import training as tr
from parcelwise.session import output_dir
from tests.oracle import assert_same, duck


def test_generic_estimator_cv_matches_sql(spark, sf_dir):
    got = tr.generic_estimator_cv(spark, sf_dir)
    assert_same(got, duck(sf_dir, tr.GENERIC_ESTIMATOR_CV_SQL), ["listing_id"], rel=1e-6, abs_=1e-3)


def test_cross_validate_with_mean_estimator_predicts_other_folds_mean(spark, sf_dir):
    oof = tr.cross_validate(spark, sf_dir, make_estimator=tr.MeanRegressor).toPandas()
    expected = duck(sf_dir, """
        WITH l AS (SELECT DISTINCT listing_id, CAST(money_room AS DOUBLE) AS y FROM home_listings),
        f AS (SELECT *, CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8))
                                 AS BIGINT) % 5 AS INTEGER) AS fold FROM l),
        m AS (SELECT v.fold, avg(t.y) AS m FROM (SELECT DISTINCT fold FROM f) v JOIN f t ON t.fold <> v.fold
              GROUP BY v.fold)
        SELECT listing_id, fold, y AS actual, m AS predicted FROM f JOIN m USING (fold)""")
    merged = oof.merge(expected, on="listing_id", suffixes=("", "_e"))
    assert len(merged) == len(expected) == len(oof)
    assert (merged.fold == merged.fold_e).all()
    np.testing.assert_allclose(merged.predicted, merged.predicted_e, rtol=1e-12)


def test_stacking_matches_numpy_ridge(spark, sf_dir):
    got = tr.stacking(spark, sf_dir).toPandas()
    preds = duck(sf_dir, "SELECT run_name, split, listing_id, actual, predicted FROM run_predictions")
    runs = sorted(preds.run_name.unique())
    oof = preds[preds.split == "oof"].pivot_table(index="listing_id", columns="run_name", values="predicted")
    acts = preds[preds.split == "oof"].groupby("listing_id").actual.agg(["min", "max", "count"])
    counts = preds[preds.split == "oof"].groupby("listing_id").run_name.count()
    ok = (counts == len(runs)) & (acts["count"] == len(runs)) & (acts["min"] == acts["max"])
    ids = sorted(ok[ok].index)
    x = oof.loc[ids, runs].to_numpy()
    y = acts.loc[ids, "min"].to_numpy()
    folds = spark.createDataFrame([(int(i),) for i in ids], "listing_id long") \
        .select("listing_id", fold_of("listing_id", 3, 42).alias("fold")).toPandas().set_index("listing_id")
    f = folds.loc[ids, "fold"].to_numpy()

    def ridge(xx, yy):
        mx, my = xx.mean(axis=0), yy.mean()
        xc, yc = xx - mx, yy - my
        beta = np.linalg.solve(xc.T @ xc + np.eye(len(runs)), xc.T @ yc)
        return my - mx @ beta, beta

    want = np.zeros(len(ids))
    for k in range(3):
        a, b = ridge(x[f != k], y[f != k])
        want[f == k] = np.maximum(a + x[f == k] @ b, 0)
    g = got[got.split == "oof"].set_index("listing_id").loc[ids, "predicted"].to_numpy()
    np.testing.assert_allclose(g, want, rtol=1e-6)
    assert (got.predicted >= 0).all()
    assert got.groupby(["split", "listing_id"]).size().max() == 1


def test_importance_tables_given_fixed_importance(spark):
    # made-up importance values for the test
    table = spark.createDataFrame(
        [("te_city", 5.0, 0.5), ("cnt_eki", 0.0, 0.0), ("lp_price", -1.0, 0.5), ("lat", 2.0, 1.0),
         ("tag_svd_0", 1.0, 0.1), ("age", 1.0, 0.0), ("bukken_type", 1.0, 0.2), ("TE_post", -0.5, 0.1)],
        "feature string, mean double, std double")
    removable = {r.feature for r in tr.removable_from(table).collect()}
    assert removable == {"cnt_eki", "lp_price", "TE_post"}
    assert {r.feature for r in tr.removable_from(table, consider_std=False).collect()} == \
        {"cnt_eki", "lp_price", "TE_post"}
    fam = {r["family"]: (r["sum"], r["count"]) for r in tr.by_family(table.withColumnRenamed("mean", "importance")).collect()}
    assert fam == {"target_encoding": (4.5, 2), "count": (0.0, 1), "landprice": (-1.0, 1), "geo": (2.0, 1),
                   "tags": (1.0, 1), "age": (1.0, 1), "other": (1.0, 1)}
    pos = spark.createDataFrame([("b", 3.0), ("a", 3.0), ("c", 2.0), ("d", 2.0)], "feature string, importance double")
    kept = [(r.feature, r.rank, r.cumulative_share) for r in tr.cumulative_from(pos, 70.0).collect()]
    assert kept == [("a", 1, 0.3), ("b", 2, 0.6), ("c", 3, 0.8)]
    zero = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "feature string, importance double")
    assert tr.cumulative_from(zero).count() == 2


def test_price_model_beats_city_median_and_scoring_matches(spark, sf_dir):
    out = output_dir(spark, "price_test")
    prices = tr.price_model_training(spark, sf_dir, out_dir=out).toPandas()
    n_open = duck(sf_dir, "SELECT count(*) AS n FROM open_listings").n[0]
    assert len(prices) == n_open == prices.id.nunique()
    assert (prices.price >= 0).all()
    oof = spark.read.parquet(os.path.join(out, "oof"))
    model_mape = oof.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")) / F.abs("actual"))).first()[0]
    base = duck(sf_dir, """
        WITH l AS (SELECT DISTINCT listing_id, addr1_1, addr1_2, CAST(money_room AS DOUBLE) AS y FROM home_listings
                   WHERE money_room > 0),
        f AS (SELECT *, CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8))
                                 AS BIGINT) % 5 AS INTEGER) AS fold FROM l),
        m AS (SELECT v.fold, t.addr1_1, t.addr1_2, median(t.y) AS med
              FROM (SELECT DISTINCT fold FROM f) v JOIN f t ON t.fold <> v.fold GROUP BY ALL),
        g AS (SELECT v.fold, median(t.y) AS gmed FROM (SELECT DISTINCT fold FROM f) v JOIN f t ON t.fold <> v.fold
              GROUP BY v.fold)
        SELECT avg(abs(y - coalesce(med, gmed)) / y) AS mape FROM f LEFT JOIN m USING (fold, addr1_1, addr1_2)
        JOIN g USING (fold)""").mape[0]
    assert model_mape < base
    scored = tr.rescore_run(spark, out).toPandas()
    merged = scored.merge(spark.read.parquet(os.path.join(out, "test")).toPandas(), on="id")
    assert len(merged) == n_open
    np.testing.assert_allclose(merged.predicted_x, merged.predicted_y, rtol=1e-9)


def test_each_loss_is_no_worse_than_under_squared_loss(spark, sf_dir):
    r = F.log1p("predicted") - F.log1p("actual")
    losses = {"mape": F.abs(F.col("predicted") - F.col("actual")) / F.col("actual"),
              "huber": F.when(F.abs(r) <= 1, r * r / 2).otherwise(F.abs(r) - 0.5), "quantile": F.abs(r) / 2,
              "asymmetric": F.when(r > 0, 0.6).otherwise(0.4) * r * r}
    squared = tr.loss_weighted_training(spark, sf_dir, loss="mse").agg(*[F.avg(v).alias(k) for k, v in losses.items()]).first()
    for loss, value in losses.items():
        own = tr.loss_weighted_training(spark, sf_dir, loss=loss)
        assert own.agg(F.avg(value)).first()[0] <= 1.02 * squared[loss], loss


def test_router_ranks_the_segment(spark, sf_dir):
    out = output_dir(spark, "router_test")
    probs = tr.low_price_router(spark, sf_dir, out_dir=out).toPandas()
    assert probs.prob.between(0, 1).all()
    assert probs.groupby(["split", "row_id"]).size().max() == 1
    metrics = spark.read.parquet(os.path.join(out, "metrics")).toPandas()
    assert metrics.auc.iloc[0] > 0.55


def test_adversarial_validation_covers_every_row(spark, small_dir):
    got = tr.adversarial_validation(spark, small_dir).toPandas()
    n = duck(small_dir, "SELECT (SELECT count(DISTINCT listing_id) FROM home_listings) + "
                        "(SELECT count(*) FROM open_listings) AS n").n[0]
    assert len(got) == n and got.groupby(["split", "row_id"]).size().max() == 1
    assert got.prob.between(0, 1).all() and set(got.fold) <= set(range(5))
