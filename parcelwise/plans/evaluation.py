"""Error analysis of earlier training runs' out-of-fold predictions.

Every report reads ``run_predictions`` (split and run filters pushed into the
scan) and, where it needs listing attributes, joins distinct priced listings
on ``listing_id``. Both sides are then hash-partitioned on that near-unique
key, so the join is balanced; the reports themselves are hash aggregations
with map-side partial sums.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.functions.columns import ape, band_of, price_band, safe_div
from parcelwise.operators import evaluation as M
from parcelwise.operators.stats import exact_percentiles, running_totals, top_k
from parcelwise.plans.listings import base_feature_columns
from parcelwise.session import output_dir
from parcelwise.sources.tables import distinct_listings, run_predictions

DEFAULT_RUN = "r4_gbt_density"
BASELINE_RUN = "r1_gbt_log"


def _with_listing(spark: SparkSession, base_dir: str, run: str, columns: list[str]) -> DataFrame:
    """One run's out-of-fold rows joined to distinct priced listings (inner)."""
    preds = run_predictions(spark, base_dir, run=run)
    return preds.join(distinct_listings(spark, base_dir, columns), "listing_id")


# ---------------------------------------------------------------------------
# Per-run metrics


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAPE, RMSE, MAE, MSE and R squared of each run's out-of-fold predictions."""
    return M.regression_report(run_predictions(spark, base_dir), ["run_name"])


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT run_name, actual, predicted, actual - predicted AS r
           FROM run_predictions WHERE split = 'oof' AND actual IS NOT NULL)
SELECT run_name, count(*) AS n, count(CASE WHEN actual <> 0 THEN 1 END) AS n_mape,
  avg(CASE WHEN actual <> 0 THEN 100 * abs(r) / abs(actual) END) AS mape,
  sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae, avg(r * r) AS mse,
  CASE WHEN var_pop(actual) > 0 THEN 1 - sum(r * r) / (var_pop(actual) * count(actual)) ELSE 0 END AS r2
FROM p GROUP BY run_name
"""


def custom_losses(spark: SparkSession, base_dir: str, gamma: float = 2.0, alpha: float = 0.6,
                  delta: float = 1.0) -> DataFrame:
    """Focal, asymmetric squared and Huber losses per run (r = predicted - actual)."""
    df = run_predictions(spark, base_dir).where(F.col("actual").isNotNull())
    return df.groupBy("run_name").agg(M.focal_loss(gamma).alias("focal"),
                                      M.asymmetric_loss(alpha).alias("asymmetric"),
                                      M.huber_loss(delta).alias("huber"))


CUSTOM_LOSSES_SQL = """
WITH p AS (SELECT run_name, predicted - actual AS r FROM run_predictions
           WHERE split = 'oof' AND actual IS NOT NULL)
SELECT run_name, avg(pow(abs(r) + 1e-8, 2) * r * r) AS focal,
  avg(CASE WHEN r > 0 THEN 0.6 * r * r ELSE 0.4 * r * r END) AS asymmetric,
  avg(CASE WHEN abs(r) <= 1 THEN r * r / 2 ELSE abs(r) - 0.5 END) AS huber
FROM p GROUP BY run_name
"""

RESIDUAL_METRICS = ["mean", "std", "min", "q25", "median", "q75", "max", "mape", "rmse", "mae"]


def residual_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten summary statistics of each run's residuals, one (run, metric, value) row each."""
    df = (run_predictions(spark, base_dir).where(F.col("actual").isNotNull())
          .withColumn("residual", M.residual()))
    moments = df.groupBy("run_name").agg(
        F.avg("residual").alias("mean"), F.stddev_pop("residual").alias("std"),
        F.min("residual").alias("min"), F.max("residual").alias("max"),
        M.mape().alias("mape"), M.rmse().alias("rmse"), M.mae().alias("mae"))
    quart = exact_percentiles(df, "residual", [0.25, 0.5, 0.75], ["run_name"])
    quart = quart.select("run_name", F.col("q0").alias("q25"), F.col("q1").alias("median"),
                         F.col("q2").alias("q75"))
    wide = moments.join(quart, "run_name", "left").select(
        "run_name", *[F.col(m).cast("double").alias(m) for m in RESIDUAL_METRICS])
    return wide.unpivot(["run_name"], RESIDUAL_METRICS, "metric", "value")


RESIDUAL_STATS_SQL = """
WITH p AS (SELECT run_name, actual, actual - predicted AS r FROM run_predictions
           WHERE split = 'oof' AND actual IS NOT NULL),
w AS (SELECT run_name, avg(r) AS mean, stddev_pop(r) AS std, min(r) AS min,
        quantile_cont(r, 0.25) AS q25, quantile_cont(r, 0.5) AS median, quantile_cont(r, 0.75) AS q75,
        max(r) AS max, avg(CASE WHEN actual <> 0 THEN 100 * abs(r) / abs(actual) END) AS mape,
        sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae FROM p GROUP BY run_name)
UNPIVOT w ON mean, std, min, q25, median, q75, max, mape, rmse, mae INTO NAME metric VALUE value
"""


# ---------------------------------------------------------------------------
# One run, by segment


def segment_errors(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                   segment: str = "addr1_1") -> DataFrame:
    """Count, MAPE, RMSE, MAE and residual mean / sample std per prefecture."""
    df = _with_listing(spark, base_dir, run, [segment]).withColumn("residual", M.residual())
    return df.groupBy(segment).agg(
        F.count("*").alias("count"), M.mape().alias("mape"), M.rmse().alias("rmse"),
        M.mae().alias("mae"), F.avg("residual").alias("res_mean"),
        F.stddev_samp("residual").alias("res_std"))


SEGMENT_ERRORS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1 FROM home_listings),
p AS (SELECT l.addr1_1, r.actual, r.actual - r.predicted AS res FROM run_predictions r
      JOIN l USING (listing_id) WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density')
SELECT addr1_1, count(*) AS count, avg(CASE WHEN actual <> 0 THEN 100 * abs(res) / abs(actual) END) AS mape,
  sqrt(avg(res * res)) AS rmse, avg(abs(res)) AS mae, avg(res) AS res_mean, stddev_samp(res) AS res_std
FROM p GROUP BY addr1_1
"""


def residual_outliers(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                      t: float = 3.0) -> DataFrame:
    """Rows whose residual lies strictly beyond mean +- t population standard deviations."""
    df = (run_predictions(spark, base_dir, run=run).where(F.col("actual").isNotNull())
          .withColumn("residual", M.residual()))
    stats = df.agg(F.avg("residual").alias("m"), F.stddev_pop("residual").alias("s")).first()
    if stats["m"] is None:
        return df.select("listing_id", "actual", "predicted", "residual", ape().alias("ape")).limit(0)
    lo, hi = stats["m"] - t * stats["s"], stats["m"] + t * stats["s"]
    return (df.where((F.col("residual") < lo) | (F.col("residual") > hi))
            .select("listing_id", "actual", "predicted", "residual", ape().alias("ape")))


RESIDUAL_OUTLIERS_SQL = """
WITH p AS (SELECT listing_id, actual, predicted, actual - predicted AS residual FROM run_predictions
           WHERE split = 'oof' AND run_name = 'r4_gbt_density' AND actual IS NOT NULL),
s AS (SELECT avg(residual) AS m, stddev_pop(residual) AS s FROM p)
SELECT listing_id, actual, predicted, residual,
  CASE WHEN actual <> 0 THEN 100 * abs(residual) / abs(actual) END AS ape
FROM p, s WHERE residual < m - 3 * s OR residual > m + 3 * s
"""


def feature_bin_errors(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                       feature: str = "house_area", bins: int = 10) -> DataFrame:
    """Errors per quantile bin of a listing feature (right-closed bins 0..bins-1)."""
    df = (_with_listing(spark, base_dir, run, [feature]).where(F.col(feature).isNotNull())
          .withColumn("residual", M.residual()))
    probs = [i / bins for i in range(1, bins)]
    row = exact_percentiles(df, feature, probs).first()
    thresholds = [row[f"q{i}"] for i in range(len(probs))] if row else []
    th = F.array(*[F.lit(float(x)) for x in thresholds]).cast("array<double>")
    v = F.col(feature).cast("double")
    binned = df.withColumn("bin", F.size(F.filter(th, lambda x: x < v)).cast("int"))
    return binned.groupBy("bin").agg(
        F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.avg(v).alias("mean_value"),
        F.count("*").alias("count"), M.mape().alias("mape"), F.avg("residual").alias("res_mean"))


FEATURE_BIN_ERRORS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, house_area FROM home_listings),
p AS (SELECT l.house_area AS v, r.actual, r.actual - r.predicted AS res FROM run_predictions r
      JOIN l USING (listing_id) WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density'
        AND l.house_area IS NOT NULL),
t AS (SELECT quantile_cont(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS th FROM p),
b AS (SELECT p.*, CAST(len(list_filter(th, lambda x: x < v)) AS INTEGER) AS bin FROM p, t)
SELECT bin, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, count(*) AS count,
  avg(CASE WHEN actual <> 0 THEN 100 * abs(res) / abs(actual) END) AS mape, avg(res) AS res_mean
FROM b GROUP BY bin
"""


def error_bias_profile(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Per price band: median APE, signed bias, over/under counts and large-error shares."""
    df = (run_predictions(spark, base_dir, run=run).where(F.col("actual") > 0)
          .withColumn("band", price_band()).withColumn("ape", ape())
          .withColumn("signed", F.col("predicted") - F.col("actual")))
    agg = df.groupBy("band").agg(
        F.count("*").alias("count"), F.avg("signed").alias("mean_signed"),
        F.count(F.when(F.col("predicted") > F.col("actual"), 1)).alias("over"),
        F.count(F.when(F.col("predicted") < F.col("actual"), 1)).alias("under"),
        F.avg(F.when(F.col("ape") > 30, 1.0).otherwise(0.0)).alias("share_30"),
        F.avg(F.when(F.col("ape") > 50, 1.0).otherwise(0.0)).alias("share_50"))
    med = exact_percentiles(df, "ape", [0.5], ["band"]).withColumnRenamed("q0", "median_ape")
    return agg.join(med, "band", "left").select(
        "band", "count", "median_ape", "mean_signed", "over", "under", "share_30", "share_50")


_BAND_SQL = ("CASE WHEN actual < 10000000 THEN 'low' WHEN actual < 30000000 THEN 'mid' "
             "ELSE 'high' END")

ERROR_BIAS_PROFILE_SQL = f"""
WITH p AS (SELECT {_BAND_SQL} AS band, actual, predicted, 100 * abs(actual - predicted) / actual AS ape
           FROM run_predictions WHERE split = 'oof' AND run_name = 'r4_gbt_density' AND actual > 0)
SELECT band, count(*) AS count, median(ape) AS median_ape, avg(predicted - actual) AS mean_signed,
  count(CASE WHEN predicted > actual THEN 1 END) AS over, count(CASE WHEN predicted < actual THEN 1 END) AS under,
  avg(CASE WHEN ape > 30 THEN 1.0 ELSE 0.0 END) AS share_30, avg(CASE WHEN ape > 50 THEN 1.0 ELSE 0.0 END) AS share_50
FROM p GROUP BY band
"""

AGE_GRID = [20, 25, 30, 35, 40, 45]
AREA_GRID = [60, 80, 100, 120, 150]


def threshold_sweep(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                    ages: list[int] | None = None, areas: list[int] | None = None,
                    low_price: float = 10_000_000) -> DataFrame:
    """Rows flagged by age >= a and area >= b for every grid cell, in one pass over the rows.

    All cells are conditional sums of one aggregation, so the rows are read
    once whatever the grid size; the grid rows are built from that one row.
    """
    ages, areas = ages or AGE_GRID, areas or AREA_GRID
    age = base_feature_columns()["age"]
    df = (_with_listing(spark, base_dir, run, ["snapshot_create_date", "year_built", "house_area"])
          .where(F.col("actual") > 0)
          .select(age.alias("age"), F.col("house_area"), ape().alias("ape"),
                  (F.col("actual") < low_price).alias("low")))
    aggs = [F.count("*").alias("n"), F.sum("ape").alias("s"),
            F.count(F.when(F.col("low"), 1)).alias("n_low")]
    cells = list(itertools.product(ages, areas))
    for i, (a, b) in enumerate(cells):
        flag = F.coalesce((F.col("age") >= a) & (F.col("house_area") >= b), F.lit(False))
        aggs += [F.count(F.when(flag, 1)).alias(f"f{i}"), F.sum(F.when(flag, F.col("ape"))).alias(f"s{i}"),
                 F.count(F.when(flag & F.col("low"), 1)).alias(f"l{i}")]
    totals = df.agg(*aggs)
    n, s, n_low = F.col("n"), F.col("s"), F.col("n_low")
    structs = []
    for i, (a, b) in enumerate(cells):
        f, sf, lf = F.col(f"f{i}"), F.coalesce(F.col(f"s{i}"), F.lit(0.0)), F.col(f"l{i}")
        gap = F.when((f > 0) & (n - f > 0), sf / f - (s - sf) / (n - f))
        structs.append(F.struct(F.lit(a).alias("age_min"), F.lit(b).alias("area_min"), f.alias("flagged"),
                                gap.alias("gap"), safe_div(lf, n_low).alias("low_share"),
                                safe_div(f, n).alias("all_share")))
    return totals.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


THRESHOLD_SWEEP_SQL = """
WITH l AS (SELECT DISTINCT listing_id, snapshot_create_date, year_built, house_area FROM home_listings),
p AS (SELECT greatest(CAST(substr(l.snapshot_create_date, 1, 4) AS INTEGER) - l.year_built // 100, 0) AS age,
             l.house_area, 100 * abs(r.actual - r.predicted) / r.actual AS ape, r.actual < 10000000 AS low
      FROM run_predictions r JOIN l USING (listing_id)
      WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density' AND r.actual > 0),
g AS (SELECT CAST(a AS INTEGER) AS age_min, CAST(b AS INTEGER) AS area_min
      FROM (VALUES (20), (25), (30), (35), (40), (45)) x(a), (VALUES (60), (80), (100), (120), (150)) y(b)),
f AS (SELECT g.age_min, g.area_min, coalesce(p.age >= g.age_min AND p.house_area >= g.area_min, false) AS fl,
             p.ape, p.low FROM g, p)
SELECT age_min, area_min, count(CASE WHEN fl THEN 1 END) AS flagged,
  avg(CASE WHEN fl THEN ape END) - avg(CASE WHEN NOT fl THEN ape END) AS gap,
  count(CASE WHEN fl AND low THEN 1 END) / nullif(count(CASE WHEN low THEN 1 END), 0) AS low_share,
  count(CASE WHEN fl THEN 1 END) / count(*) AS all_share
FROM f GROUP BY age_min, area_min
"""


# ---------------------------------------------------------------------------
# Across runs


def model_compare(spark: SparkSession, base_dir: str, baseline: str = BASELINE_RUN) -> DataFrame:
    """MAPE per (run, band) with improvement over the baseline and prediction correlation."""
    df = (run_predictions(spark, base_dir).where(F.col("actual") > 0)
          .withColumn("band", price_band()).withColumn("ape", ape()))
    per = df.groupBy("run_name", "band").agg(F.sum("ape").alias("s"), F.count("*").alias("c"))
    per = per.cache()
    every = per.groupBy("run_name").agg(F.sum("s").alias("s"), F.sum("c").alias("c")) \
        .withColumn("band", F.lit("all"))
    bands = per.unionByName(every).withColumn("mape", F.col("s") / F.col("c")).drop("s", "c")
    base = bands.where(F.col("run_name") == baseline).select("band", F.col("mape").alias("_bm"))
    base_pred = df.where(F.col("run_name") == baseline).select("listing_id", F.col("predicted").alias("_bp"))
    corr = (df.select("run_name", "listing_id", "predicted").join(base_pred, "listing_id")
            .groupBy("run_name").agg(F.try_divide(F.covar_pop("predicted", "_bp"), F.stddev_pop("predicted") * F.stddev_pop("_bp")).alias("corr_baseline"))
            .withColumn("band", F.lit("all")))
    return (bands.join(F.broadcast(base), "band", "left")
            .join(F.broadcast(corr), ["run_name", "band"], "left")
            .select("run_name", "band", "mape", (F.col("_bm") - F.col("mape")).alias("improvement"),
                    "corr_baseline"))


MODEL_COMPARE_SQL = f"""
WITH p AS (SELECT run_name, listing_id, predicted, {_BAND_SQL} AS band,
                  100 * abs(actual - predicted) / actual AS ape
           FROM run_predictions WHERE split = 'oof' AND actual > 0),
m AS (SELECT run_name, band, avg(ape) AS mape FROM p GROUP BY 1, 2
      UNION ALL SELECT run_name, 'all', avg(ape) FROM p GROUP BY 1),
b AS (SELECT band, mape AS bm FROM m WHERE run_name = 'r1_gbt_log'),
c AS (SELECT p.run_name, 'all' AS band, corr(p.predicted, q.predicted) AS corr_baseline
      FROM p JOIN (SELECT listing_id, predicted FROM p WHERE run_name = 'r1_gbt_log') q USING (listing_id)
      GROUP BY 1)
SELECT m.run_name, m.band, m.mape, b.bm - m.mape AS improvement, c.corr_baseline
FROM m LEFT JOIN b USING (band) LEFT JOIN c USING (run_name, band)
"""

PRICE_EDGES = [0, 10_000_000, 20_000_000, 30_000_000, 50_000_000, 100_000_000]
AREA_EDGES = [0, 40, 60, 80, 100, 150, 300]


def error_grid(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN) -> DataFrame:
    """Count, MAPE and share of APE > 50 per (price band, floor-area band)."""
    df = _with_listing(spark, base_dir, run, ["house_area"]).where(F.col("actual") > 0)
    df = df.select(
        band_of("actual", PRICE_EDGES, list(range(len(PRICE_EDGES) - 1))).alias("price_band"),
        band_of("house_area", AREA_EDGES, list(range(len(AREA_EDGES) - 1))).alias("area_band"),
        ape().alias("ape"))
    return (df.where(F.col("price_band").isNotNull() & F.col("area_band").isNotNull())
            .groupBy(F.col("price_band").cast("int").alias("price_band"),
                     F.col("area_band").cast("int").alias("area_band"))
            .agg(F.count("*").alias("count"), F.avg("ape").alias("mape"),
                 F.avg(F.when(F.col("ape") > 50, 1.0).otherwise(0.0)).alias("share_50")))


ERROR_GRID_SQL = """
WITH l AS (SELECT DISTINCT listing_id, house_area FROM home_listings),
p AS (SELECT r.actual, l.house_area, 100 * abs(r.actual - r.predicted) / r.actual AS ape
      FROM run_predictions r JOIN l USING (listing_id)
      WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density' AND r.actual > 0),
b AS (SELECT CAST(CASE WHEN actual < 10000000 THEN 0 WHEN actual < 20000000 THEN 1 WHEN actual < 30000000 THEN 2
                  WHEN actual < 50000000 THEN 3 WHEN actual < 100000000 THEN 4 END AS INTEGER) AS price_band,
             CAST(CASE WHEN house_area < 0 THEN NULL WHEN house_area < 40 THEN 0 WHEN house_area < 60 THEN 1
                  WHEN house_area < 80 THEN 2 WHEN house_area < 100 THEN 3 WHEN house_area < 150 THEN 4
                  WHEN house_area < 300 THEN 5 END AS INTEGER) AS area_band, ape FROM p)
SELECT price_band, area_band, count(*) AS count, avg(ape) AS mape,
  avg(CASE WHEN ape > 50 THEN 1.0 ELSE 0.0 END) AS share_50
FROM b WHERE price_band IS NOT NULL AND area_band IS NOT NULL GROUP BY 1, 2
"""


def worst_predictions(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN, k: int = 20) -> DataFrame:
    """The k largest percentage errors (ties to the smaller listing_id) with listing attributes."""
    df = (_with_listing(spark, base_dir, run, ["addr1_1", "house_area", "target_ym"])
          .where(F.col("actual") != 0).withColumn("ape", ape()))
    return top_k(df, "ape", "listing_id", k).select(
        "rank", "listing_id", "actual", "predicted", "ape", "addr1_1", "house_area", "target_ym")


WORST_PREDICTIONS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1, house_area, target_ym FROM home_listings),
p AS (SELECT r.listing_id, r.actual, r.predicted, 100 * abs(r.actual - r.predicted) / abs(r.actual) AS ape,
             l.addr1_1, l.house_area, l.target_ym
      FROM run_predictions r JOIN l USING (listing_id)
      WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density' AND r.actual <> 0)
SELECT CAST(row_number() OVER (ORDER BY ape DESC, listing_id) AS INTEGER) AS rank, *
FROM p ORDER BY ape DESC, listing_id LIMIT 20
"""


def cohort_compare(spark: SparkSession, base_dir: str, run: str = DEFAULT_RUN,
                   low_price: float = 10_000_000) -> DataFrame:
    """Count, share within cohort and mean APE per (cohort, property type)."""
    df = _with_listing(spark, base_dir, run, ["bukken_type"]).withColumn(
        "cohort", F.when(F.col("actual") < low_price, "low").otherwise("rest"))
    per = df.groupBy("cohort", "bukken_type").agg(F.count("*").alias("count"),
                                                  F.avg(ape()).alias("mean_ape"))
    total = F.sum("count").over(Window.partitionBy("cohort"))
    return per.select("cohort", "bukken_type", "count", (F.col("count") / total).alias("share"), "mean_ape")


COHORT_COMPARE_SQL = """
WITH l AS (SELECT DISTINCT listing_id, bukken_type FROM home_listings),
p AS (SELECT CASE WHEN r.actual < 10000000 THEN 'low' ELSE 'rest' END AS cohort, l.bukken_type,
             CASE WHEN r.actual <> 0 THEN 100 * abs(r.actual - r.predicted) / abs(r.actual) END AS ape
      FROM run_predictions r JOIN l USING (listing_id) WHERE r.split = 'oof' AND r.run_name = 'r4_gbt_density'),
c AS (SELECT cohort, bukken_type, count(*) AS count, avg(ape) AS mean_ape FROM p GROUP BY 1, 2)
SELECT cohort, bukken_type, count, count / sum(count) OVER (PARTITION BY cohort) AS share, mean_ape FROM c
"""


# ---------------------------------------------------------------------------
# Blending


def weight_grid(runs: int, step: float = 0.05) -> list[tuple[float, ...]]:
    """Every weight vector of non-negative multiples of ``step`` summing to 1."""
    units = round(1 / step)
    out = []
    for cuts in itertools.combinations(range(units + runs - 1), runs - 1):
        parts = [b - a - 1 for a, b in zip((-1, *cuts), (*cuts, units + runs - 1))]
        out.append(tuple(p / units for p in parts))
    return out


def _aligned(spark: SparkSession, base_dir: str, split: str, runs: list[str]) -> DataFrame:
    """One row per listing with each run's prediction as a column (one shuffle on listing_id)."""
    df = run_predictions(spark, base_dir, split=split)
    return df.groupBy("listing_id").agg(
        F.count("*").alias("_runs"), F.count("actual").alias("_na"),
        F.min("actual").alias("actual"), F.max("actual").alias("_amax"),
        *[F.max(F.when(F.col("run_name") == r, F.col("predicted"))).alias(f"p{i}") for i, r in enumerate(runs)])


def _grid_error_sums(aligned: DataFrame, grid: list[tuple[float, ...]], runs: int) -> DataFrame:
    """Sum over rows of |actual - blend| / |actual| for every grid vector.

    Each task scores its own rows against the whole grid with numpy, in small
    row blocks, and emits one partial sum per vector; the partial sums are
    then added up by a map-side combined aggregation.
    """
    W = np.asarray(grid, dtype="float64")
    cols = [f"p{i}" for i in range(runs)]

    def score(batches):
        total = np.zeros(len(W))
        for pdf in batches:
            a = pdf["actual"].to_numpy("float64")
            P = pdf[cols].to_numpy("float64")
            for s in range(0, len(a), 256):
                blend = P[s:s + 256] @ W.T
                total += (np.abs(a[s:s + 256, None] - blend) / np.abs(a[s:s + 256, None])).sum(axis=0)
        yield pd.DataFrame({"w_id": np.arange(len(W), dtype="int64"), "err": total})

    sums = aligned.select("actual", *cols).mapInPandas(score, "w_id long, err double")
    return sums.groupBy("w_id").agg(F.sum("err").alias("err"))


def run_ensemble(spark: SparkSession, base_dir: str, runs: list[str] | None = None,
                 step: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """Equal-weight and best grid-weight blends of earlier runs, scored out of fold.

    Listings present in every run with one agreed actual are aligned; those
    whose actuals disagree are written to ``mismatched``. The blend weights
    and scores go to ``weights`` and the blended predictions of open listings
    present in every run to ``test_blend``, all under ``out_dir``.
    """
    if runs is None:
        runs = sorted(r["run_name"] for r in run_predictions(spark, base_dir, columns=["run_name"])
                      .distinct().collect())
    R = len(runs)
    out_dir = out_dir or output_dir(spark, "run_ensemble")
    per = _aligned(spark, base_dir, "oof", runs)
    per.write.mode("errorifexists").parquet(os.path.join(out_dir, "aligned_oof"))
    per = spark.read.parquet(os.path.join(out_dir, "aligned_oof"))
    agree = (F.col("_runs") == R) & (F.col("_na") == R) & (F.col("actual") == F.col("_amax"))
    differs = (F.col("actual") != F.col("_amax")) | (F.col("_na") < F.col("_runs"))
    (per.where((F.col("_na") > 0) & differs)
     .select("listing_id", F.col("actual").alias("actual_min"), F.col("_amax").alias("actual_max"),
             F.col("_runs").alias("runs"))
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "mismatched")))
    aligned = per.where(agree)
    n = aligned.count()
    scored = aligned.where(F.col("actual") != 0)
    avg_blend = sum(F.col(f"p{i}") for i in range(R)) / F.lit(float(R))
    avg_mape = scored.agg(F.avg(F.lit(100.0) * F.abs(F.col("actual") - avg_blend) / F.abs("actual"))).first()[0]
    grid = weight_grid(R, step)
    n_scored = scored.count()
    sums = _grid_error_sums(scored, grid, R)
    gdf = spark.createDataFrame([(i, *w) for i, w in enumerate(grid)],
                                ", ".join(["w_id long"] + [f"w{i} double" for i in range(R)]))
    ranked = (sums.join(F.broadcast(gdf), "w_id")
              .withColumn("mape", F.lit(100.0) * F.col("err") / F.lit(max(n_scored, 1)))
              .orderBy(F.round("mape", 9).asc(), *[F.col(f"w{i}").desc() for i in range(R)]))
    best = ranked.first()
    best_w = [best[f"w{i}"] for i in range(R)]
    best_mape = best["mape"] if n_scored else None
    rows = ([("average", r, 1.0 / R, avg_mape, n) for r in runs]
            + [("weighted", r, w, best_mape, n) for r, w in zip(runs, best_w)])
    result = spark.createDataFrame(rows, "method string, run_name string, weight double, oof_mape double, n long")
    result.write.mode("errorifexists").parquet(os.path.join(out_dir, "weights"))
    test = _aligned(spark, base_dir, "test", runs).where(F.col("_runs") == R)
    (test.select(F.col("listing_id").alias("id"),
                 avg_blend.alias("average"),
                 sum(F.col(f"p{i}") * F.lit(w) for i, w in enumerate(best_w)).alias("weighted"))
     .write.mode("errorifexists").parquet(os.path.join(out_dir, "test_blend")))
    return spark.read.parquet(os.path.join(out_dir, "weights"))


def _run_ensemble_sql() -> str:
    w = ", ".join(f"w{i}" for i in range(5))
    return f"""
WITH r AS (SELECT DISTINCT run_name FROM run_predictions WHERE split = 'oof'),
rn AS (SELECT run_name, CAST(row_number() OVER (ORDER BY run_name) - 1 AS INTEGER) AS i FROM r),
p AS (SELECT o.listing_id, o.actual, o.predicted, rn.i FROM run_predictions o JOIN rn USING (run_name)
      WHERE o.split = 'oof'),
a AS (SELECT listing_id, min(actual) AS actual,
        max(CASE WHEN i = 0 THEN predicted END) AS p0, max(CASE WHEN i = 1 THEN predicted END) AS p1,
        max(CASE WHEN i = 2 THEN predicted END) AS p2, max(CASE WHEN i = 3 THEN predicted END) AS p3,
        max(CASE WHEN i = 4 THEN predicted END) AS p4
      FROM p GROUP BY listing_id
      HAVING count(*) = 5 AND count(actual) = 5 AND min(actual) = max(actual)),
s AS (SELECT * FROM a WHERE actual <> 0),
g AS (SELECT a0 / 20 AS w0, a1 / 20 AS w1, a2 / 20 AS w2, a3 / 20 AS w3, (20 - a0 - a1 - a2 - a3) / 20 AS w4
      FROM range(21) t0(a0), range(21) t1(a1), range(21) t2(a2), range(21) t3(a3)
      WHERE a0 + a1 + a2 + a3 <= 20),
m AS (SELECT {w}, avg(100 * abs(actual - (w0 * p0 + w1 * p1 + w2 * p2 + w3 * p3 + w4 * p4)) / abs(actual)) AS mape
      FROM g, s GROUP BY {w}),
b AS (SELECT * FROM m ORDER BY round(mape, 9), w0 DESC, w1 DESC, w2 DESC, w3 DESC, w4 DESC LIMIT 1),
n AS (SELECT count(*) AS n FROM a),
avgm AS (SELECT avg(100 * abs(actual - (p0 + p1 + p2 + p3 + p4) / 5) / abs(actual)) AS mape FROM s)
SELECT 'average' AS method, rn.run_name, 0.2 AS weight, avgm.mape AS oof_mape, n.n FROM rn, avgm, n
UNION ALL
SELECT 'weighted', rn.run_name, CASE rn.i WHEN 0 THEN b.w0 WHEN 1 THEN b.w1 WHEN 2 THEN b.w2 WHEN 3 THEN b.w3
  ELSE b.w4 END, b.mape, n.n FROM rn, b, n
"""


RUN_ENSEMBLE_SQL = _run_ensemble_sql()

# ---------------------------------------------------------------------------
# Finding low-price listings


def low_price_detection(spark: SparkSession, base_dir: str, limit: float = 10_000_000) -> DataFrame:
    """How well each run's predictions pick out listings below ``limit``: average precision, ROC AUC, precision, recall, F1.

    The ranking measures need, at every distinct prediction, the listings predicted no higher. These running totals are
    taken over pieces of each run, so that no task sees a whole run.
    """
    scored = run_predictions(spark, base_dir, columns=["run_name", "actual", "predicted"]).where("actual is not null")
    low, called = F.col("actual") < limit, F.col("predicted") < limit
    counted = scored.groupBy("run_name", "predicted").agg(F.count("*").alias("n"), F.count(F.when(low, 1)).alias("low"))
    counted = running_totals(counted, ["run_name"], "predicted", ["n", "low"])
    others, others_all = F.col("n") - F.col("low"), F.col("n_all") - F.col("low_all")
    above = others_all - (F.col("n_to") - F.col("low_to"))
    ranked = counted.groupBy("run_name").agg(
        F.sum(F.try_divide(F.col("low_to") / F.col("n_to") * F.col("low"), F.col("low_all"))).alias("average_precision"),
        F.try_divide(F.sum(F.col("low") * (above + others / 2)), F.first("low_all").cast("double") * F.first(others_all)).alias("roc_auc"))
    hits = scored.groupBy("run_name").agg(F.count("*").alias("n"), F.count(F.when(low, 1)).alias("positives"),
                                          F.count(F.when(called, 1)).alias("called"), F.count(F.when(low & called, 1)).alias("hits"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return (hits.join(ranked, "run_name")
            .select("run_name", "n", "positives", "average_precision", "roc_auc", share(F.col("hits"), F.col("called")).alias("precision"),
                    share(F.col("hits"), F.col("positives")).alias("recall"), share(2 * F.col("hits"), F.col("called") + F.col("positives")).alias("f1")))


LOW_PRICE_DETECTION_SQL = """
WITH s AS (SELECT run_name, predicted, actual < 10000000 AS low FROM run_predictions WHERE split = 'oof' AND actual IS NOT NULL),
v AS (SELECT run_name, predicted, count(*) AS n, count(*) FILTER (low) AS p FROM s GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS n_to, sum(p) OVER w AS p_to, sum(n) OVER r AS n_all, sum(p) OVER r AS p_all FROM v
      WINDOW r AS (PARTITION BY run_name), w AS (PARTITION BY run_name ORDER BY predicted)),
k AS (SELECT run_name, sum(p_to / n_to * p / nullif(p_all, 0)) AS ap,
             sum(p * (n_all - p_all - n_to + p_to + (n - p) / 2)) / nullif(any_value(p_all * (n_all - p_all)), 0) AS auc FROM c GROUP BY run_name),
m AS (SELECT run_name, count(*) AS n, count(*) FILTER (low) AS p, count(*) FILTER (predicted < 10000000) AS c,
             count(*) FILTER (low AND predicted < 10000000) AS h FROM s GROUP BY run_name)
SELECT run_name, n, p AS positives, ap AS average_precision, auc AS roc_auc, coalesce(h / nullif(c, 0), 0) AS precision,
       coalesce(h / nullif(p, 0), 0) AS recall, coalesce(2 * h / nullif(c + p, 0), 0) AS f1
FROM m JOIN k USING (run_name)
"""
