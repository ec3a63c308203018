"""Price models: cross-validated training, scoring saved runs, loss variants, the low-price
segment and its router, tuning, drift checks, stacking and feature importance.

Training rows are distinct priced listings; folds are the seeded hash of the
listing id (``fold_of``), so every job and every engine agrees on them. Fits
are MLlib boosted trees (distributed over the rows); label-derived features
come from other folds only (see ``plans.features``). A run writes its fold
models, predictions, importances and feature tables to its own folder, and
jobs that need "a fitted price model" load that folder; within one process
the last run trained for a table folder is reused instead of retrained.
"""

from __future__ import annotations

import json
import os
import random
import statistics
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GBTRegressionModel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import ape, fold_of, md5_bucket
from parcelwise.operators import models as ML
from parcelwise.operators.folds import stratified_kfold
from parcelwise.operators.stats import exact_percentiles
from parcelwise.plans.evaluation import _aligned
from parcelwise.plans.features import build_features, materialize, write_feature_store
from parcelwise.session import output_dir, stage_table
from parcelwise.sources.tables import distinct_listings, open_listings, run_predictions

K = 5
SEED = 42

# Raw listing columns used by the models that need no label-derived features.
SIMPLE_FEATURES = ["house_area", "lat", "lon", "walk_distance1", "year_built", "floor_count", "room_floor",
                   "land_area_all", "unit_count", "madori_number_all", "bukken_type", "addr1_1", "addr1_2",
                   "target_ym", "building_id", "post1"]

# Training runs made in this process, by table folder.
_RUNS: dict[str, str] = {}


def _mape_of(df: DataFrame) -> float | None:
    return df.agg(F.avg(ape())).first()[0]


def _simple_table(spark: SparkSession, base_dir: str, positive: bool = True) -> DataFrame:
    df = distinct_listings(spark, base_dir, [*SIMPLE_FEATURES, "money_room"])
    if positive:
        df = df.where(F.col("money_room") > 0)
    df = df.select(F.col("listing_id").alias("row_id"), fold_of("listing_id", K, SEED).alias("fold"),
                   F.col("money_room").cast("double").alias("y"), *SIMPLE_FEATURES)
    return ML.assemble(df, SIMPLE_FEATURES)


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """A small JSON document as a one-line text table, readable wherever Spark can write."""
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.text(path)


def _read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


# ---------------------------------------------------------------------------
# Training and scoring


def train_price_models(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = K,
                       params: dict | None = None) -> str:
    """Train the k fold models of the price model; write everything a run keeps. Returns the run folder."""
    out_dir = out_dir or output_dir(spark, "price_model_training")
    df, features, records = build_features(spark, base_dir, k)
    table = materialize(ML.assemble(df, features))
    train = table.where(F.col("split") == "train")
    test = table.where(F.col("split") == "test")
    res = ML.cross_fit(train, test, lambda: ML.gbt_regressor(**(params or {})), F.col("y"), ML.LOG1P, k)
    res.oof.select(F.col("row_id").alias("listing_id"), "fold", "actual", "predicted") \
        .write.parquet(os.path.join(out_dir, "oof"))
    res.test.select(F.col("row_id").alias("id"), "predicted").write.parquet(os.path.join(out_dir, "test"))
    gains = ML.total_gains(spark, ML.save_models(res.models, os.path.join(out_dir, "models")), len(features))
    splits = np.mean([ML.split_counts(m, len(features)) for m in res.models], axis=0)
    spark.createDataFrame([(f, g, s) for f, g, s in zip(features, ML.normalised(gains),
                                                         ML.normalised(list(splits)))],
                          "feature string, gain double, split double") \
        .write.parquet(os.path.join(out_dir, "importance"))
    write_feature_store(table.drop("features"), features, os.path.join(out_dir, "feature_store"))
    export_submission(spark.read.parquet(os.path.join(out_dir, "test")).select(
        F.col("id").alias("listing_id"), "predicted"), os.path.join(out_dir, "submission"))
    _write_json(spark, os.path.join(out_dir, "run.json"),
                {"features": features, "transform": ML.LOG1P.name, "k": k, "base_dir": base_dir,
                 "blocks": [{"block": b, "inputs": i, "outputs": o} for b, i, o in records]})
    _RUNS[base_dir] = out_dir
    return out_dir


def trained_run(spark: SparkSession, base_dir: str) -> str:
    """The run folder trained on ``base_dir`` in this process, training one if there is none."""
    return _RUNS.get(base_dir) or train_price_models(spark, base_dir)


def price_model_training(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train cross-validated price models and return each open listing's integer price."""
    run = train_price_models(spark, base_dir, out_dir)
    return spark.read.parquet(os.path.join(run, "test")).select(
        "id", F.col("predicted").cast("long").alias("price"))


def load_run(spark: SparkSession, run_dir: str):
    meta = _read_json(spark, os.path.join(run_dir, "run.json"))
    models = [GBTRegressionModel.load(os.path.join(run_dir, "models", f"fold={i}")) for i in range(meta["k"])]
    return meta, models


def rescore_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """Score the open listings stored with a run once more, with its saved fold models; prices are averaged in yen.

    For listings that arrive later, see ``plans.scoring``, whose runs also save what their features have learned.
    """
    meta, models = load_run(spark, run_dir)
    transform = ML.TRANSFORMS[meta["transform"]]
    rows = ML.assemble(spark.read.parquet(os.path.join(run_dir, "feature_store", "test")), meta["features"]).select("id", "features")
    for i, model in enumerate(models):
        rows = model.setPredictionCol(f"_score{i}").transform(rows)
    return rows.select("id", (sum(transform.inverse(F.col(f"_score{i}")) for i in range(len(models))) / len(models)).alias("predicted"))


def export_submission(preds: DataFrame, path: str) -> None:
    """Headerless CSV of (zero-padded id, integer price), written in ascending id order.

    The sort range-partitions the rows, so part files read in name order
    are in id order; no single task gathers the whole table.
    """
    text = F.col("listing_id").cast("string")
    padded = F.when(F.length(text) < 6, F.lpad(text, 6, "0")).otherwise(text)
    (preds.select(padded.alias("id"), F.col("predicted").cast("long").alias("price"), "listing_id")
     .orderBy("listing_id").drop("listing_id").write.option("header", "false").csv(path))


def submission_export(spark: SparkSession, base_dir: str, run: str = "r4_gbt_density",
                      out_dir: str | None = None) -> DataFrame:
    """A run's test predictions as a headerless submission; returns what was written."""
    preds = run_predictions(spark, base_dir, split="test", run=run, columns=["listing_id", "predicted"])
    path = os.path.join(out_dir or output_dir(spark, "submission_export"), "submission")
    export_submission(preds, path)
    return spark.read.schema("id string, price bigint").option("header", "false").csv(path)


SUBMISSION_EXPORT_SQL = """
SELECT CASE WHEN length(CAST(listing_id AS VARCHAR)) < 6 THEN lpad(CAST(listing_id AS VARCHAR), 6, '0')
            ELSE CAST(listing_id AS VARCHAR) END AS id, CAST(trunc(predicted) AS BIGINT) AS price
FROM run_predictions WHERE split = 'test' AND run_name = 'r4_gbt_density'
"""

# ---------------------------------------------------------------------------
# Generic cross-validation


class LeastSquaresLine:
    """Ordinary least squares of ``_label`` on one column, fitted from five sums."""

    def __init__(self, x: str):
        self.x = x

    def fit(self, df: DataFrame) -> "LineModel":
        x, y = F.col(self.x), F.col("_label")
        r = df.where(x.isNotNull() & y.isNotNull()).agg(
            F.count("*").alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")).first()
        n = r["n"]
        den = n * r["sxx"] - r["sx"] ** 2
        b = (n * r["sxy"] - r["sx"] * r["sy"]) / den if den else 0.0
        a = (r["sy"] - b * r["sx"]) / n
        return LineModel(self.x, a, b)


class LineModel:
    def __init__(self, x: str, intercept: float, slope: float):
        self.x, self.intercept, self.slope = x, intercept, slope

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_score", F.lit(self.intercept) + F.lit(self.slope) * F.col(self.x))


class MeanRegressor:
    """Predicts the mean label of the rows it was fitted on."""

    def fit(self, df: DataFrame) -> "ConstantModel":
        return ConstantModel(df.agg(F.avg("_label")).first()[0])


class ConstantModel:
    def __init__(self, value: float):
        self.value = value

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_score", F.lit(self.value).cast("double"))


def fold_scores(spark: SparkSession, oof: DataFrame, scorer: Column) -> DataFrame:
    """Score per fold plus rows 'mean' and 'std' (population) over the folds."""
    per = oof.groupBy("fold").agg(scorer.alias("score")).orderBy("fold").collect()
    scores = [r["score"] for r in per if r["score"] is not None]
    rows = [(str(r["fold"]), r["score"]) for r in per]
    if scores:
        rows += [("mean", float(np.mean(scores))), ("std", float(np.std(scores)))]
    return spark.createDataFrame(rows, "fold string, score double")


def run_cv(spark: SparkSession, table: DataFrame, make_estimator, k: int, job: str,
           transform: ML.LabelTransform = ML.IDENTITY, scorer: Column | None = None,
           features: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Cross-validate any estimator on a (row_id, fold, y, features...) table.

    Writes fold scores with mean and population std, the mean importance over
    folds (the model's own importances, or absolute coefficients) and the
    fold models when they can be saved. Returns the out-of-fold table.
    """
    scorer = scorer if scorer is not None else F.avg(ape())
    out_dir = out_dir or output_dir(spark, job)
    res = ML.cross_fit(table, None, make_estimator, F.col("y"), transform, k)
    oof = res.oof.select(F.col("row_id").alias("listing_id"), "fold", "actual", "predicted")
    oof.write.parquet(os.path.join(out_dir, "oof"))
    oof = spark.read.parquet(os.path.join(out_dir, "oof"))
    fold_scores(spark, oof, scorer).write.parquet(os.path.join(out_dir, "fold_scores"))
    if features:
        imps = []
        for m in res.models:
            if hasattr(m, "featureImportances"):
                imps.append(m.featureImportances.toArray())
            elif hasattr(m, "coefficients"):
                imps.append(np.abs(m.coefficients.toArray()))
        if imps:
            mean = np.mean(imps, axis=0)
            spark.createDataFrame([(f, float(v)) for f, v in zip(features, mean)], "feature string, importance double") \
                .write.parquet(os.path.join(out_dir, "importance"))
    if all(hasattr(m, "write") for m in res.models):
        ML.save_models(res.models, os.path.join(out_dir, "models"))
    else:
        spark.createDataFrame([(i, json.dumps(vars(m))) for i, m in enumerate(res.models)],
                              "fold int, model string").write.json(os.path.join(out_dir, "models"))
    return oof


def cross_validate(spark: SparkSession, base_dir: str, make_estimator=None, k: int = K,
                   out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of an estimator over distinct priced listings (default: boosted trees)."""
    table = stage_table(_simple_table(spark, base_dir, positive=False), "cv")
    transform = ML.LOG1P if make_estimator is None else ML.IDENTITY
    make_estimator = make_estimator or (lambda: ML.gbt_regressor(maxIter=20, maxDepth=5))
    return run_cv(spark, table, make_estimator, k, "cross_validate", transform, features=SIMPLE_FEATURES,
                  out_dir=out_dir)


def generic_estimator_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cross-validated one-feature least-squares line of price on floor area."""
    df = distinct_listings(spark, base_dir, ["house_area", "money_room"]).where(F.col("house_area").isNotNull())
    table = df.select(F.col("listing_id").alias("row_id"), fold_of("listing_id", K, SEED).alias("fold"),
                      F.col("money_room").cast("double").alias("y"), "house_area")
    rmse = F.sqrt(F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)))
    return run_cv(spark, table, lambda: LeastSquaresLine("house_area"), K, "generic_estimator_cv",
                  scorer=rmse, out_dir=out_dir)


_FOLD5_SQL = ("CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8)) AS BIGINT) "
              "% 5 AS INTEGER)")

GENERIC_ESTIMATOR_CV_SQL = f"""
WITH l AS (SELECT DISTINCT listing_id, house_area, CAST(money_room AS DOUBLE) AS y FROM home_listings
           WHERE house_area IS NOT NULL),
f AS (SELECT *, {_FOLD5_SQL} AS fold FROM l),
c AS (SELECT v.fold, regr_slope(t.y, t.house_area) AS b, regr_intercept(t.y, t.house_area) AS a
      FROM (SELECT DISTINCT fold FROM f) v JOIN f t ON t.fold <> v.fold GROUP BY v.fold)
SELECT f.listing_id, f.fold, f.y AS actual, c.a + c.b * f.house_area AS predicted FROM f JOIN c USING (fold)
"""

# ---------------------------------------------------------------------------
# Loss variants, segment model and router

def _loss_weight(loss: str, r: Column, alpha: float, delta: float) -> Column:
    """Weight that turns the squared error of a row with residual ``r`` into the chosen loss."""
    # near 0, where the weights of an absolute loss have no bound, the loss counts as squared
    size = F.greatest(F.abs(r), F.lit(0.05))
    return {"huber": F.least(F.lit(1.0), delta / size),
            "quantile": F.when(r < 0, alpha).otherwise(1 - alpha) / size,
            "asymmetric": F.when(r > 0, alpha).otherwise(1 - alpha)}[loss]


class ReweightedTrees:
    """Boosted trees for a loss other than the squared one: a first fit gives the residuals that weigh the rows of the second."""

    def __init__(self, loss: str, alpha: float, delta: float):
        self.loss, self.alpha, self.delta = loss, alpha, delta

    def fit(self, df: DataFrame):
        first = ML.gbt_regressor().fit(df).transform(df)
        weight = _loss_weight(self.loss, F.col("_score") - F.col("_label"), self.alpha, self.delta)
        return ML.gbt_regressor(weight="_w").fit(first.withColumn("_w", weight).drop("_score"))


#: Each loss with its usual alpha, which only the last two use.
LOSSES = {"mse": 0.5, "mape": 0.5, "huber": 0.5, "quantile": 0.5, "asymmetric": 0.6}


def loss_weighted_training(spark: SparkSession, base_dir: str, loss: str = "mape", alpha: float | None = None, delta: float = 1.0,
                           out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of boosted trees trained on the log price under a chosen loss, by weighting rows.

    With r the predicted less the actual log price: mse, r squared; huber, squared up to ``delta`` and linear beyond; quantile, abs(r) with
    weight ``alpha`` where the prediction is too low and 1 - alpha elsewhere; asymmetric, r squared with weight ``alpha`` where it is too
    high; mape, squared with weight 1 / price.
    """
    if loss not in LOSSES:
        raise ValueError(f"loss must be one of {tuple(LOSSES)}")
    alpha = LOSSES[loss] if alpha is None else alpha
    table = stage_table(_simple_table(spark, base_dir), "loss")
    weight = 1 / F.col("y") if loss == "mape" else None
    make = (lambda: ML.gbt_regressor(weight="_w" if loss == "mape" else None)) if loss in ("mse", "mape") else (lambda: ReweightedTrees(loss, alpha, delta))
    res = ML.cross_fit(table, None, make, F.col("y"), ML.LOG1P, K, weight=weight)
    path = os.path.join(out_dir or output_dir(spark, "loss_weighted_training"), "oof")
    res.oof.select(F.col("row_id").alias("listing_id"), "fold", "actual", "predicted").write.parquet(path)
    return spark.read.parquet(path)


def low_price_flags(spark: SparkSession, base_dir: str, share: float = 0.2) -> DataFrame:
    """Distinct listings with ``segment`` = price strictly below its year's ``share`` percentile."""
    df = distinct_listings(spark, base_dir, [*SIMPLE_FEATURES, "money_room"]) \
        .withColumn("year", (F.col("target_ym") / 100).cast("int"))
    cut = exact_percentiles(df, "money_room", [share], ["year"]).withColumnRenamed("q0", "_cut")
    return df.join(F.broadcast(cut), "year", "left").withColumn(
        "segment", F.coalesce(F.col("money_room") < F.col("_cut"), F.lit(False))).drop("_cut")


# Sale prices below this are entry errors; they keep their row, but count as this price in training.
LEAST_PRICE = 1_000_000.0


def low_price_segment_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold predictions of a model trained only on the low-price segment.

    The segment is small and its prices are close together, so the trees are shallow and their leaves large.
    """
    df = low_price_flags(spark, base_dir).where("segment")
    table = df.select(F.col("listing_id").alias("row_id"), fold_of("listing_id", K, SEED).alias("fold"),
                      F.col("money_room").cast("double").alias("y"), *SIMPLE_FEATURES)
    table = stage_table(ML.assemble(table, SIMPLE_FEATURES), "segment")
    label = ML.LabelTransform(ML.LOG1P.name, lambda y: F.log1p(F.greatest(y, F.lit(LEAST_PRICE))), ML.LOG1P.inverse)
    return run_cv(spark, table, lambda: ML.gbt_regressor(maxIter=20, maxDepth=3, stepSize=0.1, minInstancesPerNode=20), K,
                  "low_price_segment_model", label, features=SIMPLE_FEATURES, out_dir=out_dir)


def _binary_report(spark: SparkSession, scored: DataFrame, label: str, prob: str, group: str | None):
    """Precision, recall and F1 at 0.5 and ROC AUC, overall and per group."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=prob, labelCol=label, metricName="areaUnderROC")
    rows = []
    keys = [None] + ([r[0] for r in scored.select(group).distinct().orderBy(group).collect()] if group else [])
    for key in keys:
        part = scored if key is None else scored.where(F.col(group) == key)
        pred = F.col(prob) >= 0.5
        r = part.agg(F.sum((pred & (F.col(label) == 1)).cast("long")).alias("tp"),
                     F.sum((pred & (F.col(label) == 0)).cast("long")).alias("fp"),
                     F.sum((~pred & (F.col(label) == 1)).cast("long")).alias("fn")).first()
        tp, fp, fn = r["tp"] or 0, r["fp"] or 0, r["fn"] or 0
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append(("all" if key is None else str(key), precision, recall, f1, float(ev.evaluate(part))))
    return spark.createDataFrame(rows, "scope string, precision double, recall double, f1 double, auc double")


def low_price_router(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability that a listing belongs to the low-price segment, out of fold and for open listings."""
    out_dir = out_dir or output_dir(spark, "low_price_router")
    flags = low_price_flags(spark, base_dir)
    train = flags.select(F.col("listing_id").alias("row_id"), fold_of("listing_id", K, SEED).alias("fold"),
                         F.col("segment").cast("double").alias("y"), *SIMPLE_FEATURES)
    train = stage_table(ML.assemble(train, SIMPLE_FEATURES), "router")
    test = ML.assemble(open_listings(spark, base_dir, SIMPLE_FEATURES).withColumnRenamed("id", "row_id"),
                       SIMPLE_FEATURES)
    prob = ML.LabelTransform("probability", lambda y: y, lambda s: s)
    res = ML.cross_fit(train, test, lambda: ML.gbt_classifier(maxIter=30, maxDepth=5), F.col("y"), prob, K,
                       score=ML.probability())
    oof = res.oof.select("row_id", "fold", F.col("actual").alias("label"), F.col("predicted").alias("prob"))
    oof.write.parquet(os.path.join(out_dir, "oof"))
    oof = spark.read.parquet(os.path.join(out_dir, "oof"))
    _binary_report(spark, oof, "label", "prob", None).write.parquet(os.path.join(out_dir, "metrics"))
    out = (oof.select(F.lit("train").alias("split"), "row_id", "prob")
           .unionByName(res.test.select(F.lit("test").alias("split"), "row_id", F.col("predicted").alias("prob"))))
    out.write.parquet(os.path.join(out_dir, "probabilities"))
    return spark.read.parquet(os.path.join(out_dir, "probabilities"))


# ---------------------------------------------------------------------------
# Hyperparameter search

SEARCH_SPACE = {"maxDepth": (3, 7), "stepSize": (0.05, 0.3), "maxIter": (10, 40),
                "minInstancesPerNode": (1, 20), "subsamplingRate": (0.6, 1.0)}


def sample_params(rng: random.Random) -> dict:
    return {"maxDepth": rng.randint(*SEARCH_SPACE["maxDepth"]),
            "stepSize": round(rng.uniform(*SEARCH_SPACE["stepSize"]), 4),
            "maxIter": rng.randint(*SEARCH_SPACE["maxIter"]),
            "minInstancesPerNode": rng.randint(*SEARCH_SPACE["minInstancesPerNode"]),
            "subsamplingRate": round(rng.uniform(*SEARCH_SPACE["subsamplingRate"]), 4)}


def hyperparameter_search(spark: SparkSession, base_dir: str, trials: int = 6, folds: int = 3,
                          seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Seeded random search scored by 3-fold CV MAPE of log-price boosted trees.

    A trial whose first-fold MAPE is worse than the median first-fold MAPE of
    the trials before it is pruned. Returns the trial history.
    """
    table = _simple_table(spark, base_dir).withColumn("fold", fold_of("row_id", folds, seed))
    table = stage_table(table, "search").withColumn("_label", F.log1p("y"))
    rng = random.Random(seed)
    history, first_scores = [], []
    def fold_mape(params: dict, f: int) -> float | None:
        model = ML.gbt_regressor(**params).fit(table.where(F.col("fold") != f))
        scored = model.transform(table.where(F.col("fold") == f)).select(
            F.col("y").alias("actual"), ML.LOG1P.inverse(F.col("_score")).alias("predicted"))
        return _mape_of(scored)

    for t in range(trials):
        params = sample_params(rng)
        first = fold_mape(params, 0)
        prune = bool(first_scores) and first > statistics.median(first_scores)
        first_scores.append(first)
        scores, state = [first], "pruned" if prune else "complete"
        if not prune:
            # the remaining folds of a kept trial are fitted concurrently
            with ThreadPoolExecutor(max_workers=folds - 1 or 1) as pool:
                scores += list(pool.map(lambda f: fold_mape(params, f), range(1, folds)))
        history.append((t, params["maxDepth"], params["stepSize"], params["maxIter"],
                        params["minInstancesPerNode"], params["subsamplingRate"], state, len(scores),
                        float(np.mean(scores))))
    out = spark.createDataFrame(history, "trial int, max_depth int, step_size double, max_iter int, "
                                         "min_instances int, subsampling double, state string, folds_run int, "
                                         "mape double")
    path = os.path.join(out_dir or output_dir(spark, "hyperparameter_search"), "trials")
    out.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Adversarial validation


def adversarial_validation(spark: SparkSession, base_dir: str, keep_time: bool = False,
                           out_dir: str | None = None) -> DataFrame:
    """Out-of-fold probability that a row is an open listing, from a classifier on shared columns."""
    out_dir = out_dir or output_dir(spark, "adversarial_validation")
    home = distinct_listings(spark, base_dir)
    opened = open_listings(spark, base_dir)
    dropped = {"listing_id", "id", "money_room"} | (set() if keep_time else {"target_ym", "snapshot_create_date"})
    shared = [c for c in home.columns if c in opened.columns and c not in dropped]
    types = dict((f.name, f.dataType.simpleString()) for f in home.schema.fields)
    cols = [F.col(c).cast("double").alias(c) if types[c] != "string" else md5_bucket(c, 1 << 20).alias(c)
            for c in shared]
    stacked = (home.select(F.lit("train").alias("split"), F.col("listing_id").alias("row_id"),
                           F.lit(0.0).alias("y"), *cols)
               .unionByName(opened.select(F.lit("test").alias("split"), F.col("id").alias("row_id"),
                                          F.lit(1.0).alias("y"), *cols)))
    stacked = stratified_kfold(stacked, "row_id", F.col("y"), K, SEED)
    table = stage_table(ML.assemble(stacked, shared), "adversarial")
    prob = ML.LabelTransform("probability", lambda y: y, lambda s: s)
    res = ML.cross_fit(table.withColumnRenamed("split", "_split"), None,
                       lambda: ML.gbt_classifier(maxIter=20, maxDepth=4), F.col("y"), prob, K, score=ML.probability())
    oof = res.oof.join(table.select("row_id", "split"), "row_id").select(
        "split", "row_id", "fold", F.col("predicted").alias("prob"), F.col("actual").alias("label"))
    oof.write.parquet(os.path.join(out_dir, "oof"))
    oof = spark.read.parquet(os.path.join(out_dir, "oof"))
    _binary_report(spark, oof, "label", "prob", "fold").select("scope", "auc") \
        .write.parquet(os.path.join(out_dir, "auc"))
    imp = np.mean([m.featureImportances.toArray() for m in res.models], axis=0)
    spark.createDataFrame(sorted([(c, float(v)) for c, v in zip(shared, imp)], key=lambda r: (-r[1], r[0])),
                          "feature string, importance double").write.parquet(os.path.join(out_dir, "drift"))
    return oof.select("split", "row_id", "fold", "prob")


# ---------------------------------------------------------------------------
# Stacking


def _ridge(stats: dict, R: int, alpha: float) -> tuple[float, np.ndarray]:
    n = stats["n"]
    sx = np.array(stats["sx"])
    sy = stats["sy"]
    sxx = np.array(stats["sxx"]).reshape(R, R)
    sxy = np.array(stats["sxy"])
    mx, my = sx / n, sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    beta = np.linalg.solve(cxx + alpha * np.eye(R), cxy)
    return float(my - mx @ beta), beta


def stacking(spark: SparkSession, base_dir: str, alpha: float = 1.0, folds: int = 3,
             out_dir: str | None = None) -> DataFrame:
    """Ridge meta-model over earlier runs' out-of-fold predictions, cross-validated then refit.

    The model is solved from per-fold sums (count, sums, cross products),
    so one aggregation over the aligned listings fits every fold and the refit.
    """
    out_dir = out_dir or output_dir(spark, "stacking")
    runs = sorted(r["run_name"] for r in run_predictions(spark, base_dir, columns=["run_name"]).distinct().collect())
    R = len(runs)
    per = _aligned(spark, base_dir, "oof", runs)
    aligned = stage_table(per.where((F.col("_runs") == R) & (F.col("_na") == R) & (F.col("actual") == F.col("_amax")))
                          .select("listing_id", "actual", *[f"p{i}" for i in range(R)])
                          .withColumn("fold", fold_of("listing_id", folds, SEED)), "stack")
    xs = [F.col(f"p{i}") for i in range(R)]
    sums = aligned.groupBy("fold").agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in xs]).alias("sx"), F.sum("actual").alias("sy"),
        F.array(*[F.sum(a * b) for a in xs for b in xs]).alias("sxx"),
        F.array(*[F.sum(x * F.col("actual")) for x in xs]).alias("sxy")).collect()
    per_fold = {r["fold"]: r.asDict() for r in sums}

    def total(exclude=None):
        parts = [v for f, v in per_fold.items() if f != exclude]
        return {"n": sum(p["n"] for p in parts), "sy": sum(p["sy"] for p in parts),
                **{k: list(np.sum([p[k] for p in parts], axis=0)) for k in ("sx", "sxx", "sxy")}}

    def predict(intercept, beta):
        return F.greatest(F.lit(intercept) + sum((x * F.lit(float(b)) for x, b in zip(xs, beta)), F.lit(0.0)),
                          F.lit(0.0))

    oof = None
    for f in sorted(per_fold):
        a, b = _ridge(total(f), R, alpha)
        part = aligned.where(F.col("fold") == f).select("listing_id", "fold", "actual", predict(a, b).alias("predicted"))
        oof = part if oof is None else oof.unionByName(part)
    a, b = _ridge(total(), R, alpha)
    _write_json(spark, os.path.join(out_dir, "meta_model.json"),
                {"runs": runs, "alpha": alpha, "intercept": a, "coefficients": [float(v) for v in b]})
    oof.write.parquet(os.path.join(out_dir, "oof"))
    oof = spark.read.parquet(os.path.join(out_dir, "oof"))
    fold_scores(spark, oof, F.avg(ape())).write.parquet(os.path.join(out_dir, "fold_scores"))
    test = _aligned(spark, base_dir, "test", runs).where(F.col("_runs") == R)
    return (oof.select(F.lit("oof").alias("split"), "listing_id", "predicted")
            .unionByName(test.select(F.lit("test").alias("split"), "listing_id", predict(a, b).alias("predicted"))))


# ---------------------------------------------------------------------------
# Importance


def permutation_table(spark: SparkSession, model, table: DataFrame, features: list[str],
                      transform: ML.LabelTransform, repeats: int = 5, seed: int = SEED,
                      only: list[str] | None = None) -> DataFrame:
    """Mean and population std over repeats of the MAPE increase when each feature is permuted.

    Features the model never splits on cannot change a prediction and get exactly 0. For the others, the increase is
    averaged over the rows of each repeat (permuted APE minus base APE).
    """
    used = [i for i, n in enumerate(ML.split_counts(model, len(features))) if n > 0 and (only is None or features[i] in only)]
    base = model.transform(ML.assemble(table, features)).select(
        "row_id", "features", F.col("y").alias("actual"), ape("y", transform.inverse(F.col("_score"))).alias("_base_ape"))
    base = stage_table(base.where(F.col("_base_ape").isNotNull()), "importance")
    found = {}
    if used:
        copies = ML.with_swapped_features(base, stage_table(ML.random_donors(base, repeats, seed), "donors"), used)
        increase = (model.transform(copies).groupBy("feature", "repeat")
                    .agg(F.avg(ape("actual", transform.inverse(F.col("_score"))) - F.col("_base_ape")).alias("increase")))
        found = {r.feature: (r.mean, r.std) for r in increase.groupBy("feature").agg(
            F.avg("increase").alias("mean"), F.stddev_pop("increase").alias("std")).collect()}
    return spark.createDataFrame([(f, *found.get(i, (0.0, 0.0))) for i, f in enumerate(features) if only is None or f in only],
                                 "feature string, mean double, std double")


def _run_tables(spark: SparkSession, base_dir: str):
    run = trained_run(spark, base_dir)
    meta, models = load_run(spark, run)
    train = spark.read.parquet(os.path.join(run, "feature_store", "train")).select(
        F.col("listing_id").alias("row_id"), "fold", F.col("money_room").alias("y"), *meta["features"])
    return run, meta, models, train


def _cached(spark: SparkSession, path: str, compute) -> DataFrame:
    """Read a run's stored side table, computing and storing it on first use."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        compute().write.parquet(path)
        return spark.read.parquet(path)


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 5) -> DataFrame:
    """Permutation importance of the first fold model of a price run over its training table."""
    run, meta, models, train = _run_tables(spark, base_dir)
    transform = ML.TRANSFORMS[meta["transform"]]
    return _cached(spark, os.path.join(run, f"permutation_r{repeats}"),
                   lambda: permutation_table(spark, models[0], train, meta["features"], transform, repeats))


def importance_across_models(spark: SparkSession, base_dir: str, agg: str = "mean", repeats: int = 5) -> DataFrame:
    """Per-fold permutation importance on each model's own validation fold, aggregated over models."""
    run, meta, models, train = _run_tables(spark, base_dir)
    transform = ML.TRANSFORMS[meta["transform"]]

    def compute():
        def of_fold(f):
            table = permutation_table(spark, models[f], train.where(F.col("fold") == f), meta["features"], transform, repeats)
            return table.select("feature", F.lit(f).alias("model"), "mean")
        with ThreadPoolExecutor(max_workers=len(models)) as pool:
            parts = list(pool.map(of_fold, range(len(models))))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    per = _cached(spark, os.path.join(run, f"permutation_by_fold_r{repeats}"), compute)
    center = F.avg("mean") if agg == "mean" else F.median("mean")
    return per.groupBy("feature").agg(center.alias("agg"), F.stddev_pop("mean").alias("std"),
                                      F.count("*").cast("int").alias("n_models"))


def model_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gain and split importance of a run's fold models, joined with permutation importance.

    The permutation table is the run's stored one (computed on first use),
    so this job and ``permutation_importance`` share one computation.
    """
    run = trained_run(spark, base_dir)
    imp = spark.read.parquet(os.path.join(run, "importance"))
    perm = permutation_importance(spark, base_dir)
    return imp.join(perm.select("feature", F.col("mean").alias("perm")), "feature", "left") \
        .select("feature", "gain", "split", "perm")


def removable_from(table: DataFrame, threshold: float = 0.0, consider_std: bool = True) -> DataFrame:
    score = F.col("mean") + F.col("std") if consider_std else F.col("mean")
    return table.where(score <= F.lit(threshold)).select("feature", "mean", "std")


def removable_features(spark: SparkSession, base_dir: str, threshold: float = 0.0,
                       consider_std: bool = True) -> DataFrame:
    """Features whose permutation importance (plus its spread) does not exceed the threshold."""
    return removable_from(permutation_importance(spark, base_dir), threshold, consider_std)


# Feature families by name, first match wins (case-insensitive): family and its patterns.
FAMILIES = [
    ("target_encoding", "^te_"),
    ("count", "count|cnt"),
    ("landprice", "lp_|land"),
    ("geo", "lat|lon|dist|pca"),
    ("tags", "svd|tag"),
    ("age", "age|year"),
]


def family_of(name: Column) -> Column:
    lowered = F.lower(name)
    out = None
    for family, pattern in FAMILIES:
        cond = lowered.rlike(pattern)
        out = F.when(cond, F.lit(family)) if out is None else out.when(cond, F.lit(family))
    return out.otherwise(F.lit("other"))


def by_family(table: DataFrame, value: str = "importance") -> DataFrame:
    return table.groupBy(family_of(F.col("feature")).alias("family")).agg(
        F.sum(value).cast("double").alias("sum"), F.avg(value).cast("double").alias("mean"),
        F.count("*").alias("count"))


def importance_by_family(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, mean and count of a price run's gain importance per feature family."""
    run = trained_run(spark, base_dir)
    imp = spark.read.parquet(os.path.join(run, "importance")).select("feature", F.col("gain").alias("importance"))
    return by_family(imp)


def cumulative_from(table: DataFrame, threshold_pct: float = 95.0, value: str = "importance") -> DataFrame:
    """Shortest prefix of features by importance (desc, ties by name) reaching the share of the total.

    The importance table has one row per feature, so it is ranked in one task.
    """
    rows = sorted(((r["feature"], float(r[value] or 0.0)) for r in table.collect()), key=lambda t: (-t[1], t[0]))
    total = sum(v for _, v in rows)
    out, run = [], 0.0
    for i, (f, v) in enumerate(rows):
        run += v
        share = run / total if total > 0 else None
        out.append((f, i + 1, share))
        if total > 0 and run >= threshold_pct / 100 * total:
            break
    return table.sparkSession.createDataFrame(out, "feature string, rank int, cumulative_share double")


def cumulative_selection(spark: SparkSession, base_dir: str, threshold_pct: float = 95.0) -> DataFrame:
    """Most important features of a price run whose gain reaches the given share of the total."""
    run = trained_run(spark, base_dir)
    imp = spark.read.parquet(os.path.join(run, "importance")).select("feature", F.col("gain").alias("importance"))
    return cumulative_from(imp, threshold_pct)
