"""Cross-validated model fitting on MLlib, with out-of-fold and averaged test output.

A fold model is fitted on the rows of the other folds and scores its own
fold; open rows are scored by every fold model and averaged on the price
scale (each model's label transform is inverted before averaging). Fitting
is MLlib's distributed tree and linear learners; scoring is a per-row
``transform``. Feature tables are staged once before the fold loop so the k
fits read a plain scan.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import hash32
from parcelwise.operators.folds import exact_rank

# Trees cannot route nulls; a value far below every real feature stands in for them.
MISSING = -999.0

GBT_DEFAULTS = {"maxIter": 30, "maxDepth": 6, "stepSize": 0.15, "maxBins": 64, "minInstancesPerNode": 5,
                "subsamplingRate": 1.0, "featureSubsetStrategy": "all", "seed": 42}


@dataclass(frozen=True)
class LabelTransform:
    """A label transform and its inverse, as column functions."""
    name: str
    forward: Callable[[Column], Column]
    inverse: Callable[[Column], Column]


LOG1P = LabelTransform("log1p", F.log1p, lambda s: F.greatest(F.expm1(s), F.lit(0.0)))
IDENTITY = LabelTransform("identity", lambda y: y, lambda s: s)
TRANSFORMS = {t.name: t for t in (LOG1P, IDENTITY)}


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Add a dense feature vector; nulls and NaN become ``MISSING``."""
    filled = df.select("*", *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING))
                              .alias(f"_f_{c}") for c in features])
    va = VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out)
    return va.transform(filled).drop(*[f"_f_{c}" for c in features])


def gbt_regressor(weight: str | None = None, **params) -> GBTRegressor:
    p = {**GBT_DEFAULTS, **params}
    est = GBTRegressor(featuresCol="features", labelCol="_label", predictionCol="_score", **p)
    if weight:
        est = est.setWeightCol(weight)
    return est


def gbt_classifier(**params) -> GBTClassifier:
    p = {**GBT_DEFAULTS, **params}
    est = GBTClassifier(featuresCol="features", labelCol="_label", predictionCol="_pred", **p)
    return est.setProbabilityCol("_prob").setRawPredictionCol("_raw")


def fit_folds(train: DataFrame, make_estimator: Callable[[], object], k: int, parallelism: int | None = None) -> list:
    """Fit fold f's model on the rows of the other folds, for every f.

    The k fits are submitted from k driver threads at once (as MLlib's
    ``CrossValidator`` does with its ``parallelism``), so the scheduler
    interleaves their many small stages instead of running them one by one.
    """
    def fit(f):
        return make_estimator().fit(train.where(F.col("fold") != f))
    with ThreadPoolExecutor(max_workers=parallelism or k) as pool:
        return list(pool.map(fit, range(k)))


@dataclass
class FoldResult:
    oof: DataFrame          # row_id, fold, actual, predicted
    test: DataFrame | None  # row_id, predicted (mean over fold models on the price scale)
    models: list


def cross_fit(train: DataFrame, test: DataFrame | None, make_estimator: Callable[[], object],
              label: Column, transform: LabelTransform, k: int, score: Column | None = None,
              weight: Column | None = None) -> FoldResult:
    """Fit one model per fold on the other folds; score its fold and the open rows.

    ``train`` has row_id, fold, y and features; ``test`` row_id and features.
    ``score`` reads a model's output (default the ``_score`` column).
    """
    score = score if score is not None else F.col("_score")
    train = train.withColumn("_label", transform.forward(label))
    if weight is not None:
        train = train.withColumn("_w", weight)
    oofs, tests = [], []
    models = fit_folds(train, make_estimator, k)
    for f, model in enumerate(models):
        scored = model.transform(train.where(F.col("fold") == f))
        oofs.append(scored.select("row_id", "fold", F.col("y").alias("actual"),
                                  transform.inverse(score).alias("predicted")))
        if test is not None:
            tests.append(model.transform(test).select("row_id", transform.inverse(score).alias("_p")))
    oof = oofs[0]
    for o in oofs[1:]:
        oof = oof.unionByName(o)
    tst = None
    if tests:
        allp = tests[0]
        for t in tests[1:]:
            allp = allp.unionByName(t)
        tst = allp.groupBy("row_id").agg(F.avg("_p").alias("predicted"))
    return FoldResult(oof, tst, models)


def probability(col: str = "_prob") -> Column:
    """Positive-class probability from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------------------
# Importance


def split_counts(model, n_features: int) -> list[int]:
    """Number of splits on each feature over all trees of a tree-ensemble model."""
    counts = [0] * n_features
    for m in re.finditer(r"If \(feature (\d+) ", model.toDebugString):
        counts[int(m.group(1))] += 1
    return counts


def normalised(values: list[float]) -> list[float]:
    total = float(sum(values))
    return [float(v) / total if total > 0 else 0.0 for v in values]


def total_gains(spark: SparkSession, paths: list[str], n_features: int) -> list[float]:
    """Total loss reduction of the splits on each feature over all trees of saved models: each node's gain times its rows."""
    nodes = reduce(DataFrame.unionByName, [spark.read.parquet(os.path.join(path, "data")).select("nodeData.*") for path in paths])
    gains = dict(nodes.where("leftChild >= 0").groupBy("split.featureIndex").agg(F.sum(F.col("gain") * F.col("rawCount"))).collect())
    return [max(float(gains.get(i) or 0.0), 0.0) for i in range(n_features)]


def random_donors(rows: DataFrame, repeats: int, seed: int) -> DataFrame:
    """One uniformly random permutation of the rows per repeat, as (``repeat``, ``row_id``, ``donor_id``).

    Two seeded hashes of the row id put the rows in two orders, and each row receives from the one at the same place in the other order.
    So the result depends on the ids and the seed alone.
    """
    long = rows.select("row_id", F.explode(F.array(*[F.lit(r) for r in range(repeats)])).alias("repeat"))

    def placed(order: str) -> DataFrame:
        key = F.concat_ws(":", F.lit(str(seed)), F.lit(order), F.col("repeat").cast("string"), F.col("row_id").cast("string"))
        return exact_rank(long.withColumn("_h", hash32(key)), ["repeat"], F.col("_h"), "row_id", F.shiftright("_h", 16)).drop("_h")

    return placed("takers").join(placed("donors").withColumnRenamed("row_id", "donor_id"), ["repeat", "pos"]).drop("pos")


def with_swapped_features(rows: DataFrame, donors: DataFrame, used: list[int]) -> DataFrame:
    """Copies of every row, one per repeat and feature of ``used``, in which that feature comes from the row's donor.

    ``rows`` has ``row_id`` and the vector ``features``. A row meets its donor in one join per repeat; the copies are made in the task.
    """
    rows = rows.withColumn("_own", vector_to_array("features")).drop("features")
    given = rows.select(F.col("row_id").alias("donor_id"), F.col("_own").alias("_given"))
    pairs = donors.join(given, "donor_id").join(rows, "row_id")
    copies = pairs.select("*", F.explode(F.array(*[F.lit(i) for i in used])).alias("feature"))
    at = F.col("feature")
    swapped = F.concat(F.slice("_own", F.lit(1), at), F.slice("_given", at + 1, F.lit(1)), F.slice("_own", at + 2, F.size("_own")))
    return copies.withColumn("features", array_to_vector(swapped)).drop("_own", "_given")


def save_models(models: list, path: str) -> list[str]:
    """Save fold models under ``path``/fold=i; return their paths."""
    out = []
    for i, m in enumerate(models):
        p = os.path.join(path, f"fold={i}")
        m.write().save(p)
        out.append(p)
    return out
