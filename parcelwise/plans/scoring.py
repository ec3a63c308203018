"""Price models that can score listings arriving later: fold models, saved with all that their features have learned."""

from __future__ import annotations

import os

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import fold_of
from parcelwise.operators import models as ML
from parcelwise.operators.fitted import GroupCount, GroupMean, learn_features, load_features
from parcelwise.plans.features import CITY, materialize
from parcelwise.session import output_dir, stage_table
from parcelwise.sources.tables import distinct_listings, open_listings

RAW = ["house_area", "lat", "lon", "walk_distance1", "floor_count", "room_floor", "land_area_all", "unit_count", "madori_number_all",
       "bukken_type", "addr1_1", "year_built", "target_ym"]
#: Learned on log prices; each takes the first grouping that has priced listings.
LEARNED = [
    GroupMean("city_price", "log_price", [CITY, ["addr1_1"]]),
    GroupMean("type_price", "log_price", [[*CITY, "bukken_type"], CITY, ["addr1_1"]]),
    GroupMean("station_price", "log_price", [["eki_name1"], CITY]),
    GroupMean("building_price", "log_price", [["building_id"], [*CITY, "bukken_type"], CITY]),
    GroupCount("building_count", ["building_id"]),
    GroupMean("area_to_city", "house_area", [CITY], ratio=True),
]
INPUTS = sorted({*RAW, *CITY, "eki_name1", "building_id"})
FEATURES = [*RAW, *[f.name for f in LEARNED]]


def out_of_fold_features(df: DataFrame, features: list, k: int, path: str) -> DataFrame:
    """Add ``features`` to every row of ``df`` as learned on the rows of the other folds; what was learned is saved under ``path``.

    A row is copied to each fold it may teach, so that all folds share one join per grouping. A plan with joins of its own
    for every fold takes much of the driver's memory.
    """
    others = F.filter(F.array(*[F.lit(fold) for fold in range(k)]), lambda fold: fold != F.col("fold"))
    saved = learn_features(df.withColumn("held_out", F.explode(others)), [f.within("held_out") for f in features], path)
    return saved.apply(df.withColumn("held_out", F.col("fold"))).drop("held_out")


def train_scoring_run(spark: SparkSession, base_dir: str, path: str, k: int = 5, seed: int = 42, params: dict | None = None) -> str:
    """Train ``k`` fold models on priced listings and save them under ``path`` with the learned features. Returns ``path``.

    The features of a training row are learned on the other folds, those of new listings on all folds.
    """
    df = distinct_listings(spark, base_dir, [*INPUTS, "money_room"]).where("money_room > 0")
    df = stage_table(df.withColumns({"fold": fold_of("listing_id", k, seed), "log_price": F.log1p("money_room")}), "scoring")
    learn_features(df, LEARNED, os.path.join(path, "features"))
    table = ML.assemble(out_of_fold_features(df, LEARNED, k, os.path.join(path, "fold_features")), FEATURES)
    table = table.select("listing_id", "fold", F.col("log_price").alias("_label"), "features")
    models = ML.fit_folds(materialize(table, "listing_id", "scoring"), lambda: ML.gbt_regressor(**(params or {})), k)
    ML.save_models(models, os.path.join(path, "models"))
    return path


def score_listings(spark: SparkSession, listings: DataFrame, path: str, k: int = 5) -> DataFrame:
    """Price ``listings`` (``id`` and ``INPUTS``) with a saved run: the mean over its fold models, each brought back to yen first.

    Nothing is learned here, so a listing's price depends on the saved run and its own row alone.
    """
    rows = ML.assemble(load_features(spark, os.path.join(path, "features")).apply(listings), FEATURES).select("id", "features")
    for fold in range(k):
        model = GBTRegressionModel.load(os.path.join(path, "models", f"fold={fold}")).setPredictionCol(f"_score{fold}")
        rows = model.transform(rows)
    return rows.select("id", (sum(ML.LOG1P.inverse(F.col(f"_score{fold}")) for fold in range(k)) / k).alias("predicted"))


def open_listing_scoring(spark: SparkSession, base_dir: str, run_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Price every open listing with the saved run ``run_dir``, which is trained first if none is given; priced listings are not read otherwise."""
    run_dir = run_dir or train_scoring_run(spark, base_dir, os.path.join(output_dir(spark, "scoring_run"), "run"))
    listings = open_listings(spark, base_dir, INPUTS).distinct()
    path = os.path.join(out_dir or output_dir(spark, "open_listing_scoring"), "predictions")
    score_listings(spark, listings, run_dir).write.parquet(path)
    return spark.read.parquet(path)
