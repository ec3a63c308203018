"""A saved price run: accurate on priced listings it has not seen, and unmoved by later changes of the training table."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from parcelwise.operators.fitted import GroupCount, GroupMean, NotFittedError, learn_features
from parcelwise.plans import scoring, training


@pytest.fixture(scope="module")
def run(spark, sf_dir, tmp_path_factory):
    return scoring.train_scoring_run(spark, sf_dir, str(tmp_path_factory.mktemp("scoring") / "run"), params={"maxIter": 10})


def test_scores_only_need_the_saved_run_and_the_listing(spark, sf_dir, run, tmp_path):
    whole = {r.id: r.predicted for r in scoring.open_listing_scoring(spark, sf_dir, run).collect()}
    listings = spark.read.parquet(f"{sf_dir}/open_listings.parquet")
    assert len(whole) == listings.count() and min(whole.values()) >= 0
    # a folder without priced listings, with a few open ones, each stored twice
    some = listings.orderBy("id").limit(5)
    some.union(some).write.parquet(str(tmp_path / "open_listings.parquet"))
    alone = {r.id: r.predicted for r in scoring.open_listing_scoring(spark, str(tmp_path), run).collect()}
    assert len(alone) == 5 and alone == pytest.approx({i: whole[i] for i in alone})


def test_training_features_come_from_the_other_folds_by_one_join_a_grouping(spark, tmp_path):
    rows = spark.range(60).selectExpr("id", "int(id % 3) fold", "if(id % 7 = 0, null, int(id % 11)) city", "int(id % 2) region", "double(id * id) price")
    features = [GroupCount("n", ["city"]), GroupMean("mean", "price", [["region", "city"], ["region"]]), GroupMean("ratio", "price", [["city"]], ratio=True)]
    found = scoring.out_of_fold_features(rows, features, 3, str(tmp_path / "all"))
    # a grouping each for the count, the two levels and the ratio, and one for the fold's overall mean in both means
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 6
    values = {r.id: (r.n, r["mean"], r.ratio) for r in found.collect()}
    for fold in range(3):
        alone = learn_features(rows.where(F.col("fold") != fold), features, str(tmp_path / f"fold{fold}")).apply(rows.where(F.col("fold") == fold))
        for r in alone.collect():
            assert values.pop(r.id) == pytest.approx((r.n, r["mean"], r.ratio))
    assert not values


def test_scores_follow_the_asking_prices(spark, sf_dir, run):
    asked = spark.read.parquet(f"{sf_dir}/asking_prices.parquet").where("asking_price > 0").withColumnRenamed("listing_id", "id")
    rows = scoring.open_listing_scoring(spark, sf_dir, run).join(asked, "id").toPandas()
    error = lambda guess: np.median(np.abs(guess - rows.asking_price) / rows.asking_price)
    assert error(rows.predicted) < 0.7 * error(rows.asking_price.median())


def test_scoring_without_a_saved_run_fails(spark, sf_dir, tmp_path):
    with pytest.raises(NotFittedError):
        scoring.open_listing_scoring(spark, sf_dir, str(tmp_path / "absent"))


def test_low_price_model_beats_the_median_of_the_other_folds(spark, sf_dir):
    rows = training.low_price_segment_model(spark, sf_dir).where("actual > 0").toPandas()
    median = rows.fold.map({f: rows.actual[rows.fold != f].median() for f in rows.fold.unique()})
    error = lambda guess: np.median(np.abs(guess - rows.actual) / rows.actual)
    assert error(rows.predicted) < error(median)
