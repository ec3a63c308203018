import pytest

from parcelwise.operators.fitted import GroupMean, NotFittedError, ZScore, learn_features, load_features
from parcelwise.plans import features
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(features.fitted_features_apply(spark, base), duck(base, features.FITTED_FEATURES_APPLY_SQL), ["id"])


def test_saved_state_does_not_follow_the_training_rows(spark, sf_dir, tmp_path):
    base, saved = str(tmp_path / "tables"), str(tmp_path / "saved")
    homes = spark.read.parquet(f"{sf_dir}/home_listings.parquet")
    homes.write.parquet(f"{base}/home_listings.parquet")
    new = spark.read.parquet(f"{sf_dir}/open_listings.parquet")
    new.write.parquet(f"{base}/open_listings.parquet")
    features.learn_listing_features(spark, base, saved)
    before = {r.id: r for r in features.apply_listing_features(spark, base, saved).collect()}
    homes.limit(10).selectExpr("* except (money_room)", "1L as money_room").write.mode("overwrite").parquet(f"{base}/home_listings.parquet")
    spark.catalog.clearCache()
    assert {r.id: r for r in features.apply_listing_features(spark, base, saved).collect()} == before
    one = new.orderBy("id").limit(1)
    alone = load_features(spark, saved).apply(one).select("id", *load_features(spark, saved).names).first()
    assert alone == before[alone.id]


def test_nothing_saved_is_an_error(spark, tmp_path):
    with pytest.raises(NotFittedError):
        load_features(spark, str(tmp_path / "absent"))


def test_constant_and_missing_values(spark, tmp_path):
    train = spark.createDataFrame([(1, 5.0, None), (2, 5.0, 0.0), (None, 5.0, 0.0)], "g int, x double, y double")
    saved = learn_features(train, [ZScore("z", "x"), GroupMean("m", "y", [["g"]]), GroupMean("r", "y", [["g"]], ratio=True)], str(tmp_path / "s"))
    rows = saved.apply(spark.createDataFrame([(1, 7.0, 3.0), (9, None, None)], "g int, x double, y double")).select("z", "m", "r").collect()
    assert sorted(map(tuple, rows)) == [(0.0, 0.0, None), (2.0, 0.0, None)]
