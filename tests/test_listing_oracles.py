import pytest
from pyspark.sql import functions as F

from parcelwise.plans import eda, history, listings
from tests.oracle import assert_same, duck

CASES = [
    (listings.access_time_features, listings.ACCESS_TIME_FEATURES_SQL, ["listing_id"]),
    (listings.listing_base_features, listings.LISTING_BASE_FEATURES_SQL, ["listing_id"]),
    (listings.landmark_distances, listings.LANDMARK_DISTANCES_SQL, ["listing_id"]),
    (listings.fixed_width_bin, listings.FIXED_WIDTH_BIN_SQL, ["listing_id"]),
    (listings.tag_parse, listings.TAG_PARSE_SQL, ["listing_id"]),
    (listings.sample_weights, listings.SAMPLE_WEIGHTS_SQL, ["listing_id"]),
    (listings.kfold_assign, listings.KFOLD_ASSIGN_SQL, ["listing_id"]),
    (listings.stratified_kfold_assign, listings.STRATIFIED_KFOLD_ASSIGN_SQL, ["listing_id"]),
    (listings.time_series_split, listings.TIME_SERIES_SPLIT_SQL, ["fold", "listing_id"]),
    (listings.listing_area_enrichment, listings.LISTING_AREA_ENRICHMENT_SQL, ["listing_id"]),
    (listings.city_dictionary, listings.CITY_DICTIONARY_SQL, ["addr1_1", "addr1_2"]),
    (listings.land_survey_load, listings.LAND_SURVEY_LOAD_SQL, ["point_id", "survey_year"]),
    (listings.landprice_ratio_features, listings.LANDPRICE_RATIO_FEATURES_SQL, ["point_id", "survey_year"]),
    (listings.group_ratio_in_batch, listings.GROUP_RATIO_IN_BATCH_SQL, ["point_id", "survey_year"]),
    (listings.listing_load_validate, listings.LISTING_LOAD_VALIDATE_SQL, ["listing_id"]),
    (listings.city_code_repair, listings.CITY_CODE_REPAIR_SQL, ["split", "row_id"]),
    (history.building_history, history.BUILDING_HISTORY_SQL, ["split", "row_id"]),
    (history.survey_point_trend, history.SURVEY_POINT_TREND_SQL, ["point_id", "survey_year"]),
    (eda.cardinality_classes, eda.CARDINALITY_CLASSES_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, key):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(base, sql), key)


def test_row_sample_is_seeded_and_distinct(spark, sf_dir):
    a = listings.row_sample(spark, sf_dir, n=500, seed=7)
    b = listings.row_sample(spark, sf_dir, n=500, seed=7).repartition(3)
    c = listings.row_sample(spark, sf_dir, n=500, seed=8)
    ids_a = {r.listing_id for r in a.collect()}
    assert len(ids_a) == 500
    assert ids_a == {r.listing_id for r in b.collect()}
    assert ids_a != {r.listing_id for r in c.collect()}
    everything = listings.row_sample(spark, sf_dir, n=10 ** 9)
    assert everything.count() == everything.select("listing_id").distinct().count()


def test_initial_profile_counts(spark, odd_dir):
    prof = eda.initial_profile(spark, odd_dir)
    home = spark.read.parquet(f"{odd_dir}/home_listings.parquet")
    row = prof.where((F.col("table_name") == "home_listings") & (F.col("column_name") == "eki_name1")).first()
    assert row["rows"] == home.count()
    assert row["nulls"] == home.where(F.col("eki_name1").isNull()).count()
    distinct_non_null = home.where(F.col("eki_name1").isNotNull()).select("eki_name1").distinct().count()
    assert row["distinct"] == distinct_non_null + (1 if row["nulls"] else 0)
    top = (home.where(F.col("eki_name1").isNotNull()).groupBy("eki_name1").count()
           .orderBy(F.desc("count"), "eki_name1").first())
    assert (row["mode"], row["mode_count"]) == (top["eki_name1"], top["count"])
    star = prof.where((F.col("table_name") == "home_listings") & (F.col("column_name") == "*")).first()
    assert star["distinct"] == home.distinct().count()
    assert star["nulls"] == home.count() - home.distinct().count()
    assert prof.where(F.col("column_name") == "money_room").first()["in_other"] is False
