from pyspark.sql import functions as F

from parcelwise.functions.columns import haversine_km
from parcelwise.plans.listings import landmark_distances, listing_base_features


def test_distance_of_a_missing_point(spark):
    row = spark.range(1).select(haversine_km(F.lit(None).cast("double"), F.lit(1.0), F.lit(2.0), F.lit(3.0)).alias("d"),
                                haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(180.0)).alias("far")).first()
    assert row.d is None and abs(row.far - 20015.09) < 0.01


def test_listings_without_place_or_year(spark, sf_dir):
    listings = spark.read.parquet(f"{sf_dir}/home_listings.parquet")
    nowhere = listings.where("lat IS NULL OR lon IS NULL").select("listing_id").distinct()
    found = landmark_distances(spark, sf_dir).join(nowhere, "listing_id")
    assert found.count() > 0 == found.where("min_dist IS NOT NULL OR dist_lm1 IS NOT NULL").count()
    ages = listing_base_features(spark, sf_dir)
    assert ages.where("age IS NULL").count() > 0 == ages.where("age IS NULL AND age_bin IS NOT NULL").count()
