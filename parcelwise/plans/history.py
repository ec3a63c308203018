"""Features from the past of a building or a survey point, each as known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.operators.history import earlier_median
from parcelwise.operators.stats import lookup
from parcelwise.session import stage_table
from parcelwise.sources.tables import listing_splits, read_table


def building_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, first and last month and median unit price of the earlier listings of each listing's building.

    Only months strictly before the listing's own count. The history is worked out once per building and month, then joined to the listings.
    """
    key = ["building_id", "target_ym"]
    rows = stage_table(listing_splits(spark, base_dir, [*key, "house_area"], k=None), "listings")
    unit = F.when(F.col("house_area") > 0, F.col("y") / F.col("house_area"))
    past = rows.where("split = 'train'").select(*key, unit.alias("unit"))
    wanted = lookup(rows.select(*key).distinct())
    months = past.groupBy(*key).agg(F.count("*").alias("n")).withColumnRenamed("target_ym", "then")
    known = (wanted.join(months, "building_id").where("then < target_ym").groupBy(*key)
             .agg(F.sum("n").alias("earlier_n"), F.min("then").alias("first_ym"), F.max("then").alias("last_ym")))
    known = lookup(known.join(earlier_median(past, *key, "unit", wanted, "median_unit"), key, "left"))
    return rows.join(known, key, "left").select("split", "row_id", F.coalesce("earlier_n", F.lit(0)).alias("earlier_n"), "first_ym", "last_ym", "median_unit")


BUILDING_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT listing_id, building_id, target_ym, money_room / CASE WHEN house_area > 0 THEN house_area END AS unit FROM home_listings),
a AS (SELECT 'train' AS split, listing_id AS row_id, building_id, target_ym FROM h UNION ALL SELECT 'test', id, building_id, target_ym FROM open_listings)
SELECT split, row_id, count(h.listing_id) AS earlier_n, min(h.target_ym) AS first_ym, max(h.target_ym) AS last_ym, median(h.unit) AS median_unit
FROM a LEFT JOIN h ON a.building_id = h.building_id AND h.target_ym < a.target_ym GROUP BY split, row_id
"""


def survey_point_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land price of every survey point in every year, gaps included, with the price trend known by that year.

    ``trend`` is the slope of a least-squares line through the logarithms of the prices so far, from running sums
    over a point's years. Years count from the table's first one, which keeps the sums small.
    """
    surveys = read_table(spark, base_dir, "land_surveys", ["point_id", "survey_year", "land_price"])
    first, last = surveys.agg(F.min("survey_year"), F.max("survey_year")).first()
    if first is None:
        first, last = 1, 1  # an empty table has no points to lay out either
    points = surveys.groupBy("point_id").agg(F.collect_set(F.struct("survey_year", "land_price")).alias("seen"))
    years = points.select("point_id", "seen", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("survey_year"))
    own = F.filter("seen", lambda s: s.survey_year == F.col("survey_year"))
    years = years.select("point_id", "survey_year", (F.size(own) > 0).alias("surveyed"), F.get(own, F.lit(0)).land_price.alias("stored"))
    years = years.withColumn("land_price", F.when(F.col("stored") > 0, F.col("stored")))
    upto = Window.partitionBy("point_id").orderBy("survey_year").rowsBetween(Window.unboundedPreceding, 0)
    y = F.log("land_price")
    x = F.when(y.isNotNull(), (F.col("survey_year") - first).cast("double"))
    n = F.count("land_price").over(upto)
    total = lambda value: F.sum(value).over(upto)
    slope = F.try_divide(n * total(x * y) - total(x) * total(y), n * total(x * x) - total(x) * total(x))
    return years.select("point_id", "survey_year", "surveyed", "land_price", n.cast("int").alias("known_years"), F.when(n >= 2, slope).alias("trend"))


SURVEY_POINT_TREND_SQL = """
WITH s AS (SELECT DISTINCT point_id, survey_year, land_price FROM land_surveys),
y AS (SELECT unnest(range(min(survey_year), max(survey_year) + 1))::INT AS survey_year FROM s),
g AS (SELECT p.point_id, y.survey_year, s.point_id IS NOT NULL AS surveyed, CASE WHEN s.land_price > 0 THEN s.land_price END AS land_price
      FROM (SELECT DISTINCT point_id FROM s) p CROSS JOIN y LEFT JOIN s ON s.point_id = p.point_id AND s.survey_year = y.survey_year)
SELECT a.point_id, a.survey_year, a.surveyed, a.land_price, count(b.land_price)::INT AS known_years,
       CASE WHEN count(b.land_price) >= 2 THEN regr_slope(ln(b.land_price), b.survey_year) END AS trend
FROM g a JOIN g b ON a.point_id = b.point_id AND b.survey_year <= a.survey_year GROUP BY ALL
"""
