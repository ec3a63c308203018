"""Reading the listing, survey and prediction tables.

Every reader takes the folder that holds the tables and prunes columns at the
scan, so the Parquet reader only decodes what a job uses.

Listing exports repeat about one listing in a hundred as identical rows; the
``distinct_*`` readers collapse them with one shuffle on ``listing_id``. That
key is near-unique, so the shuffle is balanced whatever the other columns hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.functions.columns import fold_of


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def _unique(cols):
    seen, out = set(), []
    for c in cols:
        if c not in seen:
            seen.add(c)
            out.append(c)
    return out


def distinct_listings(spark: SparkSession, base_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """Priced listings, one row per ``listing_id`` (repeated exports collapsed)."""
    df = read_table(spark, base_dir, "home_listings")
    if columns is not None:
        df = df.select(*_unique(["listing_id", *columns]))
    return df.distinct()


def open_listings(spark: SparkSession, base_dir: str,
                  columns: list[str] | None = None) -> DataFrame:
    """Listings to be priced; ``id`` is unique."""
    df = read_table(spark, base_dir, "open_listings")
    if columns is not None:
        df = df.select(*_unique(["id", *columns]))
    return df


def listing_splits(spark: SparkSession, base_dir: str, columns: list[str],
                   k: int | None = 5, seed: int = 42) -> DataFrame:
    """Priced and open listings stacked as one frame.

    Columns: ``split`` ('train' or 'test'), ``row_id`` (listing_id or id),
    ``fold`` (seeded fold for training rows when ``k`` is given, null for
    open listings), ``y`` (money_room, null for open listings) and ``columns``.
    Fitted operators learn on ``split = 'train'`` rows and attach their state
    to both splits in one join.
    """
    cols = [c for c in _unique(columns) if c not in ("money_room",)]
    train = distinct_listings(spark, base_dir, [*cols, "money_room"])
    train = train.select(
        F.lit("train").alias("split"), F.col("listing_id").alias("row_id"),
        (fold_of("listing_id", k, seed) if k else F.lit(None).cast("int")).alias("fold"),
        F.col("money_room").cast("double").alias("y"), *cols)
    test = open_listings(spark, base_dir, cols).select(
        F.lit("test").alias("split"), F.col("id").alias("row_id"),
        F.lit(None).cast("int").alias("fold"), F.lit(None).cast("double").alias("y"), *cols)
    return train.unionByName(test)


def run_predictions(spark: SparkSession, base_dir: str, split: str = "oof",
                    run: str | None = None, columns: list[str] | None = None) -> DataFrame:
    """Predictions of earlier training runs for one split, optionally one run.

    (run_name, split, listing_id) is unique, so no de-duplication is needed;
    the split and run filters are pushed into the Parquet scan.
    """
    df = read_table(spark, base_dir, "run_predictions").where(F.col("split") == split)
    if run is not None:
        df = df.where(F.col("run_name") == run)
    cols = columns or ["run_name", "listing_id", "fold", "actual", "predicted"]
    return df.select(*cols)


def survey_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The land-price survey harmonised into one clean table.

    One row per (point_id, survey_year); degrees from arc-seconds; the change
    rate computed from the stored prices where a year lacks it; then a stored
    land price of 0 becomes null.
    """
    raw = read_table(spark, base_dir, "land_surveys").distinct()
    change = F.coalesce(
        F.col("change_rate"),
        F.when(F.col("price_1y") > 0, (F.col("land_price") / F.col("price_1y") - 1) * 100))
    return raw.select(
        "point_id", "survey_year",
        (F.col("lat_sec") / 3600).alias("lat"), (F.col("lon_sec") / 3600).alias("lon"),
        "addr1_1", "addr1_2",
        F.when(F.col("land_price") != 0, F.col("land_price")).alias("land_price"),
        "price_1y", "price_3y", "price_5y", change.alias("change_rate"),
        "frontage", "depth", "road_width", "road_type", "direction", "side_road", "land_use")


# Declared schema of the priced listing export, in table order.
LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("target_ym", T.IntegerType()),
    T.StructField("snapshot_create_date", T.StringType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("bukken_type", T.IntegerType()),
    T.StructField("building_name", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("addr1_1", T.IntegerType()),
    T.StructField("addr1_2", T.IntegerType()),
    T.StructField("post1", T.IntegerType()),
    T.StructField("post2", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("house_area", T.DoubleType()),
    T.StructField("land_area_all", T.DoubleType()),
    T.StructField("unit_count", T.IntegerType()),
    T.StructField("floor_count", T.IntegerType()),
    T.StructField("room_floor", T.IntegerType()),
    T.StructField("madori_kind_all", T.StringType()),
    T.StructField("madori_number_all", T.IntegerType()),
    T.StructField("rosen_name1", T.StringType()),
    T.StructField("eki_name1", T.StringType()),
    T.StructField("walk_distance1", T.DoubleType()),
    T.StructField("bus_time1", T.DoubleType()),
    T.StructField("rosen_name2", T.StringType()),
    T.StructField("eki_name2", T.StringType()),
    T.StructField("walk_distance2", T.DoubleType()),
    T.StructField("bus_time2", T.DoubleType()),
    T.StructField("building_tag_id", T.StringType()),
    T.StructField("unit_tag_id", T.StringType()),
    T.StructField("statuses", T.StringType()),
    T.StructField("money_kyoueki", T.DoubleType()),
    T.StructField("money_shuuzen", T.DoubleType()),
    T.StructField("money_sonota1", T.DoubleType()),
    T.StructField("money_sonota2", T.DoubleType()),
    T.StructField("money_sonota3", T.DoubleType()),
    T.StructField("reform_interior_date", T.IntegerType()),
    T.StructField("reform_wet_area_date", T.IntegerType()),
    T.StructField("flg_new", T.IntegerType()),
    T.StructField("flg_investment", T.IntegerType()),
    T.StructField("money_room", T.LongType()),
])


class SchemaDriftError(ValueError):
    """The stored table does not have the declared columns and types."""


def check_schema(actual: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name}: {have[field.name].simpleString()} "
                            f"instead of {field.dataType.simpleString()}")
    if problems:
        raise SchemaDriftError("; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read Parquet after checking its footer schema against a declared one.

    The check reads only file metadata, so drift fails the job before any row
    is decoded.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])
