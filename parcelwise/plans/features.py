"""The listing feature recipe, run as ordered feature blocks, and the feature store.

The recipe starts from distinct priced listings and open listings stacked in
one frame (``split``, ``row_id``, ``fold``, ``y``) and adds: base calendar,
age and fee features; access times and landmark distance; dictionary and
count codes; out-of-fold target encodings of the log price by city, station,
postal area and building; city statistics of floor area; the nearest
same-year survey price with postal-area and city fill; and latent factors of
the tag sets. Every label-derived value of a training row comes from the
other folds only; open listings use all training rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import haversine_km, post_full
from parcelwise.operators import encoders as E
from parcelwise.operators.blocks import FeatureBlock, records_frame, run_blocks
from parcelwise.operators.fitted import FittedFeatures, GroupCount, GroupMean, ZScore, learn_features, load_features
from parcelwise.operators.tags import TAG_COLUMNS, TAG_PREFIXES, parse_tags
from parcelwise.plans.factors import binary_svd
from parcelwise.plans.geography import _points, attach_nearest, fill_from_group_means
from parcelwise.plans.listings import LANDMARKS, base_feature_columns
from parcelwise.session import output_dir, stage_table
from parcelwise.sources.tables import distinct_listings, listing_splits, open_listings

KEY = ["split", "row_id", "fold", "y"]

RAW_NUMERIC = ["lat", "lon", "house_area", "land_area_all", "unit_count", "floor_count", "room_floor",
               "madori_number_all", "walk_distance1", "walk_distance2", "money_kyoueki", "money_shuuzen",
               "flg_new", "flg_investment", "bukken_type", "addr1_1", "addr1_2", "post1"]

SOURCE_COLUMNS = sorted({
    *RAW_NUMERIC, "target_ym", "snapshot_create_date", "year_built", "money_sonota1", "money_sonota2",
    "money_sonota3", "reform_interior_date", "bus_time1", "bus_time2", "madori_kind_all", "eki_name1",
    "rosen_name1", "building_id", "post2", *TAG_COLUMNS})


def _base(df: DataFrame) -> DataFrame:
    cols = base_feature_columns()
    return df.select("*", *[c.alias(n) for n, c in cols.items() if n != "ref_year"])


def _access(df: DataFrame) -> DataFrame:
    w1 = F.col("walk_distance1") / 80.0
    return df.withColumn("walk1_min", w1).withColumn("total1_min", w1 + F.coalesce("bus_time1", F.lit(0.0)))


def _landmark(df: DataFrame) -> DataFrame:
    dists = [haversine_km("lat", "lon", F.lit(a), F.lit(b)) for a, b in LANDMARKS]
    return df.withColumn("landmark_min_km", F.least(*dists))


def _codes(df: DataFrame) -> DataFrame:
    df = E.label_encode_sorted(df, "madori_kind_all", "madori_code")
    df = E.label_encode_sorted(df, "rosen_name1", "rosen_code")
    df = df.withColumn("post_full", post_full())
    for column, out in (("eki_name1", "cnt_eki"), ("building_id", "cnt_building"), ("post_full", "cnt_post")):
        df = E.count_encode(df, column, out, share=None)
    return df


def _target_encodings(k: int):
    def apply(df: DataFrame) -> DataFrame:
        df = df.withColumn("_ly", F.log1p("y"))
        for keys, out in ((["addr1_1", "addr1_2"], "te_city"), (["eki_name1"], "te_eki"),
                          (["post_full"], "te_post"), (["building_id"], "te_building")):
            df = E.oof_mean(df, keys, "_ly", k, out)
        return df.drop("_ly")
    return apply


def _city_area(df: DataFrame) -> DataFrame:
    df = E.group_stats(df, ["addr1_1", "addr1_2"], "house_area", "city_area_", ("mean", "median"))
    return df.withColumn("area_to_city", F.try_divide(F.col("house_area"), F.col("city_area_mean")))


def _landprice(spark: SparkSession, base_dir: str):
    def apply(df: DataFrame) -> DataFrame:
        df = df.withColumn("_year", (F.col("target_ym") / 100).cast("int"))
        pts = _points(spark, base_dir).withColumnRenamed("year", "_year")
        df = attach_nearest(df, pts, ["_year"], 5.0)
        # donors are training rows only, so an open listing's value never depends on other open rows
        df = fill_from_group_means(df, "raw_price", [["_year", "post_full"], ["_year", "addr1_1", "addr1_2"]],
                                   "lp_price", donors=F.col("split") == "train")
        df = df.withColumn("lp_total", F.col("lp_price") * F.col("house_area"))
        return df.withColumnsRenamed({"distance_km": "lp_distance_km", "raw_price": "lp_raw_price"}) \
            .drop("_year", "point_id")
    return apply


def _tags(k: int):
    def apply(df: DataFrame) -> DataFrame:
        df = df.withColumn("_tags", parse_tags(TAG_COLUMNS, TAG_PREFIXES))
        df = df.withColumn("tag_count", F.size("_tags"))
        df = binary_svd(df, "_tags", k, "_svd")
        return df.select("*", *[F.col("_svd")[i].alias(f"tag_svd_{i}") for i in range(k)]).drop("_svd", "_tags")
    return apply


def feature_blocks(spark: SparkSession, base_dir: str, k: int = 5, tag_factors: int = 5) -> list[FeatureBlock]:
    """The recipe's blocks, in order."""
    return [
        FeatureBlock("base", ["target_ym", "snapshot_create_date", "year_built", "house_area", "addr1_1",
                              "money_sonota1", "money_sonota2", "money_sonota3", "reform_interior_date"], _base),
        FeatureBlock("access", ["walk_distance1", "bus_time1"], _access),
        FeatureBlock("landmark", ["lat", "lon"], _landmark),
        FeatureBlock("codes", ["madori_kind_all", "rosen_name1", "eki_name1", "building_id", "post1", "post2"],
                     _codes),
        FeatureBlock("target_encoding", ["y", "fold", "addr1_1", "addr1_2", "eki_name1", "post_full",
                                         "building_id"], _target_encodings(k)),
        FeatureBlock("city_area", ["addr1_1", "addr1_2", "house_area"], _city_area),
        FeatureBlock("landprice", ["target_ym", "lat", "lon", "post_full", "addr1_1", "addr1_2", "house_area"],
                     _landprice(spark, base_dir)),
        FeatureBlock("tags", TAG_COLUMNS, _tags(tag_factors)),
    ]


def build_features(spark: SparkSession, base_dir: str, k: int = 5, blocks: list[FeatureBlock] | None = None):
    """Stacked feature frame, the numeric feature names, and the block records."""
    df = listing_splits(spark, base_dir, SOURCE_COLUMNS, k=k)
    # a sale price of zero is dirt, not a label; every block reads this one staged copy
    df = stage_table(df.where((F.col("split") == "test") | (F.col("y") > 0)), "listings")
    blocks = blocks if blocks is not None else feature_blocks(spark, base_dir, k)
    df, records = run_blocks(df, blocks)
    added = [c for _, _, outs in records for c in outs]
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    features = [c for c in RAW_NUMERIC + added if types.get(c) in numeric and not c.startswith("_")]
    features = list(dict.fromkeys(features))
    return df.select(*KEY, *features), features, records


def materialize(df: DataFrame, key: str = "row_id", name: str = "features") -> DataFrame:
    """Hash-partition by key, order each partition, and stage as a table.

    Fits read the same table many times; staging computes it once, cuts its
    lineage, and survives lost executors. The fixed layout makes tree
    fitting (which samples rows for its split candidates) give the same
    models whatever the input file order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stage_table(df.repartition(n, key).sortWithinPartitions(key), name)


def listing_feature_table(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The full feature recipe over enriched priced and open listings."""
    df, _, _ = build_features(spark, base_dir, k)
    return df


def feature_block_run(spark: SparkSession, base_dir: str, names: list[str] | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Run the named blocks of the recipe in order; write the block records beside the result."""
    names = names or ["base", "access", "codes", "target_encoding", "city_area"]
    chosen = [b for b in feature_blocks(spark, base_dir) if b.name in names]
    df = listing_splits(spark, base_dir, SOURCE_COLUMNS, k=5)
    df, records = run_blocks(df, chosen)
    out_dir = out_dir or output_dir(spark, "feature_block_run")
    records_frame(spark, records).write.mode("errorifexists").json(os.path.join(out_dir, "blocks"))
    added = [c for _, _, outs in records for c in outs]
    return df.select(*KEY, *added)


def write_feature_store(df: DataFrame, features: list[str], path: str) -> None:
    """Training and test feature tables with listing id, fold and label, plus the feature list."""
    spark = df.sparkSession
    train = df.where(F.col("split") == "train").select(F.col("row_id").alias("listing_id"), "fold",
                                                       F.col("y").alias("money_room"), *features)
    test = df.where(F.col("split") == "test").select(F.col("row_id").alias("id"), *features)
    train.write.mode("errorifexists").parquet(os.path.join(path, "train"))
    test.write.mode("errorifexists").parquet(os.path.join(path, "test"))
    spark.createDataFrame([(i, f) for i, f in enumerate(features)], "position int, feature string") \
        .write.mode("errorifexists").json(os.path.join(path, "features"))


def read_feature_store(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """The stored training table, test table and ordered feature list."""
    features = [r["feature"] for r in spark.read.json(os.path.join(path, "features")).orderBy("position").collect()]
    return (spark.read.parquet(os.path.join(path, "train")), spark.read.parquet(os.path.join(path, "test")),
            features)


def feature_store_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature tables and read them back, stacked as split, row_id, fold, label, features."""
    df, features, _ = build_features(spark, base_dir)
    path = out_dir or output_dir(spark, "feature_store")
    write_feature_store(df, features, path)
    train, test, stored = read_feature_store(spark, path)
    if stored != features:
        raise ValueError("the stored feature list differs from the one written")
    return (train.select(F.lit("train").alias("split"), F.col("listing_id").alias("row_id"), "fold",
                         F.col("money_room").alias("y"), *stored)
            .unionByName(test.select(F.lit("test").alias("split"), F.col("id").alias("row_id"),
                                     F.lit(None).cast("int").alias("fold"), F.lit(None).cast("double").alias("y"),
                                     *stored)))


# ---------------------------------------------------------------------------
# Features learned once and applied to later listings

CITY = ["addr1_1", "addr1_2"]
SAVED_FEATURES = [
    GroupCount("post_count", ["post1", "post2"]),
    GroupMean("city_price", "money_room", [CITY, ["addr1_1"]]),
    GroupMean("area_ratio", "house_area", [CITY], ratio=True),
    ZScore("walk_z", "walk_distance1"),
]
SAVED_INPUTS = [*CITY, "post1", "post2", "house_area", "walk_distance1"]


def learn_listing_features(spark: SparkSession, base_dir: str, path: str) -> FittedFeatures:
    """Learn the saved features on distinct priced listings and keep them under ``path``."""
    return learn_features(distinct_listings(spark, base_dir, [*SAVED_INPUTS, "money_room"]), SAVED_FEATURES, path)


def apply_listing_features(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """The features saved under ``path`` for every open listing; priced listings are not read."""
    saved = load_features(spark, path)
    return saved.apply(open_listings(spark, base_dir, SAVED_INPUTS)).select("id", *saved.names)


def fitted_features_apply(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Learn and save features on priced listings, then compute them for open listings from the saved state alone."""
    path = path or os.path.join(output_dir(spark, "fitted_features"), "saved")
    learn_listing_features(spark, base_dir, path)
    return apply_listing_features(spark, base_dir, path)


FITTED_FEATURES_APPLY_SQL = """
WITH h AS (SELECT DISTINCT listing_id, post1, post2, addr1_1, addr1_2, money_room, house_area, walk_distance1 FROM home_listings),
p AS (SELECT post1, post2, count(*) AS n FROM h GROUP BY ALL),
c AS (SELECT addr1_1, addr1_2, avg(money_room) AS price, avg(house_area) AS area FROM h GROUP BY ALL),
r AS (SELECT addr1_1, avg(money_room) AS price FROM h GROUP BY ALL),
t AS (SELECT avg(money_room) AS price, avg(house_area) AS area, avg(walk_distance1) AS m, stddev_pop(walk_distance1) AS s FROM h)
SELECT o.id, coalesce(p.n, 0) AS post_count, coalesce(c.price, r.price, t.price) AS city_price,
       o.house_area / nullif(coalesce(c.area, t.area), 0) AS area_ratio,
       (coalesce(o.walk_distance1, t.m) - t.m) / CASE WHEN t.s = 0 THEN 1 ELSE t.s END AS walk_z
FROM open_listings o CROSS JOIN t LEFT JOIN c ON o.addr1_1 = c.addr1_1 AND o.addr1_2 = c.addr1_2
LEFT JOIN r ON o.addr1_1 = r.addr1_1
LEFT JOIN p ON o.post1 IS NOT DISTINCT FROM p.post1 AND o.post2 IS NOT DISTINCT FROM p.post2
"""
