"""Per-listing derived columns, folds, samples and table loading checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import haversine_km, hash32
from parcelwise.operators.folds import exact_rank, expanding_window_splits, kfold, stratified_kfold
from parcelwise.operators.stats import lookup
from parcelwise.operators.tags import TAG_COLUMNS, TAG_PREFIXES, parse_tags
from parcelwise.session import output_dir, stage_table
from parcelwise.sources.tables import (
    LISTING_SCHEMA, distinct_listings, listing_splits, read_declared, read_table, survey_points, table_path,
)
from parcelwise.functions.columns import price_band

# ---------------------------------------------------------------------------
# Scalar features


def access_time_features(spark: SparkSession, base_dir: str, metres_per_minute: float = 80.0) -> DataFrame:
    """Walking minutes to the two nearest stations and total time with the bus leg."""
    df = distinct_listings(spark, base_dir, ["walk_distance1", "bus_time1",
                                             "walk_distance2", "bus_time2"])
    w1 = F.col("walk_distance1") / metres_per_minute
    w2 = F.col("walk_distance2") / metres_per_minute
    return df.select("listing_id", w1.alias("walk1"), (w1 + F.coalesce("bus_time1", F.lit(0.0))).alias("total1"),
                     w2.alias("walk2"), (w2 + F.coalesce("bus_time2", F.lit(0.0))).alias("total2"))


ACCESS_TIME_FEATURES_SQL = """
SELECT DISTINCT listing_id, walk_distance1 / 80 AS walk1, walk_distance1 / 80 + coalesce(bus_time1, 0) AS total1,
       walk_distance2 / 80 AS walk2, walk_distance2 / 80 + coalesce(bus_time2, 0) AS total2
FROM home_listings
"""

# Prefecture codes of the four metropolitan prefectures; all others are rural.
METRO_PREFECTURES = (13, 14, 23, 27)


def base_feature_columns(ref_year: str = "ref_year") -> dict:
    """Expressions of the base listing features, by output name (null-preserving)."""
    ref = F.substring("snapshot_create_date", 1, 4).cast("int")
    built = F.floor(F.col("year_built") / 100).cast("int")
    age_raw = ref - built
    age = F.when(age_raw < 0, F.lit(0)).otherwise(age_raw)
    area = F.col("house_area")
    rural = F.when(F.col("addr1_1").isin(*METRO_PREFECTURES), 0).otherwise(1)
    old = age >= 35

    def flag(cond):
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)

    tier = (F.when(F.coalesce((area >= 200) & (age >= 45), F.lit(False)), 3)
            .when(F.coalesce((area >= 150) & (age >= 45), F.lit(False)), 2)
            .when(F.coalesce((area >= 100) & (age >= 35), F.lit(False)), 1).otherwise(0))
    return {
        "target_year": F.floor(F.col("target_ym") / 100).cast("int"),
        "target_month": (F.col("target_ym") % 100).cast("int"),
        "ref_year": ref,
        "built_year": built,
        "is_future": F.when(age_raw.isNotNull(), F.when(age_raw < 0, 1).otherwise(0)),
        "age": age.cast("int"),
        "age_bin": F.when(age.isNotNull(), F.least(F.floor(age / 5), F.lit(10))).cast("int"),
        "rural": rural,
        "old_large": flag(old & (area >= 80)),
        "old_rural": flag(old & (rural == 1)),
        "sonota_sum": (F.coalesce("money_sonota1", F.lit(0.0)) + F.coalesce("money_sonota2", F.lit(0.0))
                       + F.coalesce("money_sonota3", F.lit(0.0))),
        "since_interior": (ref - F.floor(F.col("reform_interior_date") / 100)).cast("int"),
        "tier": tier,
    }


BASE_FEATURE_INPUTS = ["target_ym", "snapshot_create_date", "year_built", "house_area", "addr1_1",
                       "money_sonota1", "money_sonota2", "money_sonota3", "reform_interior_date"]


def listing_base_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar parts, building age and flags, fee total, years since renovation, tier."""
    df = distinct_listings(spark, base_dir, BASE_FEATURE_INPUTS)
    cols = base_feature_columns()
    return df.select("listing_id", *[c.alias(n) for n, c in cols.items()])


LISTING_BASE_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT listing_id, target_ym, snapshot_create_date, year_built, house_area, addr1_1,
                  money_sonota1, money_sonota2, money_sonota3, reform_interior_date FROM home_listings),
a AS (SELECT *, CAST(substr(snapshot_create_date, 1, 4) AS INTEGER) AS ref_year,
             CAST(year_built // 100 AS INTEGER) AS built_year FROM l),
b AS (SELECT *, ref_year - built_year AS age_raw,
             CASE WHEN ref_year - built_year < 0 THEN 0 ELSE ref_year - built_year END AS age,
             CASE WHEN addr1_1 IN (13, 14, 23, 27) THEN 0 ELSE 1 END AS rural FROM a)
SELECT listing_id, CAST(target_ym // 100 AS INTEGER) AS target_year, CAST(target_ym % 100 AS INTEGER) AS target_month,
  ref_year, built_year,
  CASE WHEN age_raw IS NULL THEN NULL WHEN age_raw < 0 THEN 1 ELSE 0 END AS is_future,
  CAST(age AS INTEGER) AS age, CAST(CASE WHEN age IS NOT NULL THEN least(age // 5, 10) END AS INTEGER) AS age_bin, rural,
  CASE WHEN coalesce(age >= 35 AND house_area >= 80, false) THEN 1 ELSE 0 END AS old_large,
  CASE WHEN coalesce(age >= 35 AND rural = 1, false) THEN 1 ELSE 0 END AS old_rural,
  coalesce(money_sonota1, 0) + coalesce(money_sonota2, 0) + coalesce(money_sonota3, 0) AS sonota_sum,
  CAST(ref_year - reform_interior_date // 100 AS INTEGER) AS since_interior,
  CASE WHEN coalesce(house_area >= 200 AND age >= 45, false) THEN 3
       WHEN coalesce(house_area >= 150 AND age >= 45, false) THEN 2
       WHEN coalesce(house_area >= 100 AND age >= 35, false) THEN 1 ELSE 0 END AS tier
FROM b
"""

# Fixed landmarks (lat, lon) used for distance features: six central stations.
LANDMARKS = [
    (35.681236, 139.767125),
    (35.689592, 139.700464),
    (35.658034, 139.701636),
    (34.702485, 135.495951),
    (35.170915, 136.881537),
    (33.589542, 130.420841),
]


def landmark_distances(spark: SparkSession, base_dir: str,
                       landmarks: list[tuple[float, float]] | None = None) -> DataFrame:
    """Great-circle km to each landmark and to the closest one; null coordinates give null."""
    landmarks = landmarks or LANDMARKS
    df = distinct_listings(spark, base_dir, ["lat", "lon"])
    dists = [haversine_km("lat", "lon", F.lit(a), F.lit(b)).alias(f"dist_lm{i + 1}")
             for i, (a, b) in enumerate(landmarks)]
    out = df.select("listing_id", *dists)
    return out.withColumn("min_dist", F.least(*[F.col(f"dist_lm{i + 1}") for i in range(len(landmarks))]))


def _hav_sql(lat, lon):
    return ("CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN "
            f"2 * 6371.0 * asin(sqrt(least(1.0, power(sin(radians({lat} - lat) / 2), 2) + cos(radians(lat)) * "
            f"cos(radians({lat})) * power(sin(radians({lon} - lon) / 2), 2))))" + " END")


LANDMARK_DISTANCES_SQL = (
    "WITH l AS (SELECT DISTINCT listing_id, lat, lon FROM home_listings), d AS (SELECT listing_id, "
    + ", ".join(f"{_hav_sql(a, b)} AS dist_lm{i + 1}" for i, (a, b) in enumerate(LANDMARKS))
    + " FROM l) SELECT *, least(" + ", ".join(f"dist_lm{i + 1}" for i in range(6)) + ") AS min_dist FROM d"
)


def fixed_width_bin(spark: SparkSession, base_dir: str, column: str = "walk_distance1",
                    width: float = 100.0, max_bin: int = 30) -> DataFrame:
    """trunc(value / width) clipped to 0..max_bin; null gives -1."""
    df = distinct_listings(spark, base_dir, [column])
    v = F.col(column)
    raw = (v / width).cast("long")
    b = F.when(v.isNull(), F.lit(-1)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(max_bin)))
    return df.select("listing_id", b.cast("int").alias("bin"))


FIXED_WIDTH_BIN_SQL = """
SELECT DISTINCT listing_id,
  CAST(CASE WHEN walk_distance1 IS NULL THEN -1
            ELSE least(greatest(trunc(walk_distance1 / 100), 0), 30) END AS INTEGER) AS bin
FROM home_listings
"""


def tag_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three slash-separated tag columns as one clean, prefixed, distinct tag array."""
    df = distinct_listings(spark, base_dir, TAG_COLUMNS)
    tags = parse_tags(TAG_COLUMNS, TAG_PREFIXES)
    return df.select("listing_id", tags.alias("tags")).withColumn("n_tags", F.size("tags").cast("int"))


def sample_weights(spark: SparkSession, base_dir: str, mode: str = "inverse",
                   threshold: float = 1000.0) -> DataFrame:
    """Training weights that lower the weight of expensive listings.

    'inverse', 'sqrt', 'log': 1 / max(g(|price|), 1) scaled to mean one.
    'threshold': 2 below ``threshold`` x 10,000 yen, else 1, unscaled.
    """
    df = distinct_listings(spark, base_dir, ["money_room"])
    y = F.abs(F.col("money_room").cast("double"))
    if mode == "threshold":
        w = F.when(F.col("money_room") < threshold * 10000, 2.0).otherwise(1.0)
        return df.select("listing_id", w.alias("weight"))
    g = {"inverse": y, "sqrt": F.sqrt(y), "log": F.log1p(y)}[mode]
    raw = df.select("listing_id", (F.lit(1.0) / F.greatest(g, F.lit(1.0))).alias("raw")).cache()
    mean = raw.agg(F.avg("raw")).first()[0]
    return raw.select("listing_id", (F.col("raw") / F.lit(mean)).alias("weight"))


SAMPLE_WEIGHTS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings),
r AS (SELECT listing_id, 1.0 / greatest(abs(money_room), 1) AS raw FROM l)
SELECT listing_id, raw / avg(raw) OVER () AS weight FROM r
"""


def row_sample(spark: SparkSession, base_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded sample of n distinct listings without replacement.

    Each listing gets a seeded hash of its key and the n smallest hashes win:
    a uniform draw, independent of partitioning and row order. Ranks are
    computed bucket by bucket, so no task holds the whole sample.
    """
    df = distinct_listings(spark, base_dir, ["target_ym", "money_room"])
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col("listing_id")))
    ranked = exact_rank(hashed, [], F.col("_h"), "listing_id", F.shiftright(F.col("_h"), 48))
    return ranked.where(F.col("pos") < n).select("listing_id", "target_ym", "money_room")


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Seeded fold of every distinct listing, reproducible in any engine."""
    return kfold(distinct_listings(spark, base_dir, []), "listing_id", k, seed)


KFOLD_ASSIGN_SQL = """
SELECT DISTINCT listing_id,
  CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM home_listings
"""


def stratified_kfold_assign(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds that keep each price band's share equal across folds."""
    df = distinct_listings(spark, base_dir, ["money_room"])
    out = stratified_kfold(df, "listing_id", price_band("money_room"), k, seed)
    return out.select("listing_id", "fold")


STRATIFIED_KFOLD_ASSIGN_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings),
c AS (SELECT listing_id,
        CASE WHEN money_room < 10000000 THEN 'low' WHEN money_room < 30000000 THEN 'mid' ELSE 'high' END AS cls,
        CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8)) AS BIGINT) AS h FROM l)
SELECT listing_id, CAST((row_number() OVER (PARTITION BY cls ORDER BY h, listing_id) - 1) % 5 AS INTEGER) AS fold
FROM c
"""


def time_series_split(spark: SparkSession, base_dir: str, periods: list[int] | None = None,
                      n_periods: int = 6) -> DataFrame:
    """Expanding-window splits by listing month (default: the last six months present)."""
    df = distinct_listings(spark, base_dir, ["target_ym"])
    if periods is None:
        months = (df.select("target_ym").distinct().orderBy(F.col("target_ym").desc())
                  .limit(n_periods).collect())
        periods = sorted(r[0] for r in months)
    out = expanding_window_splits(df, "target_ym", periods)
    return out.select(F.col("fold").cast("int"), "listing_id", F.col("period").cast("int"), "role")


TIME_SERIES_SPLIT_SQL = """
WITH l AS (SELECT DISTINCT listing_id, target_ym FROM home_listings),
p AS (SELECT target_ym AS period FROM (SELECT DISTINCT target_ym FROM l) ORDER BY target_ym DESC LIMIT 6),
f AS (SELECT period, CAST(row_number() OVER (ORDER BY period) - 1 AS INTEGER) AS fold FROM p)
SELECT f.fold, l.listing_id, CAST(f.period AS INTEGER) AS period,
       CASE WHEN l.target_ym < f.period THEN 'train' ELSE 'valid' END AS role
FROM l JOIN f ON l.target_ym <= f.period
"""

# ---------------------------------------------------------------------------
# Area master and address dictionary


def enrich_with_area_master(listings: DataFrame, area_master: DataFrame) -> DataFrame:
    """Left join of listings to the area master on its two integer codes."""
    master = area_master.select(F.col("addr1_1").cast("long").alias("_a1"),
                                F.col("addr1_2").cast("long").alias("_a2"), "pref_name", "city_name")
    master = lookup(master)
    cond = ((listings.addr1_1.cast("long") == master._a1) & (listings.addr1_2.cast("long") == master._a2))
    out = listings.join(master, cond, "left")
    return out.withColumn("matched", F.col("_a1").isNotNull()).drop("_a1", "_a2")


def listing_area_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prefecture and city names for every listing, with the count of unknown codes.

    Writes the enriched listing table and a one-row report of unmatched
    listings, then returns the per-listing names read back from the output.
    """
    listings = distinct_listings(spark, base_dir)
    master = read_table(spark, base_dir, "area_master")
    enriched = enrich_with_area_master(listings, master)
    out_dir = out_dir or output_dir(spark, "listing_area_enrichment")
    table = os.path.join(out_dir, "enriched_listings")
    enriched.write.mode("errorifexists").parquet(table)
    back = spark.read.parquet(table)
    report = back.agg(F.count("*").alias("listings"),
                      F.count(F.when(~F.col("matched"), 1)).alias("unmatched"))
    report.write.mode("errorifexists").json(os.path.join(out_dir, "unmatched_report"))
    return back.select("listing_id", "addr1_1", "addr1_2", "pref_name", "city_name", "matched")


LISTING_AREA_ENRICHMENT_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1, addr1_2 FROM home_listings)
SELECT l.listing_id, l.addr1_1, l.addr1_2, m.pref_name, m.city_name, m.addr1_1 IS NOT NULL AS matched
FROM l LEFT JOIN area_master m ON CAST(l.addr1_1 AS BIGINT) = m.addr1_1 AND CAST(l.addr1_2 AS BIGINT) = m.addr1_2
"""

# Suffixes that end a city name in an address: city, ward, town, village.
CITY_PATTERN = "^([^0-9]*?[市区町村])"
EDGE_SPACES = "^[ 　]+|[ 　]+$"


def build_city_dictionary(listings: DataFrame, area_master: DataFrame,
                          pattern: str = CITY_PATTERN) -> DataFrame:
    """City name per (prefecture, city) code, parsed from one sample address.

    The sample is the address of the smallest listing id with one; the
    regular expression runs once per code pair, after the aggregation.
    """
    sample = (listings.where(F.col("full_address").isNotNull())
              .groupBy("addr1_1", "addr1_2")
              .agg(F.min_by("full_address", "listing_id").alias("address")))
    prefs = area_master.select(F.col("addr1_1").cast("long").alias("_p"), "pref_name").distinct()
    prefs = lookup(prefs)
    j = sample.join(prefs, sample.addr1_1.cast("long") == prefs._p, "inner")
    s = F.regexp_replace("address", EDGE_SPACES, "")
    stripped = F.when(F.startswith(s, F.col("pref_name")),
                      F.substring(s, F.length("pref_name") + 1, 1 << 30)).otherwise(s)
    city = F.regexp_extract(stripped, pattern, 1)
    out = j.select("addr1_1", "addr1_2", city.alias("city_name"))
    return out.where(F.col("city_name") != "")


def city_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """City-name dictionary built from listing addresses."""
    listings = read_table(spark, base_dir, "home_listings", ["listing_id", "addr1_1", "addr1_2", "full_address"])
    return build_city_dictionary(listings, read_table(spark, base_dir, "area_master"))


CITY_DICTIONARY_SQL = """
WITH s AS (SELECT addr1_1, addr1_2, arg_min(full_address, listing_id) AS address
           FROM home_listings WHERE full_address IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT addr1_1, pref_name FROM area_master),
t AS (SELECT s.addr1_1, s.addr1_2, regexp_replace(s.address, '^[ 　]+|[ 　]+$', '', 'g') AS a, p.pref_name
      FROM s JOIN p ON CAST(s.addr1_1 AS BIGINT) = p.addr1_1),
u AS (SELECT addr1_1, addr1_2, CASE WHEN starts_with(a, pref_name) THEN substr(a, length(pref_name) + 1) ELSE a END AS a
      FROM t)
SELECT addr1_1, addr1_2, regexp_extract(a, '^([^0-9]*?[市区町村])', 1) AS city_name FROM u
WHERE regexp_extract(a, '^([^0-9]*?[市区町村])', 1) <> ''
"""

# ---------------------------------------------------------------------------
# Land-price survey


def land_survey_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Harmonised survey table, written partitioned by survey year and read back."""
    pts = survey_points(spark, base_dir).select(
        "point_id", "survey_year", "lat", "lon", "addr1_1", "addr1_2", "land_price",
        "price_1y", "price_3y", "price_5y", "change_rate", "land_use")
    out_dir = out_dir or output_dir(spark, "land_survey_load")
    path = os.path.join(out_dir, "land_surveys_clean")
    pts.write.mode("errorifexists").partitionBy("survey_year").parquet(path)
    back = spark.read.parquet(path)
    return back.select("point_id", F.col("survey_year").cast("int"), "lat", "lon", "addr1_1", "addr1_2",
                       "land_price", "price_1y", "price_3y", "price_5y", "change_rate", "land_use")


LAND_SURVEY_LOAD_SQL = """
SELECT DISTINCT point_id, survey_year, lat_sec / 3600 AS lat, lon_sec / 3600 AS lon, addr1_1, addr1_2,
  CASE WHEN land_price = 0 THEN NULL ELSE land_price END AS land_price, price_1y, price_3y, price_5y,
  coalesce(change_rate, CASE WHEN price_1y > 0 THEN (land_price / price_1y - 1) * 100 END) AS change_rate,
  land_use
FROM land_surveys
"""


def landprice_ratio_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guarded price-trend ratios and log lot size per survey point-year."""
    df = read_table(spark, base_dir, "land_surveys").distinct()
    fd = F.col("frontage") * F.col("depth")
    return df.select(
        "point_id", "survey_year",
        F.when(F.col("price_3y") > 0, F.col("price_1y") / F.col("price_3y")).alias("ratio_1y_3y"),
        F.when(F.col("price_5y") > 0, F.col("price_3y") / F.col("price_5y")).alias("ratio_3y_5y"),
        F.when(fd > 0, F.log(fd)).alias("log_frontage_depth"))


LANDPRICE_RATIO_FEATURES_SQL = """
SELECT DISTINCT point_id, survey_year,
  CASE WHEN price_3y > 0 THEN price_1y / price_3y END AS ratio_1y_3y,
  CASE WHEN price_5y > 0 THEN price_3y / price_5y END AS ratio_3y_5y,
  CASE WHEN frontage * depth > 0 THEN ln(frontage * depth) END AS log_frontage_depth
FROM land_surveys
"""


def group_ratio_in_batch(spark: SparkSession, base_dir: str,
                         group: tuple[str, ...] = ("survey_year", "land_use")) -> DataFrame:
    """Each point's land price over the mean of its (year, land-use) group in the same table.

    Stateless: the group means come from the table being transformed. They are
    aggregated and joined back (null-safe on the group key) rather than taken
    over a window, so a large group is never gathered into one task.
    """
    pts = survey_points(spark, base_dir).select("point_id", *group, "land_price")
    means = pts.groupBy(*group).agg(F.avg("land_price").alias("group_mean"))
    means = lookup(means.select(*[F.col(g).alias(f"_g_{g}") for g in group], "group_mean"))
    cond = None
    for g in group:
        c = pts[g].eqNullSafe(means[f"_g_{g}"])
        cond = c if cond is None else cond & c
    j = pts.join(means, cond, "left")
    ratio = F.when(F.col("land_price").isNotNull() & (F.col("group_mean") > 0),
                   F.col("land_price") / F.col("group_mean"))
    return j.select("point_id", "survey_year", "group_mean", ratio.alias("ratio"))


GROUP_RATIO_IN_BATCH_SQL = """
WITH p AS (SELECT DISTINCT point_id, survey_year, land_use,
                  CASE WHEN land_price = 0 THEN NULL ELSE land_price END AS land_price FROM land_surveys),
m AS (SELECT survey_year, land_use, avg(land_price) AS group_mean FROM p GROUP BY 1, 2)
SELECT p.point_id, p.survey_year, m.group_mean,
  CASE WHEN p.land_price IS NOT NULL AND m.group_mean > 0 THEN p.land_price / m.group_mean END AS ratio
FROM p LEFT JOIN m ON p.survey_year = m.survey_year AND p.land_use IS NOT DISTINCT FROM m.land_use
"""

# ---------------------------------------------------------------------------
# Validated loading


def listing_verdict():
    """First failing check: bad_price, bad_month, bad_location, else valid."""
    ym = F.col("target_ym")
    lat, lon = F.col("lat"), F.col("lon")
    month, year = ym % 100, F.floor(ym / 100)
    bad_loc = (lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
               | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    return (F.when(F.coalesce(F.col("money_room") <= 0, F.lit(False)), "bad_price")
            .when(F.coalesce((month < 1) | (month > 12) | (year < 1900) | (year > 2100), F.lit(False)),
                  "bad_month")
            .when(bad_loc, "bad_location").otherwise("valid"))


def listing_load_validate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read priced listings with the declared schema and give each listing a verdict.

    The footer schema is checked before any row is read (drift raises
    ``SchemaDriftError``). Repeated exports collapse to one row with their
    copy count. Clean rows (verdict 'valid', columns unchanged) and
    quarantined rows (with their verdict) are written side by side.
    """
    raw = read_declared(spark, table_path(base_dir, "home_listings"), LISTING_SCHEMA)
    others = [f.name for f in LISTING_SCHEMA.fields if f.name != "listing_id"]
    collapsed = raw.groupBy("listing_id").agg(
        F.count("*").alias("copies"), *[F.first(c).alias(c) for c in others])
    checked = collapsed.withColumn("verdict", listing_verdict())
    out_dir = out_dir or output_dir(spark, "listing_load_validate")
    checked_path = os.path.join(out_dir, "checked")
    checked.write.mode("errorifexists").parquet(checked_path)
    back = spark.read.parquet(checked_path)
    cols = [f.name for f in LISTING_SCHEMA.fields]
    back.where(F.col("verdict") == "valid").select(*cols).write.mode("errorifexists").parquet(
        os.path.join(out_dir, "clean"))
    back.where(F.col("verdict") != "valid").select(*cols, "copies", "verdict").write.mode(
        "errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return back.select("listing_id", "copies", "verdict")


LISTING_LOAD_VALIDATE_SQL = """
WITH c AS (SELECT listing_id, count(*) AS copies, any_value(money_room) AS money_room,
                  any_value(target_ym) AS target_ym, any_value(lat) AS lat, any_value(lon) AS lon
           FROM home_listings GROUP BY listing_id)
SELECT listing_id, copies,
  CASE WHEN money_room <= 0 THEN 'bad_price'
       WHEN target_ym % 100 < 1 OR target_ym % 100 > 12 OR target_ym // 100 < 1900 OR target_ym // 100 > 2100
         THEN 'bad_month'
       WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) OR lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
         THEN 'bad_location'
       ELSE 'valid' END AS verdict
FROM c
"""


TAG_PARSE_SQL = """
WITH l AS (SELECT DISTINCT listing_id, building_tag_id, unit_tag_id, statuses FROM home_listings),
p AS (SELECT listing_id, 1 AS c, 'b_' AS pre, building_tag_id AS cell FROM l
      UNION ALL SELECT listing_id, 2, 'u_', unit_tag_id FROM l
      UNION ALL SELECT listing_id, 3, 's_', statuses FROM l),
q AS (SELECT * FROM p WHERE cell IS NOT NULL
        AND trim(cell, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('nan', 'None')),
s AS (SELECT listing_id, c, pre, unnest(string_split(cell, '/')) AS piece,
             unnest(generate_series(1, len(string_split(cell, '/')))) AS pos FROM q),
t AS (SELECT listing_id, pre || trim(piece, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS tag,
             c * 100000 + pos AS o,
             trim(piece, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS bare FROM s),
f AS (SELECT listing_id, tag, min(o) AS o FROM t WHERE bare <> '' GROUP BY 1, 2),
g AS (SELECT listing_id, list(tag ORDER BY o) AS tags FROM f GROUP BY 1)
SELECT l.listing_id, coalesce(g.tags, []) AS tags, CAST(len(coalesce(g.tags, [])) AS INTEGER) AS n_tags
FROM l LEFT JOIN g USING (listing_id)
"""

# ---------------------------------------------------------------------------
# Unknown city codes


def city_code_repair(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Find the city of listings whose code the area master lacks, by the longest place name that opens their address.

    Names have a few distinct lengths. The opening of each length is compared with the names by equality, so this is a plain
    join. Writes how many listings of each split were repaired and how many were not.
    """
    codes = ["addr1_1", "addr1_2"]
    areas = read_table(spark, base_dir, "area_master")
    named = (areas.select(F.concat("pref_name", "city_name").alias("opening"), F.struct("city_code", "city_name").alias("city"))
             .where("opening is not null").groupBy("opening").agg(F.min("city").alias("city")))
    lengths = sorted(r[0] for r in named.select(F.char_length("opening")).distinct().collect())
    rows = listing_splits(spark, base_dir, [*codes, "full_address"], k=None).select("split", "row_id", *codes, "full_address")
    unknown = stage_table(rows.join(areas.select(*codes).distinct(), codes, "left_anti"), "unknown")
    address = F.regexp_replace("full_address", r"(?U)^\s+", "")
    openings = F.array_distinct(F.transform(F.array(*[F.lit(n) for n in lengths]).cast("array<int>"), lambda n: F.substr(address, F.lit(1), n)))
    found = (unknown.select("split", "row_id", F.explode(openings).alias("opening")).join(named, "opening")
             .groupBy("split", "row_id").agg(F.max_by("city", F.char_length("opening")).alias("city")))
    repaired = unknown.join(found, ["split", "row_id"], "left").select("split", "row_id", *codes, "city.city_code", "city.city_name")
    path = out_dir or output_dir(spark, "city_code_repair")
    repaired.write.parquet(os.path.join(path, "listings"))
    repaired = spark.read.parquet(os.path.join(path, "listings"))
    (repaired.groupBy("split").agg(F.count("city_code").alias("repaired"), F.count(F.when(F.col("city_code").isNull(), 1)).alias("not_repaired"))
     .write.parquet(os.path.join(path, "report")))
    return repaired


CITY_CODE_REPAIR_SQL = r"""
WITH a AS (SELECT DISTINCT 'train' AS split, listing_id AS row_id, addr1_1, addr1_2, full_address FROM home_listings
           UNION ALL SELECT 'test', id, addr1_1, addr1_2, full_address FROM open_listings),
u AS (SELECT *, regexp_replace(full_address, '^[\s\x{3000}]+', '') AS address FROM a
      WHERE NOT EXISTS (SELECT 1 FROM area_master m WHERE m.addr1_1 = a.addr1_1 AND m.addr1_2 = a.addr1_2)),
f AS (SELECT u.split, u.row_id, m.city_code, m.city_name,
             row_number() OVER (PARTITION BY u.split, u.row_id ORDER BY length(m.pref_name || m.city_name) DESC, m.city_code) AS rn
      FROM u JOIN area_master m ON starts_with(u.address, m.pref_name || m.city_name))
SELECT u.split, u.row_id, u.addr1_1, u.addr1_2, f.city_code, f.city_name
FROM u LEFT JOIN f ON f.split = u.split AND f.row_id = u.row_id AND f.rn = 1
"""
