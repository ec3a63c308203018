"""Exploratory profiles of the listing tables.

All profiles read distinct listings (repeated exports count once) unless
stated, and each runs as one or two aggregations over the pruned columns.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelwise.functions.columns import haversine_km, price_band, round_half_up_index, safe_div
from parcelwise.operators.stats import (
    column_statistics, complete_count, correlation_matrix, exact_percentiles, guarded_corr, lookup, top_k,
)
from parcelwise.session import stage_table
from parcelwise.sources.tables import distinct_listings, open_listings, read_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


# ---------------------------------------------------------------------------
# Value counts and category screens


def value_counts_top_k(spark: SparkSession, base_dir: str, column: str = "eki_name1",
                       k: int = 20) -> DataFrame:
    """The k most frequent non-null values of a column, ties to the smaller value."""
    df = distinct_listings(spark, base_dir, [column])
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("count")))
    return top_k(counts, "count", "value", k).select("value", "count", "rank")


VALUE_COUNTS_TOP_K_SQL = """
WITH l AS (SELECT DISTINCT listing_id, eki_name1 FROM home_listings),
c AS (SELECT eki_name1 AS value, count(*) AS count FROM l WHERE eki_name1 IS NOT NULL GROUP BY 1)
SELECT value, count, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c ORDER BY count DESC, value LIMIT 20
"""


def category_target_stats(spark: SparkSession, base_dir: str, category: str = "addr1_1",
                          top_n: int = 10) -> DataFrame:
    """Count, mean, median and sample std of the price for the largest categories."""
    df = distinct_listings(spark, base_dir, [category, "money_room"])
    y = F.col("money_room")
    stats = df.groupBy(category).agg(
        F.count("*").alias("count"), F.avg(y).alias("mean"),
        F.median(y).cast("double").alias("median"), F.stddev_samp(y).alias("std"))
    ranked = top_k(stats, "count", category, top_n)
    return ranked.select(category, "rank", "count", "mean", "median", "std")


CATEGORY_TARGET_STATS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1, money_room FROM home_listings),
s AS (SELECT addr1_1, count(*) AS count, avg(money_room) AS mean,
             CAST(quantile_cont(money_room, 0.5) AS DOUBLE) AS median,
             stddev_samp(money_room) AS std FROM l GROUP BY addr1_1)
SELECT addr1_1, CAST(row_number() OVER (ORDER BY count DESC, addr1_1) AS INTEGER) AS rank,
       count, mean, median, std
FROM s ORDER BY count DESC, addr1_1 LIMIT 10
"""


ENCODING_CANDIDATES = ["eki_name1", "rosen_name1", "madori_kind_all", "bukken_type", "addr1_1"]


def encoding_potential(spark: SparkSession, base_dir: str,
                       columns: list[str] | None = None) -> DataFrame:
    """Spread (sample std) of per-value mean prices for each candidate column.

    The columns are stacked into (column_name, value) pairs so that one
    aggregation handles them all.
    """
    columns = columns or ENCODING_CANDIDATES
    df = distinct_listings(spark, base_dir, [*columns, "money_room"])
    stacked = df.select(
        F.col("money_room").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("kv")).select("kv.column_name", "kv.value", "y")
    means = stacked.groupBy("column_name", "value").agg(F.avg("y").alias("m"))
    return means.groupBy("column_name").agg(
        F.count("*").alias("n_groups"),
        F.coalesce(F.when(F.count("*") > 1, F.stddev_samp("m")), F.lit(0.0)).alias("potential"))


ENCODING_POTENTIAL_SQL = """
WITH l AS (SELECT DISTINCT listing_id, eki_name1, rosen_name1, madori_kind_all, bukken_type,
                  addr1_1, money_room FROM home_listings),
s AS (
  SELECT 'eki_name1' AS column_name, CAST(eki_name1 AS VARCHAR) AS value, money_room FROM l
  UNION ALL SELECT 'rosen_name1', CAST(rosen_name1 AS VARCHAR), money_room FROM l
  UNION ALL SELECT 'madori_kind_all', CAST(madori_kind_all AS VARCHAR), money_room FROM l
  UNION ALL SELECT 'bukken_type', CAST(bukken_type AS VARCHAR), money_room FROM l
  UNION ALL SELECT 'addr1_1', CAST(addr1_1 AS VARCHAR), money_room FROM l),
m AS (SELECT column_name, value, avg(money_room) AS m FROM s GROUP BY column_name, value)
SELECT column_name, count(*) AS n_groups,
       CASE WHEN count(*) > 1 THEN stddev_samp(m) ELSE 0.0 END AS potential
FROM m GROUP BY column_name
"""


def cardinality_classes(spark: SparkSession, base_dir: str, low: int = 10,
                        high: int = 50) -> DataFrame:
    """Low / medium / high cardinality of every column, over all stored rows.

    distinct = distinct non-null values, plus one when the column has a null.
    Columns are stacked as text so one aggregation covers every column;
    floating values are normalised first so that -0.0 and 0.0 stay one value.
    """
    df = read_table(spark, base_dir, "home_listings")
    pairs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value")))
    stacked = df.select(F.explode(F.array(*pairs)).alias("kv")).select("kv.*")
    values = stacked.groupBy("column_name", "value").agg(F.lit(1).alias("one"))
    counts = values.groupBy("column_name").agg(F.count("*").alias("distinct"))
    cls = (F.when(F.col("distinct") < low, "low")
           .when(F.col("distinct") <= high, "medium").otherwise("high"))
    return counts.select("column_name", F.col("distinct").cast("long"), cls.alias("class"))


def category_overlap(spark: SparkSession, base_dir: str,
                     columns: list[str] | None = None) -> DataFrame:
    """Per column: distinct non-null values in priced only, open only, and both."""
    columns = columns or ["eki_name1", "rosen_name1", "madori_kind_all", "building_tag_id"]

    def stacked(df, side):
        return (df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("kv"))
            .select("kv.*").where(F.col("value").isNotNull())
            .select("column_name", "value", F.lit(side).alias("side")))

    train = stacked(read_table(spark, base_dir, "home_listings", columns), 1)
    test = stacked(read_table(spark, base_dir, "open_listings", columns), 2)
    sides = train.unionByName(test).groupBy("column_name", "value").agg(
        F.bit_or("side").alias("sides"))
    out = sides.groupBy("column_name").agg(
        F.count(F.when(F.col("sides") == 1, 1)).alias("train_only"),
        F.count(F.when(F.col("sides") == 2, 1)).alias("test_only"),
        F.count(F.when(F.col("sides") == 3, 1)).alias("both"))
    return out.select("column_name", "train_only", "test_only", "both",
                      safe_div(F.col("both").cast("double"),
                               F.col("train_only") + F.col("both")).alias("overlap"))


CATEGORY_OVERLAP_SQL = """
WITH tr AS (
  SELECT 'eki_name1' AS column_name, eki_name1 AS value FROM home_listings
  UNION SELECT 'rosen_name1', rosen_name1 FROM home_listings
  UNION SELECT 'madori_kind_all', madori_kind_all FROM home_listings
  UNION SELECT 'building_tag_id', building_tag_id FROM home_listings),
te AS (
  SELECT 'eki_name1' AS column_name, eki_name1 AS value FROM open_listings
  UNION SELECT 'rosen_name1', rosen_name1 FROM open_listings
  UNION SELECT 'madori_kind_all', madori_kind_all FROM open_listings
  UNION SELECT 'building_tag_id', building_tag_id FROM open_listings),
j AS (
  SELECT coalesce(tr.column_name, te.column_name) AS column_name,
         tr.value IS NOT NULL AS in_tr, te.value IS NOT NULL AS in_te
  FROM (SELECT * FROM tr WHERE value IS NOT NULL) tr
  FULL OUTER JOIN (SELECT * FROM te WHERE value IS NOT NULL) te
  ON tr.column_name = te.column_name AND tr.value = te.value)
SELECT column_name,
       count(*) FILTER (WHERE in_tr AND NOT in_te) AS train_only,
       count(*) FILTER (WHERE in_te AND NOT in_tr) AS test_only,
       count(*) FILTER (WHERE in_tr AND in_te) AS both,
       CASE WHEN count(*) FILTER (WHERE in_tr) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE in_tr AND in_te) * 1.0 / count(*) FILTER (WHERE in_tr) END
         AS overlap
FROM j GROUP BY column_name
"""


def split_count_compare(spark: SparkSession, base_dir: str, key: str = "addr1_1") -> DataFrame:
    """Priced and open listing counts per key side by side, absent as zero."""
    train = distinct_listings(spark, base_dir, [key]).groupBy(key).agg(F.count("*").alias("train"))
    test = open_listings(spark, base_dir, [key]).groupBy(key).agg(F.count("*").alias("test"))
    both = train.join(test, key, "full_outer").select(
        key, F.coalesce("train", F.lit(0)).alias("train"), F.coalesce("test", F.lit(0)).alias("test"))
    totals = both.agg(F.sum("train").alias("a"), F.sum("test").alias("b")).first()
    return both.select(key, "train", "test",
                       safe_div(F.col("train").cast("double"), F.lit(totals["a"] or 0)).alias("train_share"),
                       safe_div(F.col("test").cast("double"), F.lit(totals["b"] or 0)).alias("test_share"))


SPLIT_COUNT_COMPARE_SQL = """
WITH tr AS (SELECT addr1_1, count(*) AS train FROM (SELECT DISTINCT listing_id, addr1_1 FROM home_listings) GROUP BY 1),
te AS (SELECT addr1_1, count(*) AS test FROM open_listings GROUP BY 1),
j AS (SELECT coalesce(tr.addr1_1, te.addr1_1) AS addr1_1, coalesce(train, 0) AS train,
             coalesce(test, 0) AS test FROM tr FULL OUTER JOIN te ON tr.addr1_1 = te.addr1_1)
SELECT addr1_1, train, test, train * 1.0 / sum(train) OVER () AS train_share,
       test * 1.0 / sum(test) OVER () AS test_share FROM j
"""


def group_period_pivot(spark: SparkSession, base_dir: str, group: str = "addr1_1",
                       years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)) -> DataFrame:
    """Group by year table of listing counts, one column per year, empty cells 0.

    Written as conditional counts in one aggregation, which is what a pivot
    with a fixed value list compiles to.
    """
    df = distinct_listings(spark, base_dir, [group, "target_ym"])
    year = F.floor(F.col("target_ym") / 100)
    cells = [F.count(F.when(year == y, 1)).alias(f"y{y}") for y in years]
    out = df.groupBy(group).agg(*cells)
    total = sum((F.col(f"y{y}") for y in years), F.lit(0)).cast("long")
    return out.select(group, *[F.col(f"y{y}") for y in years], total.alias("total"))


GROUP_PERIOD_PIVOT_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1, target_ym FROM home_listings)
SELECT addr1_1,
  count(*) FILTER (WHERE target_ym // 100 = 2019) AS y2019,
  count(*) FILTER (WHERE target_ym // 100 = 2020) AS y2020,
  count(*) FILTER (WHERE target_ym // 100 = 2021) AS y2021,
  count(*) FILTER (WHERE target_ym // 100 = 2022) AS y2022,
  count(*) FILTER (WHERE target_ym // 100 = 2023) AS y2023,
  count(*) FILTER (WHERE target_ym // 100 BETWEEN 2019 AND 2023) AS total
FROM l GROUP BY addr1_1
"""


def seasonal_compare(spark: SparkSession, base_dir: str, group: str = "addr1_1") -> DataFrame:
    """January against July mean price per group, for groups that have both."""
    df = distinct_listings(spark, base_dir, [group, "target_ym", "money_room"])
    month = F.col("target_ym") % 100
    out = df.groupBy(group).agg(
        F.avg(F.when(month == 1, F.col("money_room"))).alias("jan_mean"),
        F.avg(F.when(month == 7, F.col("money_room"))).alias("jul_mean"))
    out = out.where(F.col("jan_mean").isNotNull() & F.col("jul_mean").isNotNull())
    diff = F.col("jul_mean") - F.col("jan_mean")
    return out.select(group, "jan_mean", "jul_mean", diff.alias("diff"),
                      (safe_div(diff, F.col("jan_mean")) * 100).alias("pct"))


SEASONAL_COMPARE_SQL = """
WITH l AS (SELECT DISTINCT listing_id, addr1_1, target_ym, money_room FROM home_listings),
s AS (SELECT addr1_1, avg(money_room) FILTER (WHERE target_ym % 100 = 1) AS jan_mean,
             avg(money_room) FILTER (WHERE target_ym % 100 = 7) AS jul_mean FROM l GROUP BY 1)
SELECT addr1_1, jan_mean, jul_mean, jul_mean - jan_mean AS diff,
       CASE WHEN jan_mean = 0 THEN NULL ELSE (jul_mean - jan_mean) / jan_mean * 100 END AS pct
FROM s WHERE jan_mean IS NOT NULL AND jul_mean IS NOT NULL
"""


def period_trend(spark: SparkSession, base_dir: str, period: str = "target_ym") -> DataFrame:
    """Count, mean, median and sum of prices per listing month."""
    df = distinct_listings(spark, base_dir, [period, "money_room"])
    y = F.col("money_room")
    return df.groupBy(period).agg(
        F.count(y).alias("count"), F.avg(y).alias("mean"),
        F.median(y).cast("double").alias("median"), F.sum(y).cast("long").alias("sum"))


PERIOD_TREND_SQL = """
WITH l AS (SELECT DISTINCT listing_id, target_ym, money_room FROM home_listings)
SELECT target_ym, count(money_room) AS count, avg(money_room) AS mean,
       CAST(quantile_cont(money_room, 0.5) AS DOUBLE) AS median, CAST(sum(money_room) AS BIGINT) AS sum
FROM l GROUP BY target_ym
"""


def unit_price_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per square metre across price bands (left-closed), for area > 0."""
    df = distinct_listings(spark, base_dir, ["money_room", "house_area"])
    df = df.where((F.col("house_area") > 0) & (F.col("money_room") >= 0))
    unit = F.col("money_room") / F.col("house_area")
    return (df.select(price_band("money_room").alias("band"), unit.alias("unit"), "house_area")
            .groupBy("band").agg(F.count("*").alias("count"), F.avg("unit").alias("mean_unit"),
                                 F.median("unit").alias("median_unit"),
                                 F.avg("house_area").alias("mean_area")))


UNIT_PRICE_BY_BAND_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room, house_area FROM home_listings),
u AS (SELECT CASE WHEN money_room < 10000000 THEN 'low' WHEN money_room < 30000000 THEN 'mid'
                  ELSE 'high' END AS band, money_room / house_area AS unit, house_area
      FROM l WHERE house_area > 0 AND money_room >= 0)
SELECT band, count(*) AS count, avg(unit) AS mean_unit, quantile_cont(unit, 0.5) AS median_unit,
       avg(house_area) AS mean_area FROM u GROUP BY band
"""


# ---------------------------------------------------------------------------
# Distribution of the price


def _positive_price_series(spark, base_dir):
    df = distinct_listings(spark, base_dir, ["money_room"]).where(F.col("money_room") > 0)
    y = F.col("money_room").cast("double")
    return df.select(
        F.explode(F.array(F.struct(F.lit("raw").alias("series"), y.alias("v")),
                          F.struct(F.lit("log").alias("series"), F.log(F.lit(1.0) + y).alias("v"))))
        .alias("s")).select("s.*")


DISTRIBUTION_PERCENTILES = (0.1, 1, 5, 25, 50, 75, 95, 99, 99.9)


def _pct_label(p: float) -> str:
    return "p" + (str(int(p)) if float(p).is_integer() else repr(p))


def distribution_shape(spark: SparkSession, base_dir: str,
                       percentiles: tuple[float, ...] = DISTRIBUTION_PERCENTILES) -> DataFrame:
    """Skewness, excess kurtosis and nearest-rank percentiles of price and log price.

    Moments are population moments (Spark's ``skewness`` and ``kurtosis``).
    Percentiles take the sorted element at round((n - 1) * p / 100), found
    exactly with ``percentile_disc`` once the count is known.
    """
    series = _positive_price_series(spark, base_dir).cache()
    n = series.where(F.col("series") == "raw").count()
    stats = [F.skewness("v").alias("skewness"), F.kurtosis("v").alias("kurtosis")]
    labels = ["skewness", "kurtosis"]
    for p in percentiles:
        r = int(math.floor((n - 1) * p / 100 + 0.5)) if n else 0
        q = (r + 0.5) / n if n else 0.5
        stats.append(F.expr(f"percentile_disc({q!r}) within group (order by v)").cast("double")
                     .alias(_pct_label(p)))
        labels.append(_pct_label(p))
    wide = series.groupBy("series").agg(*stats)
    long = wide.select("series", F.explode(F.array(*[
        F.struct(F.lit(lb).alias("stat"), F.col(f"`{lb}`").cast("double").alias("value"))
        for lb in labels])).alias("kv"))
    return long.select("series", "kv.stat", "kv.value")


def iqr_outliers(spark: SparkSession, base_dir: str, factor: float = 1.5) -> DataFrame:
    """Listings whose price lies strictly outside the interquartile fences.

    Quartiles are the sorted elements at round((n - 1) * p), halves up.
    """
    df = distinct_listings(spark, base_dir, ["money_room"])
    n = df.count()
    exprs = []
    for p in (0.25, 0.75):
        r = int(math.floor((n - 1) * p + 0.5)) if n else 0
        exprs.append(F.expr(f"percentile_disc({(r + 0.5) / max(n, 1)!r}) "
                            "within group (order by money_room)").cast("double"))
    q1, q3 = df.agg(*exprs).first()
    if q1 is None:
        return df.select("listing_id", "money_room", F.lit(None).cast("string").alias("side")).limit(0)
    lo, hi = q1 - factor * (q3 - q1), q3 + factor * (q3 - q1)
    y = F.col("money_room")
    side = F.when(y < lo, "low").when(y > hi, "high")
    return df.where((y < lo) | (y > hi)).select("listing_id", "money_room", side.alias("side"))


IQR_OUTLIERS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings),
o AS (SELECT listing_id, money_room,
             row_number() OVER (ORDER BY money_room, listing_id) - 1 AS i, count(*) OVER () AS n FROM l),
q AS (SELECT max(CASE WHEN i = CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) THEN money_room END) AS q1,
             max(CASE WHEN i = CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) THEN money_room END) AS q3 FROM o)
SELECT listing_id, money_room,
       CASE WHEN money_room < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM l, q WHERE money_room < q1 - 1.5 * (q3 - q1) OR money_room > q3 + 1.5 * (q3 - q1)
"""


DISTRIBUTION_SHAPE_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings WHERE money_room > 0),
s AS (SELECT 'raw' AS series, CAST(money_room AS DOUBLE) AS v FROM l
      UNION ALL SELECT 'log', ln(1.0 + money_room) FROM l),
m AS (SELECT series, avg(v) AS mu, count(*) AS n FROM s GROUP BY series),
c AS (SELECT s.series, avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3,
             avg(power(v - mu, 4)) AS m4 FROM s JOIN m USING (series) GROUP BY s.series),
o AS (SELECT series, v, row_number() OVER (PARTITION BY series ORDER BY v) - 1 AS i,
             count(*) OVER (PARTITION BY series) AS n FROM s),
g AS (SELECT * FROM (VALUES ('p0.1', 0.1), ('p1', 1), ('p5', 5), ('p25', 25), ('p50', 50),
                            ('p75', 75), ('p95', 95), ('p99', 99), ('p99.9', 99.9)) t(stat, p))
SELECT series, 'skewness' AS stat, m3 / power(m2, 1.5) AS value FROM c
UNION ALL SELECT series, 'kurtosis', m4 / (m2 * m2) - 3 FROM c
UNION ALL SELECT o.series, g.stat, o.v FROM o, g
  WHERE o.i = CAST(floor((o.n - 1) * g.p / 100 + 0.5) AS BIGINT)
"""


def histogram(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of ln(1 + price) with every bin listed, empty ones as 0."""
    df = distinct_listings(spark, base_dir, ["money_room"]).where(F.col("money_room") >= 0)
    v = F.log(F.lit(1.0) + F.col("money_room").cast("double"))
    vals = df.select(v.alias("v")).cache()
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("count"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    counts = vals.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


HISTOGRAM_SQL = """
WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings WHERE money_room >= 0),
v AS (SELECT ln(1.0 + money_room) AS v FROM l),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN r.w > 0 THEN least(CAST(floor((v.v - r.lo) / r.w) AS BIGINT) + 1, 50) ELSE 1 END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT g.bin, r.lo + (g.bin - 1) * r.w AS lower, r.lo + g.bin * r.w AS upper,
       coalesce(c.count, 0) AS count
FROM g CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""


QQ_PROBS = tuple(round(i / 100, 2) for i in range(1, 100))


def qq_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal quantile-quantile table of price and log price at p = 0.01 .. 0.99.

    The sample side is the linearly interpolated quantile; the theoretical
    side is the standard normal quantile, a constant per p.
    """
    series = _positive_price_series(spark, base_dir)
    qs = exact_percentiles(series, "v", list(QQ_PROBS), ["series"])
    wide = qs.select("series", F.array(*[F.col(f"q{i}") for i in range(len(QQ_PROBS))]).alias("q"))
    normal = NormalDist()
    theo = F.array(*[F.lit(normal.inv_cdf(p)) for p in QQ_PROBS])
    probs = F.array(*[F.lit(p) for p in QQ_PROBS])
    zipped = wide.select("series", F.explode(F.arrays_zip(
        probs.alias("p"), F.col("q").alias("sample"), theo.alias("theoretical"))).alias("z"))
    return zipped.select("series", F.col("z.p").alias("p"), F.col("z.sample").alias("sample"),
                         F.col("z.theoretical").alias("theoretical"))


QQ_TABLE_SQL = (
    "WITH l AS (SELECT DISTINCT listing_id, money_room FROM home_listings WHERE money_room > 0),\n"
    "s AS (SELECT 'raw' AS series, CAST(money_room AS DOUBLE) AS v FROM l\n"
    "      UNION ALL SELECT 'log', ln(1.0 + money_room) FROM l),\n"
    "q AS (SELECT series, quantile_cont(v, [" + ", ".join(repr(p) for p in QQ_PROBS) + "]) AS qs\n"
    "      FROM s GROUP BY series),\n"
    "g AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i + 1}, {p!r}, {NormalDist().inv_cdf(p)!r})" for i, p in enumerate(QQ_PROBS))
    + ") t(i, p, theoretical))\n"
    "SELECT q.series, g.p, q.qs[g.i] AS sample, g.theoretical FROM q, g\n"
)


# ---------------------------------------------------------------------------
# Correlations


def target_correlations(spark: SparkSession, base_dir: str, target: str = "money_room") -> DataFrame:
    """Pearson r of each numeric column with the price on pairwise-complete rows; NaN counts as missing."""
    df = distinct_listings(spark, base_dir)
    df = df.withColumns({c: F.nanvl(c, F.lit(None)) for c, kind in df.dtypes if kind in ("double", "float")})
    cols = numeric_columns(df, exclude=("listing_id", target))
    row = df.agg(*[guarded_corr(c, target).alias(f"r_{c}") for c in cols],
                 *[complete_count(c, target).alias(f"n_{c}") for c in cols]).first()
    data = [(c, int(row[f"n_{c}"]), float(row[f"r_{c}"])) for c in cols]
    data.sort(key=lambda t: (-abs(t[2]), t[0]))
    out = [(c, n, r, i + 1) for i, (c, n, r) in enumerate(data)]
    return spark.createDataFrame(out, "column_name string, n bigint, r double, rank int")


def correlated_pairs(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of numeric columns (in table order) with abs(r) strictly above a threshold.

    The distinct rows are staged once; all pairs come from matrix products over them.
    """
    df = distinct_listings(spark, base_dir)
    cols = numeric_columns(df, exclude=("listing_id",))
    r = correlation_matrix(stage_table(df.select(*cols), "numbers"), cols)
    out = [(a, b, float(r[i, j])) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j and abs(r[i, j]) > threshold]
    return spark.createDataFrame(out, "column_a string, column_b string, r double")


# ---------------------------------------------------------------------------
# Geography and population


def distance_band_stats(spark: SparkSession, base_dir: str,
                        landmark: tuple[float, float] = (35.681236, 139.767125),
                        width_km: float = 5.0) -> DataFrame:
    """Price count, mean and sample std per ring of ``width_km`` around a landmark."""
    df = distinct_listings(spark, base_dir, ["lat", "lon", "money_room"])
    df = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    d = haversine_km("lat", "lon", F.lit(landmark[0]), F.lit(landmark[1]))
    ring = F.floor(d / width_km).cast("int")
    out = df.groupBy(ring.alias("ring")).agg(
        F.count("*").alias("count"), F.avg("money_room").alias("mean"),
        F.stddev_samp("money_room").alias("std"))
    return out.select("ring", (F.col("ring") * F.lit(width_km)).cast("double").alias("lower_km"),
                      "count", "mean", "std")


DISTANCE_BAND_STATS_SQL = """
WITH l AS (SELECT DISTINCT listing_id, lat, lon, money_room FROM home_listings
           WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT money_room, 2 * 6371.0 * asin(sqrt(least(1.0,
        power(sin(radians(35.681236 - lat) / 2), 2)
        + cos(radians(lat)) * cos(radians(35.681236)) * power(sin(radians(139.767125 - lon) / 2), 2))))
        AS d FROM l)
SELECT CAST(floor(d / 5) AS INTEGER) AS ring, CAST(floor(d / 5) * 5 AS DOUBLE) AS lower_km,
       count(*) AS count, avg(money_room) AS mean, stddev_samp(money_room) AS std
FROM d GROUP BY 1, 2
"""


def per_capita_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per prefecture against population, with the fitted line across prefectures."""
    counts = distinct_listings(spark, base_dir, ["addr1_1"]).groupBy("addr1_1").agg(
        F.count("*").alias("listings"))
    pref = lookup(read_table(spark, base_dir, "prefecture_stats", ["pref_code", "population"]))
    joined = counts.join(pref, counts.addr1_1 == pref.pref_code, "inner").select(
        F.col("pref_code").cast("int").alias("pref_code"), "listings",
        F.col("population").cast("long").alias("population")).cache()
    x, y = F.col("population").cast("double"), F.col("listings").cast("double")
    fit = joined.agg(guarded_corr(x, y).alias("r"), F.regr_slope(y, x).alias("slope"),
                     F.regr_intercept(y, x).alias("intercept")).first()
    return joined.select(
        "pref_code", "listings", "population",
        (safe_div(F.col("listings").cast("double"), F.col("population")) * 100000).alias("per_100k"),
        F.lit(fit["r"]).cast("double").alias("r"), F.lit(fit["slope"]).cast("double").alias("slope"),
        F.lit(fit["intercept"]).cast("double").alias("intercept"))


PER_CAPITA_COVERAGE_SQL = """
WITH c AS (SELECT addr1_1, count(*) AS listings FROM (SELECT DISTINCT listing_id, addr1_1 FROM home_listings) GROUP BY 1),
j AS (SELECT CAST(p.pref_code AS INTEGER) AS pref_code, c.listings, CAST(p.population AS BIGINT) AS population
      FROM c JOIN prefecture_stats p ON c.addr1_1 = p.pref_code),
f AS (SELECT corr(listings, population) AS r, regr_slope(listings, population) AS slope,
             regr_intercept(listings, population) AS intercept FROM j)
SELECT pref_code, listings, population, listings * 100000.0 / population AS per_100k, r, slope, intercept
FROM j, f
"""


def _cardinality_sql():
    from parcelwise.sources.tables import LISTING_SCHEMA
    parts = [f"SELECT '{f.name}' AS column_name, count(DISTINCT {f.name}) "
             f"+ max(CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END) AS d FROM home_listings"
             for f in LISTING_SCHEMA.fields]
    return ("WITH c AS (" + "\nUNION ALL ".join(parts) + ")\n"
            "SELECT column_name, CAST(d AS BIGINT) AS distinct, CASE WHEN d < 10 THEN 'low' "
            "WHEN d <= 50 THEN 'medium' ELSE 'high' END AS class FROM c")


CARDINALITY_CLASSES_SQL = _cardinality_sql()


# ---------------------------------------------------------------------------
# Whole-table profile


def _column_profile(df: DataFrame, table_name: str, other_columns: set[str]) -> DataFrame:
    """Per-column rows, nulls, distinct values (null counted once) and mode."""
    pairs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0)
        pairs.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value")))
    stacked = df.select(F.explode(F.array(*pairs)).alias("kv")).select("kv.*")
    counts = stacked.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    v, cnt = F.col("value"), F.col("cnt")
    prof = counts.groupBy("column_name").agg(
        F.sum(cnt).alias("rows"), F.coalesce(F.sum(F.when(v.isNull(), cnt)), F.lit(0)).alias("nulls"),
        F.count("*").alias("distinct"),
        F.min_by(v, F.when(v.isNotNull(), F.struct((-cnt).alias("c"), v.alias("v")))).alias("mode"),
        F.coalesce(F.max(F.when(v.isNotNull(), cnt)), F.lit(0)).alias("mode_count"))
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.name in other_columns) for f in df.schema.fields],
        "column_name string, dtype string, in_other boolean")
    return prof.join(F.broadcast(types), "column_name").select(
        F.lit(table_name).alias("table_name"), "column_name", "dtype", "rows", "nulls", "distinct",
        "mode", "mode_count", "in_other")


def _row_profile(df: DataFrame, table_name: str) -> DataFrame:
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("cnt"))
    return groups.agg(F.sum("cnt").alias("rows"), F.count("*").alias("distinct")).select(
        F.lit(table_name).alias("table_name"), F.lit("*").alias("column_name"), F.lit("row").alias("dtype"),
        F.coalesce("rows", F.lit(0)).alias("rows"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct")).alias("nulls"), "distinct",
        F.lit(None).cast("string").alias("mode"), F.lit(0).cast("long").alias("mode_count"),
        F.lit(True).alias("in_other"))


def initial_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-by-column profile of both listing tables, every stored row counted."""
    home = read_table(spark, base_dir, "home_listings")
    open_ = read_table(spark, base_dir, "open_listings")
    parts = [_column_profile(home, "home_listings", set(open_.columns)), _row_profile(home, "home_listings"),
             _column_profile(open_, "open_listings", set(home.columns)), _row_profile(open_, "open_listings")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ratio = F.when(F.col("rows") > 0, F.round(F.col("nulls") / F.col("rows"), 4)).otherwise(F.lit(0.0))
    return out.select("table_name", "column_name", "dtype", F.col("rows").cast("long"),
                      F.col("nulls").cast("long"), ratio.cast("double").alias("null_ratio"),
                      F.col("distinct").cast("long"), "mode", F.col("mode_count").cast("long"), "in_other")


# ---------------------------------------------------------------------------
# Approximate group quantiles


def approx_city_price_quantiles(spark: SparkSession, base_dir: str, probs: tuple[float, ...] = (0.1, 0.5, 0.9),
                                accuracy: int = 1000) -> DataFrame:
    """Approximate price percentiles per city with an exact listing count.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side and merged after the shuffle, so a city holding a tenth of all
    listings costs one small summary per task rather than its raw prices.
    The rank error is at most n / ``accuracy`` (0.1% by default), and every
    returned value is a price that occurs in the group.
    """
    df = distinct_listings(spark, base_dir, ["addr1_1", "addr1_2", "money_room"])
    q = F.percentile_approx("money_room", list(probs), accuracy)
    out = df.groupBy("addr1_1", "addr1_2").agg(F.count("*").alias("n"), q.alias("_q"))
    names = [f"p{round(p * 100)}" for p in probs]
    return out.select("addr1_1", "addr1_2", "n",
                      *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(names)])

# ---------------------------------------------------------------------------
# Numeric columns

NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")
NUMERIC_SUMMARY = ("table_name string, column_name string, count bigint, nulls bigint, mean double, std double, min double, "
                   "p25 double, p50 double, p75 double, max double")


def numeric_summary(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = ("home_listings", "open_listings")) -> DataFrame:
    """Count, nulls, mean, deviation, minimum, exact quartiles and maximum of every numeric column, over all stored rows.

    A column without values, or of an empty table, has its row too.
    """
    rows = []
    for table in tables:
        df = read_table(spark, base_dir, table)
        for s in column_statistics(df, [c for c, t in df.dtypes if t in NUMERIC], [0.25, 0.5, 0.75]):
            rows.append((table, s["column"], s["count"], s["nulls"], s["mean"], s["std"], s["min"], *s["values"], s["max"]))
    return spark.createDataFrame(rows, NUMERIC_SUMMARY)


def numeric_summary_sql(columns: dict[str, list[str]]) -> str:
    """SQL for the same figures, given the numeric columns of each table."""
    value = lambda p: f"list_sort(list(v))[1 + floor((count(v) - 1) * {p} + 0.5)::INT]"
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(v) AS count, count(*) - count(v) AS nulls, avg(v) AS mean, stddev_samp(v) AS std, "
        f"min(v) AS min, {value(0.25)} AS p25, {value(0.5)} AS p50, {value(0.75)} AS p75, max(v) AS max "
        f"FROM (SELECT CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM {table})" for table, names in columns.items() for c in names)
