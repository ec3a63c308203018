"""Category encoders, group statistics, binning and scaling over the listing tables.

Every job fits on distinct priced listings and outputs one row per distinct
priced listing (split 'train', row_id = listing_id) and per open listing
(split 'test', row_id = id). Label-derived values of a training row come only
from the other folds (fold = seeded hash of listing_id mod 5).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.columns import md5_bucket, post_full
from parcelwise.operators import encoders as E
from parcelwise.operators.stats import exact_percentiles
from parcelwise.operators.binning import count_thresholds_le, fit_group_thresholds, percentile_thresholds
from parcelwise.sources.tables import distinct_listings, listing_splits

OUT = ["split", "row_id"]

# DuckDB text of the seeded fold, shared by the SQL below.
FOLD_SQL = ("CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8)) AS BIGINT) "
            "% 5 AS INTEGER)")


def _stack_sql(cols: str) -> str:
    """Distinct priced listings (with fold and label) and open listings, as views t and o."""
    return (f"t AS (SELECT DISTINCT listing_id AS row_id, {FOLD_SQL} AS fold, CAST(money_room AS DOUBLE) AS y, "
            f"{cols} FROM home_listings),\n"
            f"o AS (SELECT id AS row_id, {cols} FROM open_listings)")


# ---------------------------------------------------------------------------
# Codes and counts


def label_encode(spark: SparkSession, base_dir: str, column: str = "eki_name1") -> DataFrame:
    """Codes in order of first appearance among priced listings."""
    df = listing_splits(spark, base_dir, [column], k=None)
    return E.label_encode_first_seen(df, column).select(*OUT, "code")


LABEL_ENCODE_SQL = f"""
WITH {_stack_sql('eki_name1')},
d AS (SELECT eki_name1, min(row_id) AS f FROM t GROUP BY 1),
c AS (SELECT eki_name1, CAST(row_number() OVER (ORDER BY f) AS INTEGER) AS code FROM d),
a AS (SELECT 'train' AS split, row_id, eki_name1 FROM t UNION ALL SELECT 'test', row_id, eki_name1 FROM o)
SELECT a.split, a.row_id, CAST(coalesce(c.code, CASE WHEN a.eki_name1 IS NULL THEN -2 ELSE -1 END) AS INTEGER) AS code
FROM a LEFT JOIN c ON a.eki_name1 IS NOT DISTINCT FROM c.eki_name1
"""


def label_encode_sorted(spark: SparkSession, base_dir: str, column: str = "rosen_name1") -> DataFrame:
    """Codes in sorted order of values, null as its own value, unseen -1."""
    df = listing_splits(spark, base_dir, [column], k=None)
    return E.label_encode_sorted(df, column).select(*OUT, "code")


LABEL_ENCODE_SORTED_SQL = f"""
WITH {_stack_sql('rosen_name1')},
d AS (SELECT DISTINCT coalesce(rosen_name1, '__NULL__') AS v FROM t),
c AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE "binary") - 1 AS INTEGER) AS code FROM d),
a AS (SELECT 'train' AS split, row_id, coalesce(rosen_name1, '__NULL__') AS v FROM t
      UNION ALL SELECT 'test', row_id, coalesce(rosen_name1, '__NULL__') FROM o)
SELECT a.split, a.row_id, CAST(coalesce(c.code, -1) AS INTEGER) AS code FROM a LEFT JOIN c ON a.v = c.v
"""


def count_encode(spark: SparkSession, base_dir: str, column: str = "eki_name1") -> DataFrame:
    """Count and share of each value among priced listings; null is a value; unseen 0."""
    df = listing_splits(spark, base_dir, [column], k=None)
    return E.count_encode(df, column).select(*OUT, "cnt", "share")


COUNT_ENCODE_SQL = f"""
WITH {_stack_sql('eki_name1')},
c AS (SELECT eki_name1, count(*) AS cnt FROM t GROUP BY 1),
n AS (SELECT count(*) AS n FROM t),
a AS (SELECT 'train' AS split, row_id, eki_name1 FROM t UNION ALL SELECT 'test', row_id, eki_name1 FROM o)
SELECT a.split, a.row_id, coalesce(c.cnt, 0) AS cnt, coalesce(c.cnt, 0) * 1.0 / n.n AS share
FROM a LEFT JOIN c ON a.eki_name1 IS NOT DISTINCT FROM c.eki_name1, n
"""


def top_n_encode(spark: SparkSession, base_dir: str, column: str = "eki_name1", n: int = 10) -> DataFrame:
    """Keep the n most frequent values; everything else becomes 'other' (code 0)."""
    df = listing_splits(spark, base_dir, [column], k=None)
    return E.top_n_encode(df, column, n).select(*OUT, "top_value", "code")


TOP_N_ENCODE_SQL = f"""
WITH {_stack_sql('eki_name1')},
c AS (SELECT eki_name1, count(*) AS n FROM t WHERE eki_name1 IS NOT NULL GROUP BY 1),
k AS (SELECT eki_name1, CAST(row_number() OVER (ORDER BY n DESC, eki_name1 COLLATE "binary") AS INTEGER) AS code
      FROM c ORDER BY n DESC, eki_name1 COLLATE "binary" LIMIT 10),
a AS (SELECT 'train' AS split, row_id, eki_name1 FROM t UNION ALL SELECT 'test', row_id, eki_name1 FROM o)
SELECT a.split, a.row_id, coalesce(k.eki_name1, 'other') AS top_value, CAST(coalesce(k.code, 0) AS INTEGER) AS code
FROM a LEFT JOIN k ON a.eki_name1 = k.eki_name1
"""


def one_hot_encode(spark: SparkSession, base_dir: str, column: str = "madori_kind_all",
                   min_count: int = 0) -> DataFrame:
    """One 0/1 row per vocabulary value for every listing (values seen > min_count times)."""
    df = listing_splits(spark, base_dir, [column], k=None)
    vocab = E.one_hot_vocabulary(df, column, min_count)
    return E.one_hot_long(df, column, vocab).select(*OUT, "value", "flag")


ONE_HOT_ENCODE_SQL = f"""
WITH {_stack_sql('madori_kind_all')},
v AS (SELECT madori_kind_all AS value FROM t WHERE madori_kind_all IS NOT NULL GROUP BY 1 HAVING count(*) > 0),
a AS (SELECT 'train' AS split, row_id, madori_kind_all FROM t UNION ALL SELECT 'test', row_id, madori_kind_all FROM o)
SELECT a.split, a.row_id, v.value, CAST(CASE WHEN a.madori_kind_all = v.value THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM a CROSS JOIN v
"""


def hash_encode(spark: SparkSession, base_dir: str, column: str = "eki_name1", n: int = 32) -> DataFrame:
    """Portable hash bucket of a category (MD5 of its UTF-8 text mod n); null gives -1."""
    df = listing_splits(spark, base_dir, [column], k=None)
    return df.select(*OUT, md5_bucket(column, n).alias("bucket"))


HASH_ENCODE_SQL = f"""
WITH {_stack_sql('eki_name1')},
a AS (SELECT 'train' AS split, row_id, eki_name1 FROM t UNION ALL SELECT 'test', row_id, eki_name1 FROM o)
SELECT split, row_id, CAST(CASE WHEN eki_name1 IS NULL THEN -1 ELSE
  CAST(concat('0x', substr(md5(eki_name1), 1, 8)) AS BIGINT) % 32 END AS INTEGER) AS bucket FROM a
"""


def category_nunique(spark: SparkSession, base_dir: str, station: str = "eki_name1",
                     line: str = "rosen_name1") -> DataFrame:
    """Distinct lines per station and distinct stations per line, learned on priced listings."""
    df = listing_splits(spark, base_dir, [station, line], k=None)
    df = E.distinct_count_per_group(df, station, line, "n_lines_per_station")
    df = E.distinct_count_per_group(df, line, station, "n_stations_per_line")
    return df.select(*OUT, "n_lines_per_station", "n_stations_per_line")


CATEGORY_NUNIQUE_SQL = f"""
WITH {_stack_sql('eki_name1, rosen_name1')},
s AS (SELECT eki_name1, count(DISTINCT rosen_name1) AS n FROM t WHERE eki_name1 IS NOT NULL GROUP BY 1),
l AS (SELECT rosen_name1, count(DISTINCT eki_name1) AS n FROM t WHERE rosen_name1 IS NOT NULL GROUP BY 1),
a AS (SELECT 'train' AS split, row_id, eki_name1, rosen_name1 FROM t
      UNION ALL SELECT 'test', row_id, eki_name1, rosen_name1 FROM o)
SELECT a.split, a.row_id, coalesce(s.n, 0) AS n_lines_per_station, coalesce(l.n, 0) AS n_stations_per_line
FROM a LEFT JOIN s ON a.eki_name1 = s.eki_name1 LEFT JOIN l ON a.rosen_name1 = l.rosen_name1
"""

# ---------------------------------------------------------------------------
# Target encoders


def target_encode_oof(spark: SparkSession, base_dir: str, column: str = "eki_name1", k: int = 5) -> DataFrame:
    """OOF mean price per category; open listings use all priced listings."""
    df = listing_splits(spark, base_dir, [column], k=k)
    return E.oof_mean(df, [column], "y", k).select(*OUT, "fold", "te")


def _te_sql(match: str, select: str = "te") -> str:
    return f"""
a AS (SELECT 'train' AS split, row_id, fold, eki_name1 FROM t
      UNION ALL SELECT 'test', row_id, CAST(NULL AS INTEGER), eki_name1 FROM o),
d AS (SELECT a.split, a.row_id, a.fold, a.eki_name1, t.y, t.eki_name1 AS de FROM a JOIN t
      ON a.fold IS NULL OR t.fold <> a.fold),
m AS (SELECT split, row_id, fold, {match} FROM d GROUP BY split, row_id, fold)
"""


TARGET_ENCODE_OOF_SQL = f"""
WITH {_stack_sql('eki_name1')},
{_te_sql("avg(y) FILTER (WHERE de = eki_name1) AS km, avg(y) AS gm").strip()}
SELECT split, row_id, fold, coalesce(km, gm) AS te FROM m
"""


def target_encode_smoothed(spark: SparkSession, base_dir: str, column: str = "eki_name1",
                           alpha: float = 10.0, k: int = 5) -> DataFrame:
    """OOF mean shrunk to the donors' overall mean: (n * mean + alpha * overall) / (n + alpha)."""
    df = listing_splits(spark, base_dir, [column], k=k)
    gsum, gcnt = E.global_donors(df, "y", k)
    j = E.oof_level(df, [column], "y", k, "_l")
    overall = F.try_divide(gsum, gcnt.cast("double"))
    te = F.when(F.col("_l_cnt") > 0, (F.col("_l_sum") + F.lit(alpha) * overall) / (F.col("_l_cnt") + F.lit(alpha)))
    return j.select(*OUT, F.coalesce(te, overall).alias("te"))


TARGET_ENCODE_SMOOTHED_SQL = f"""
WITH {_stack_sql('eki_name1')},
{_te_sql("sum(y) FILTER (WHERE de = eki_name1) AS ks, count(*) FILTER (WHERE de = eki_name1) AS kn, avg(y) AS gm").strip()}
SELECT split, row_id, CASE WHEN kn > 0 THEN (ks + 10.0 * gm) / (kn + 10.0) ELSE gm END AS te FROM m
"""


def target_encode_median(spark: SparkSession, base_dir: str, column: str = "eki_name1", k: int = 5) -> DataFrame:
    """OOF median price per category, falling back to the donors' mean."""
    df = listing_splits(spark, base_dir, [column], k=k)
    return E.oof_median(df, [column], "y", k).select(*OUT, "fold", "te")


TARGET_ENCODE_MEDIAN_SQL = f"""
WITH {_stack_sql('eki_name1')},
{_te_sql("quantile_cont(y, 0.5) FILTER (WHERE de = eki_name1) AS km, avg(y) AS gm").strip()}
SELECT split, row_id, fold, coalesce(km, gm) AS te FROM m
"""

HIERARCHY_LEVELS = [["addr1_1", "addr1_2", "eki_name1"], ["addr1_1", "addr1_2"], ["addr1_1"]]


def target_encode_hierarchical(spark: SparkSession, base_dir: str, levels: list[list[str]] | None = None,
                               min_samples: int = 1, k: int = 5) -> DataFrame:
    """OOF mean over ordered composite keys; the first complete, supported level wins."""
    levels = levels or HIERARCHY_LEVELS
    cols = sorted({c for lv in levels for c in lv})
    df = listing_splits(spark, base_dir, cols, k=k)
    return E.oof_hierarchical(df, levels, "y", k, min_samples).select(*OUT, "te", "level")


TARGET_ENCODE_HIERARCHICAL_SQL = f"""
WITH {_stack_sql('addr1_1, addr1_2, eki_name1')},
a AS (SELECT 'train' AS split, row_id, fold, addr1_1, addr1_2, eki_name1 FROM t
      UNION ALL SELECT 'test', row_id, CAST(NULL AS INTEGER), addr1_1, addr1_2, eki_name1 FROM o),
d AS (SELECT a.*, t.y, t.addr1_1 AS d1, t.addr1_2 AS d2, t.eki_name1 AS d3 FROM a JOIN t
      ON a.fold IS NULL OR t.fold <> a.fold),
m AS (SELECT split, row_id,
        avg(y) FILTER (WHERE d1 = addr1_1 AND d2 = addr1_2 AND d3 = eki_name1) AS m1,
        avg(y) FILTER (WHERE d1 = addr1_1 AND d2 = addr1_2) AS m2,
        avg(y) FILTER (WHERE d1 = addr1_1) AS m3, avg(y) AS gm FROM d GROUP BY split, row_id)
SELECT split, row_id, coalesce(m1, m2, m3, gm) AS te,
  CAST(CASE WHEN m1 IS NOT NULL THEN 1 WHEN m2 IS NOT NULL THEN 2 WHEN m3 IS NOT NULL THEN 3 ELSE 0 END AS INTEGER)
    AS level
FROM m
"""


def target_encode_crossed(spark: SparkSession, base_dir: str, primary: str = "addr1_1",
                          attributes: tuple[str, ...] = ("bukken_type", "madori_kind_all"), k: int = 5) -> DataFrame:
    """OOF mean per (primary, attribute), then per primary, then overall - all out of fold."""
    df = listing_splits(spark, base_dir, [primary, *attributes], k=k)
    for a in attributes:
        df = E.oof_hierarchical(df, [[primary, a], [primary]], "y", k, 1, out=f"te_{a}", level_out=None)
    return df.select(*OUT, *[f"te_{a}" for a in attributes])


TARGET_ENCODE_CROSSED_SQL = f"""
WITH {_stack_sql('addr1_1, bukken_type, madori_kind_all')},
a AS (SELECT 'train' AS split, row_id, fold, addr1_1, bukken_type, madori_kind_all FROM t
      UNION ALL SELECT 'test', row_id, CAST(NULL AS INTEGER), addr1_1, bukken_type, madori_kind_all FROM o),
d AS (SELECT a.*, t.y, t.addr1_1 AS d1, t.bukken_type AS db, t.madori_kind_all AS dm FROM a JOIN t
      ON a.fold IS NULL OR t.fold <> a.fold),
m AS (SELECT split, row_id,
        avg(y) FILTER (WHERE d1 = addr1_1 AND db = bukken_type) AS mb,
        avg(y) FILTER (WHERE d1 = addr1_1 AND dm = madori_kind_all) AS mm,
        avg(y) FILTER (WHERE d1 = addr1_1) AS mp, avg(y) AS gm FROM d GROUP BY split, row_id)
SELECT split, row_id, coalesce(mb, mp, gm) AS te_bukken_type, coalesce(mm, mp, gm) AS te_madori_kind_all FROM m
"""


def target_encode_min_support(spark: SparkSession, base_dir: str, min_count: int = 30, k: int = 5) -> DataFrame:
    """OOF means for a coarse and a fine postal key; rare fine keys take the coarse value."""
    df = listing_splits(spark, base_dir, ["post1", "post2"], k=k).withColumn("post_full", post_full())
    df = E.oof_mean(df, ["post1"], "y", k, out="te_coarse")
    df = E.oof_mean(df, ["post_full"], "y", k, out="te_fine")
    if min_count > 0:
        df = E.count_encode(df, "post_full", out="_fine_n", share=None)
        df = df.withColumn("te_fine", F.when(F.col("_fine_n") < min_count, F.col("te_coarse"))
                           .otherwise(F.col("te_fine")))
    return df.select(*OUT, "te_coarse", "te_fine")


TARGET_ENCODE_MIN_SUPPORT_SQL = f"""
WITH t AS (SELECT DISTINCT listing_id AS row_id, {FOLD_SQL} AS fold, CAST(money_room AS DOUBLE) AS y, post1,
                  coalesce(CAST(post1 AS VARCHAR), '') || coalesce(CAST(post2 AS VARCHAR), '') AS pf FROM home_listings),
o AS (SELECT id AS row_id, post1, coalesce(CAST(post1 AS VARCHAR), '') || coalesce(CAST(post2 AS VARCHAR), '') AS pf
      FROM open_listings),
a AS (SELECT 'train' AS split, row_id, fold, post1, pf FROM t
      UNION ALL SELECT 'test', row_id, CAST(NULL AS INTEGER), post1, pf FROM o),
d AS (SELECT a.*, t.y, t.post1 AS d1, t.pf AS dp FROM a JOIN t ON a.fold IS NULL OR t.fold <> a.fold),
m AS (SELECT split, row_id, pf, avg(y) FILTER (WHERE d1 = post1) AS mc, avg(y) FILTER (WHERE dp = pf) AS mf,
             avg(y) AS gm FROM d GROUP BY split, row_id, pf),
n AS (SELECT pf, count(*) AS n FROM t GROUP BY pf)
SELECT m.split, m.row_id, coalesce(mc, gm) AS te_coarse,
       CASE WHEN coalesce(n.n, 0) < 30 THEN coalesce(mc, gm) ELSE coalesce(mf, gm) END AS te_fine
FROM m LEFT JOIN n ON m.pf = n.pf
"""


def target_encode_leave_one_out(spark: SparkSession, base_dir: str, column: str = "eki_name1") -> DataFrame:
    """Mean price of the other listings with the same station, the listing itself left out."""
    df = distinct_listings(spark, base_dir, [column, "money_room"]).withColumn(
        "y", F.col("money_room").cast("double"))
    return E.leave_one_out_mean(df, column, "y").select("listing_id", "te")


TARGET_ENCODE_LEAVE_ONE_OUT_SQL = """
WITH l AS (SELECT DISTINCT listing_id, eki_name1, CAST(money_room AS DOUBLE) AS y FROM home_listings),
s AS (SELECT eki_name1, sum(y) AS s, count(*) AS c FROM l WHERE eki_name1 IS NOT NULL GROUP BY 1)
SELECT l.listing_id, CASE WHEN s.c > 1 THEN (s.s - l.y) / (s.c - 1) END AS te FROM l LEFT JOIN s USING (eki_name1)
"""

# ---------------------------------------------------------------------------
# Group statistics

CITY = ["addr1_1", "addr1_2"]


def group_stats_features(spark: SparkSession, base_dir: str, keys: list[str] | None = None,
                         value: str = "house_area") -> DataFrame:
    """Per-city statistics of floor area with whole-table fallback."""
    keys = keys or CITY
    df = listing_splits(spark, base_dir, [*keys, value], k=None)
    out = E.group_stats(df, keys, value)
    return out.select(*OUT, *[f"g_{s}" for s in E.GROUP_STATS])


def _group_stats_sql():
    return f"""
WITH {_stack_sql('addr1_1, addr1_2, house_area')},
g AS (SELECT avg(house_area) AS mean, stddev_samp(house_area) AS std, min(house_area) AS min, max(house_area) AS max,
             quantile_cont(house_area, 0.5) AS median, sum(house_area) AS sum FROM t),
p AS (SELECT addr1_1, addr1_2, avg(house_area) AS mean, stddev_samp(house_area) AS std, min(house_area) AS min,
             max(house_area) AS max, quantile_cont(house_area, 0.5) AS median, sum(house_area) AS sum
      FROM t WHERE addr1_1 IS NOT NULL AND addr1_2 IS NOT NULL GROUP BY 1, 2),
a AS (SELECT 'train' AS split, row_id, addr1_1, addr1_2, house_area FROM t
      UNION ALL SELECT 'test', row_id, addr1_1, addr1_2, house_area FROM o),
s AS (SELECT a.split, a.row_id, a.house_area, coalesce(p.mean, g.mean) AS g_mean, coalesce(p.std, g.std) AS g_std,
        CAST(coalesce(p.min, g.min) AS DOUBLE) AS g_min, CAST(coalesce(p.max, g.max) AS DOUBLE) AS g_max,
        CAST(coalesce(p.median, g.median) AS DOUBLE) AS g_median, CAST(coalesce(p.sum, g.sum) AS DOUBLE) AS g_sum
      FROM a LEFT JOIN p ON a.addr1_1 = p.addr1_1 AND a.addr1_2 = p.addr1_2, g)"""


GROUP_STATS_FEATURES_SQL = _group_stats_sql() + """
SELECT split, row_id, g_mean, g_std, g_min, g_max, g_median, g_sum FROM s
"""


def group_relative_features(spark: SparkSession, base_dir: str, keys: list[str] | None = None,
                            value: str = "house_area") -> DataFrame:
    """Floor area relative to its city's mean, minimum and maximum: ratio and difference."""
    keys = keys or CITY
    df = listing_splits(spark, base_dir, [*keys, value], k=None)
    out = E.group_stats(df, keys, value, stats=("mean", "min", "max"))
    v = F.col(value)
    cols = []
    for s in ("mean", "min", "max"):
        g = F.col(f"g_{s}")
        cols += [F.when(g != 0, v / g).alias(f"ratio_{s}"), (v - g).alias(f"diff_{s}")]
    return out.select(*OUT, *cols)


GROUP_RELATIVE_FEATURES_SQL = _group_stats_sql() + """
SELECT split, row_id,
  CASE WHEN g_mean <> 0 THEN house_area / g_mean END AS ratio_mean, house_area - g_mean AS diff_mean,
  CASE WHEN g_min <> 0 THEN house_area / g_min END AS ratio_min, house_area - g_min AS diff_min,
  CASE WHEN g_max <> 0 THEN house_area / g_max END AS ratio_max, house_area - g_max AS diff_max
FROM s
"""


def group_ratio_oof(spark: SparkSession, base_dir: str, keys: list[str] | None = None,
                    value: str = "house_area", k: int = 5) -> DataFrame:
    """Floor area over the OOF mean floor area of the listing's city."""
    keys = keys or CITY
    df = listing_splits(spark, base_dir, [*keys, value], k=k)
    out = E.oof_mean(df, keys, value, k, out="group_mean")
    v, m = F.col(value), F.col("group_mean")
    return out.select(*OUT, "group_mean", F.when(v.isNotNull() & (m > 0), v / m).alias("ratio"))


GROUP_RATIO_OOF_SQL = f"""
WITH {_stack_sql('addr1_1, addr1_2, house_area')},
a AS (SELECT 'train' AS split, row_id, fold, addr1_1, addr1_2, house_area FROM t
      UNION ALL SELECT 'test', row_id, CAST(NULL AS INTEGER), addr1_1, addr1_2, house_area FROM o),
d AS (SELECT a.*, t.house_area AS dv, t.addr1_1 AS d1, t.addr1_2 AS d2 FROM a JOIN t
      ON a.fold IS NULL OR t.fold <> a.fold),
m AS (SELECT split, row_id, any_value(house_area) AS v,
        coalesce(avg(dv) FILTER (WHERE d1 = addr1_1 AND d2 = addr1_2), avg(dv)) AS gm FROM d GROUP BY split, row_id)
SELECT split, row_id, gm AS group_mean, CASE WHEN v IS NOT NULL AND gm > 0 THEN v / gm END AS ratio FROM m
"""

# ---------------------------------------------------------------------------
# Binning and scaling


def percentile_bin(spark: SparkSession, base_dir: str, column: str = "house_area",
                   percentiles: tuple[float, ...] = (10, 25, 50, 75, 90)) -> DataFrame:
    """Bin = number of training percentile thresholds <= value (duplicates kept); null -1."""
    df = listing_splits(spark, base_dir, [column], k=None)
    th = percentile_thresholds(df.where(E.is_train()), column, percentiles)
    return df.select(*OUT, count_thresholds_le(F.col(column), F.array(*[F.lit(t) for t in th])).alias("bin"))


PERCENTILE_BIN_SQL = f"""
WITH {_stack_sql('house_area')},
q AS (SELECT quantile_cont(house_area, [0.1, 0.25, 0.5, 0.75, 0.9]) AS th FROM t),
a AS (SELECT 'train' AS split, row_id, house_area FROM t UNION ALL SELECT 'test', row_id, house_area FROM o)
SELECT split, row_id, CAST(CASE WHEN house_area IS NULL THEN -1
  ELSE len(list_filter(th, lambda x: x <= house_area)) END AS INTEGER) AS bin FROM a, q
"""


def group_percentile_bin(spark: SparkSession, base_dir: str, column: str = "house_area", group: str = "addr1_1",
                         percentiles: tuple[float, ...] = (25, 50, 75), min_samples: int = 10) -> DataFrame:
    """Percentile bins within each group; small, unseen or null groups use global thresholds."""
    df = listing_splits(spark, base_dir, [column, group], k=None)
    glob, per = fit_group_thresholds(df.where(E.is_train()), column, group, percentiles, min_samples)
    j = E.attach(df, per, [group])
    th = F.coalesce(F.col("_th"), F.array(*[F.lit(t) for t in glob]))
    return j.select(*OUT, count_thresholds_le(F.col(column), th).alias("bin"))


GROUP_PERCENTILE_BIN_SQL = f"""
WITH {_stack_sql('house_area, addr1_1')},
g AS (SELECT quantile_cont(house_area, [0.25, 0.5, 0.75]) AS th FROM t),
p AS (SELECT addr1_1, quantile_cont(house_area, [0.25, 0.5, 0.75]) AS th FROM t WHERE addr1_1 IS NOT NULL
      GROUP BY 1 HAVING count(house_area) >= 10),
a AS (SELECT 'train' AS split, row_id, house_area, addr1_1 FROM t UNION ALL SELECT 'test', row_id, house_area, addr1_1 FROM o)
SELECT a.split, a.row_id, CAST(CASE WHEN a.house_area IS NULL THEN -1
  ELSE len(list_filter(coalesce(p.th, g.th), lambda x: x <= a.house_area)) END AS INTEGER) AS bin
FROM a LEFT JOIN p ON a.addr1_1 = p.addr1_1, g
"""


def density_features(spark: SparkSession, base_dir: str,
                     percentiles: tuple[float, ...] = (10, 30, 70), k: int = 5) -> DataFrame:
    """Postal-area listing count, its bin at row percentiles, and the OOF mean price of the bin."""
    df = listing_splits(spark, base_dir, ["post1", "post2"], k=k).withColumn("post_full", post_full())
    df = E.count_encode(df, "post_full", out="cnt", share=None)
    th = percentile_thresholds(df.where(E.is_train()), "cnt", percentiles)
    df = df.withColumn("bin", count_thresholds_le(F.col("cnt"), F.array(*[F.lit(t) for t in th])))
    df = E.oof_mean(df, ["bin"], "y", k)
    return df.select(*OUT, "cnt", "bin", "te")


DENSITY_FEATURES_SQL = f"""
WITH t0 AS (SELECT DISTINCT listing_id AS row_id, {FOLD_SQL} AS fold, CAST(money_room AS DOUBLE) AS y,
                   coalesce(CAST(post1 AS VARCHAR), '') || coalesce(CAST(post2 AS VARCHAR), '') AS pf FROM home_listings),
c AS (SELECT pf, count(*) AS cnt FROM t0 GROUP BY pf),
t1 AS (SELECT t0.*, c.cnt FROM t0 JOIN c USING (pf)),
q AS (SELECT quantile_cont(cnt, [0.1, 0.3, 0.7]) AS th FROM t1),
t AS (SELECT t1.*, CAST(len(list_filter(th, lambda x: x <= cnt)) AS INTEGER) AS bin FROM t1, q),
o AS (SELECT id AS row_id, coalesce(c.cnt, 0) AS cnt,
             CAST(len(list_filter(th, lambda x: x <= coalesce(c.cnt, 0))) AS INTEGER) AS bin
      FROM open_listings l LEFT JOIN c ON c.pf = coalesce(CAST(l.post1 AS VARCHAR), '') || coalesce(CAST(l.post2 AS VARCHAR), ''), q),
a AS (SELECT 'train' AS split, row_id, fold, cnt, bin FROM t UNION ALL SELECT 'test', row_id, NULL, cnt, bin FROM o),
d AS (SELECT a.*, t.y, t.bin AS db FROM a JOIN t ON a.fold IS NULL OR t.fold <> a.fold)
SELECT split, row_id, any_value(cnt) AS cnt, any_value(bin) AS bin,
       coalesce(avg(y) FILTER (WHERE db = bin), avg(y)) AS te FROM d GROUP BY split, row_id
"""

SCALE_COLUMNS = ["house_area", "land_area_all", "walk_distance1"]


def impute_standardize(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Training-mean fill and z-score with the training mean and population std."""
    columns = columns or SCALE_COLUMNS
    df = listing_splits(spark, base_dir, columns, k=None)
    fitted = E.fit_mean_std(df, columns)
    z = E.standardized(columns, fitted)
    return df.select(*OUT, *[z[c].alias(f"{c}_z") for c in columns])


IMPUTE_STANDARDIZE_SQL = f"""
WITH {_stack_sql('house_area, land_area_all, walk_distance1')},
s AS (SELECT avg(house_area) AS m1, coalesce(nullif(stddev_pop(house_area), 0), 1) AS s1,
             avg(land_area_all) AS m2, coalesce(nullif(stddev_pop(land_area_all), 0), 1) AS s2,
             avg(walk_distance1) AS m3, coalesce(nullif(stddev_pop(walk_distance1), 0), 1) AS s3 FROM t),
a AS (SELECT 'train' AS split, row_id, house_area, land_area_all, walk_distance1 FROM t
      UNION ALL SELECT 'test', row_id, house_area, land_area_all, walk_distance1 FROM o)
SELECT split, row_id, (coalesce(house_area, m1) - m1) / s1 AS house_area_z,
       (coalesce(land_area_all, m2) - m2) / s2 AS land_area_all_z,
       (coalesce(walk_distance1, m3) - m3) / s3 AS walk_distance1_z FROM a, s
"""


def clip_scale_fill(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                    factor: float = 1.5) -> DataFrame:
    """IQR-fence clipping, min-max scaling and clipped-mean fill fitted on priced listings."""
    columns = columns or ["house_area", "walk_distance1"]
    df = listing_splits(spark, base_dir, columns, k=None)
    train = df.where(E.is_train())
    fences = {}
    for c in columns:
        row = exact_percentiles(train.select(F.col(c).cast("double").alias("_v")), "_v", [0.25, 0.75]).first()
        q1, q3 = (row["q0"], row["q1"]) if row else (None, None)
        if q1 is None:
            fences[c] = (0.0, 0.0)
        else:
            fences[c] = (q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))

    def clip(c):
        lo, hi = fences[c]
        v = F.col(c).cast("double")
        return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)

    means = train.agg(*[F.avg(clip(c)).alias(c) for c in columns]).first()
    outs = []
    for c in columns:
        lo, hi = fences[c]
        v = F.coalesce(clip(c), F.lit(means[c]))
        outs.append((((v - F.lit(lo)) / F.lit(hi - lo)) if hi != lo else F.lit(0.0)).alias(f"{c}_scaled"))
    return df.select(*OUT, *outs)


CLIP_SCALE_FILL_SQL = f"""
WITH {_stack_sql('house_area, walk_distance1')},
q AS (SELECT quantile_cont(house_area, 0.25) AS a1, quantile_cont(house_area, 0.75) AS a3,
             quantile_cont(walk_distance1, 0.25) AS w1, quantile_cont(walk_distance1, 0.75) AS w3 FROM t),
f AS (SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS ahi,
             w1 - 1.5 * (w3 - w1) AS wlo, w3 + 1.5 * (w3 - w1) AS whi FROM q),
m AS (SELECT avg(CASE WHEN house_area < alo THEN alo WHEN house_area > ahi THEN ahi ELSE house_area END) AS am,
             avg(CASE WHEN walk_distance1 < wlo THEN wlo WHEN walk_distance1 > whi THEN whi ELSE walk_distance1 END) AS wm
      FROM t, f),
a AS (SELECT 'train' AS split, row_id, house_area, walk_distance1 FROM t
      UNION ALL SELECT 'test', row_id, house_area, walk_distance1 FROM o),
c AS (SELECT a.*, CASE WHEN house_area IS NULL THEN am WHEN house_area < alo THEN alo WHEN house_area > ahi THEN ahi
                   ELSE house_area END AS ha,
              CASE WHEN walk_distance1 IS NULL THEN wm WHEN walk_distance1 < wlo THEN wlo WHEN walk_distance1 > whi THEN whi
                   ELSE walk_distance1 END AS wd, alo, ahi, wlo, whi FROM a, f, m)
SELECT split, row_id, CASE WHEN ahi = alo THEN 0.0 ELSE (ha - alo) / (ahi - alo) END AS house_area_scaled,
  CASE WHEN whi = wlo THEN 0.0 ELSE (wd - wlo) / (whi - wlo) END AS walk_distance1_scaled
FROM c
"""
