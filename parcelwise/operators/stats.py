"""Aggregate building blocks: exact order statistics, guarded correlation, lookups.

Order statistics use Spark's exact ``percentile`` / ``percentile_disc``
aggregates. Both combine partial buffers map-side, and a buffer holds one
entry per distinct value, so a hot group costs memory in proportion to its
distinct values rather than its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.session import stage_table


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Rows of a lookup table that Spark may broadcast: a few MB on the driver and in each executor.
BROADCAST_ROWS = 20_000


def shuffled_if_long(table: DataFrame) -> DataFrame:
    """A stored lookup table, to be joined. Beyond ``BROADCAST_ROWS`` rows it is always shuffled.

    Its files are compressed, and Spark, which judges by them, would hold several
    such tables in the driver's memory at once.
    """
    return table.hint("merge") if table.count() > BROADCAST_ROWS else table


def lookup(state: DataFrame) -> DataFrame:
    """Materialise a fitted lookup table.

    The table is written once to the shared checkpoint folder. That computes it
    once, survives lost executors, and replaces its lineage by a plain scan, so
    attaching many fitted tables to one frame grows that frame's plan by one
    join each instead of doubling it.
    """
    return shuffled_if_long(stage_table(state, "state"))


def guarded_corr(a, b) -> Column:
    """Pearson r over rows where both sides are non-null; 0 when undefined.

    Undefined means fewer than two complete rows or a constant side among
    them. Written with population moments and ``try_divide`` so a constant
    column never raises under ANSI mode.
    """
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    sa = F.stddev_pop(F.when(both, a))
    sb = F.stddev_pop(F.when(both, b))
    r = F.try_divide(F.covar_pop(a, b), F.when((sa > 0) & (sb > 0), sa * sb))
    n = F.count(F.when(both, F.lit(1)))
    return F.when(n >= 2, F.coalesce(r, F.lit(0.0))).otherwise(F.lit(0.0))


# Below this share of a column's variance, sums of squares are too coarse and a pair is taken by itself.
NARROW = 1e-6


def correlation_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """``guarded_corr`` of every pair of numeric columns, from matrix products of blocks of rows.

    Each task adds up the products of its standardised rows, so the work per row is a few multiplications for each pair,
    and what leaves a task is one small matrix.
    """
    d = len(columns)
    df = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)) for c in df.columns]
    row = df.agg(*[F.avg(c) for c in finite], *[F.stddev_pop(c) for c in finite]).first()
    mean, std = np.array([v or 0.0 for v in row], dtype=float).reshape(2, d)
    scale = np.where(std > 0, std, 1.0)

    def products(batches):
        total = np.zeros((d, 5, d))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            present = ~np.column_stack([c.is_null().to_numpy(zero_copy_only=False) for c in batch.columns])
            usable = np.isfinite(x)
            x = np.where(usable, (np.where(usable, x, 0.0) - mean) / scale, 0.0)
            there, odd = present.astype(float), (present & ~usable).astype(float)
            for i, (a, b) in enumerate(((there, there), (x, there), (x * x, there), (x, x), (odd, there))):
                total[:, i] += a.T @ b
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(d), pa.int32()), "sums": pa.array(total.reshape(d, -1).tolist(), pa.list_(pa.float64()))})

    sums = (df.mapInArrow(products, "i int, sums array<double>").select("i", F.posexplode("sums").alias("j", "v"))
            .groupBy("i", "j").agg(F.sum("v").alias("v")).collect())
    total = np.zeros((d, 5 * d))
    for i, j, v in sums:
        total[i, j] = v
    n, x, xx, xy, odd = total.reshape(d, 5, d).transpose(1, 0, 2)
    with np.errstate(all="ignore"):
        variance = xx / n - (x / n) ** 2
        r = (xy / n - x * x.T / n ** 2) / np.sqrt(variance * variance.T)
    r[(n < 2) | (std == 0)[:, None] | (std == 0)[None, :]] = 0.0
    alone = (odd + odd.T > 0) | ((r != 0) & (np.minimum(variance, variance.T) < NARROW))  # NaN and infinity follow Spark's own rules
    single = [(i, j) for i in range(d) for j in range(i, d) if alone[i, j]]
    if single:
        row = df.agg(*[guarded_corr(f"c{i}", f"c{j}").alias(f"r{i}_{j}") for i, j in single]).first()
        for (i, j), value in zip(single, row):
            r[i, j] = r[j, i] = value
    return r


def complete_count(a, b) -> Column:
    a, b = _col(a), _col(b)
    return F.count(F.when(a.isNotNull() & b.isNotNull(), F.lit(1)))


def top_k(counts: DataFrame, score: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The k rows with the largest score, ties to the smaller key, ranked 1..k.

    ``orderBy(...).limit(k)`` becomes a per-partition top-k followed by one
    small merge, so no partition is ever fully sorted or gathered.
    """
    top = counts.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)
    # k rows at most: the ranking window runs over the limited result only.
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def exact_percentiles(df: DataFrame, value: str, probs: list[float], group: list[str] | None = None,
                      prefix: str = "q", pieces: int | None = None) -> DataFrame:
    """Exact linearly interpolated percentiles per group, with no group gathered in one task.

    Works on ranks rather than per-group buffers, so a group holding a third
    of all rows is split like any other:

    1. distinct (group, value) pairs with their multiplicity (map-side combined);
    2. each group's values cut into ``pieces`` value ranges at approximate
       quantiles of its distinct values, so a hot group spans many tasks and
       every row lands in the same piece however often the plan is run;
    3. running counts inside each (group, piece), plus each piece's offset from
       a small table of piece sizes (at most groups x pieces rows);
    4. the value whose rank interval holds floor and ceil of (n - 1) * p, picked
       by a max aggregate that combines map-side.

    Percentile i is column ``{prefix}{i}``; null values are ignored and a group
    with no values is absent. Matches Spark's ``percentile`` and DuckDB's
    ``quantile_cont``.
    """
    group = list(group or [])
    spark = df.sparkSession
    pieces = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    d = (df.where(F.col(value).isNotNull())
         .groupBy(*group, F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_c")))
    cuts = [(j + 1) / pieces for j in range(pieces - 1)]
    if cuts:
        bounds = d.groupBy(*group).agg(F.percentile_approx("_v", cuts).alias("_b"))
        if group:
            bounds = lookup(bounds)
            d = d.join(bounds, group, "left")
        else:
            row = bounds.first()
            d = d.withColumn("_b", F.array(*[F.lit(float(b)) for b in (row["_b"] or [])]).cast("array<double>"))
        d = d.withColumn("_piece", F.size(F.filter("_b", lambda b: b < F.col("_v")))).drop("_b")
    else:
        d = d.withColumn("_piece", F.lit(0))
    key = [*group, "_piece"]
    d = (d.withColumn("_end", F.sum("_c").over(
        Window.partitionBy(*key).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_pc", F.sum("_c").over(Window.partitionBy(*key))))
    sizes = d.groupBy(*key).agg(F.first("_pc").alias("_pc"))
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (sizes.withColumn("_off", F.coalesce(F.sum("_pc").over(before), F.lit(0)))
             .withColumn("_n", F.sum("_pc").over(Window.partitionBy(*group))).drop("_pc"))
    sizes = lookup(sizes)
    d = d.join(sizes, key)
    end = F.col("_off") + F.col("_end")
    start = end - F.col("_c")
    picks = [F.min("_n").alias("_n")]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        picks.append(F.max(F.when((start <= lo) & (lo < end), F.col("_v"))).alias(f"_lo{i}"))
        picks.append(F.max(F.when((start <= hi) & (hi < end), F.col("_v"))).alias(f"_hi{i}"))
    agg = d.groupBy(*group).agg(*picks)
    out = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(f"{prefix}{i}"))
    return agg.select(*group, *out)


def ordered_pieces(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Stage ``df`` cut into pieces of even size by group and value, numbered in that order as ``_piece``.

    A group with many rows spans many pieces, and many small groups share one. Rows with equal
    group and value lie in the same piece.
    """
    return stage_table(df.repartitionByRange(*group, value).withColumn("_piece", F.spark_partition_id()), "pieces")


def running_totals(df: DataFrame, group: list[str], value: str, sums: list[str]) -> DataFrame:
    """Totals of ``sums`` over all rows of the group up to each value, without gathering a group in one task.

    ``df`` has one row per group and value. Adds ``{c}_to``, with the row's own, and ``{c}_all``, over the whole group, for each
    column c of ``sums``. Rows are summed within pieces; what lies before a piece comes from the small table of the pieces' totals.
    """
    df = ordered_pieces(df, group, value)
    totals = df.groupBy(*group, "_piece").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = lookup(totals.select(*group, "_piece", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in sums],
                                  *[F.sum(f"_t_{c}").over(Window.partitionBy(*group)).alias(f"{c}_all") for c in sums]))
    upto = Window.partitionBy(*group, "_piece").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    within = df.select("*", *[F.sum(c).over(upto).alias(f"_within_{c}") for c in sums])
    return (within.join(totals, [*group, "_piece"])
            .withColumns({f"{c}_to": F.col(f"_before_{c}") + F.col(f"_within_{c}") for c in sums})
            .drop("_piece", *[f"_{part}_{c}" for part in ("before", "within") for c in sums]))


# The approximate ranks behind a bracket are off by at most 1 / ACCURACY of the rows.
ACCURACY, MARGIN = 2000, 0.001


def column_statistics(df: DataFrame, columns: list[str], probs: list[float]) -> list[dict]:
    """Count, nulls, mean, sample deviation, minimum, maximum and exact order values of numeric columns, one entry per column.

    ``values`` holds, for each of ``probs``, the sorted value at index round((count - 1) * p), halves up. NaN counts as null.

    Two passes serve all columns. The first takes the moments, and approximate ranks that bracket each wanted value. The second counts the
    values below each bracket and ranks only those inside, a few in a thousand rows.
    """
    if not columns:
        return []
    clean = df.select(*[(F.when(~F.isnan(c), F.col(c)) if t in ("float", "double") else F.col(c)).cast("double").alias(f"c{i}")
                        for i, (c, t) in enumerate((c, dict(df.dtypes)[c]) for c in columns)])
    bounds = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-MARGIN, MARGIN)]
    row = clean.agg(F.count("*").alias("rows"), *[
        F.struct(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
                 F.percentile_approx(c, bounds, ACCURACY).alias("bounds")).alias(c) for c in clean.columns]).first()
    found = {c: row[c].asDict() for c in clean.columns}
    brackets = [(c, j, *found[c]["bounds"][2 * j:2 * j + 2]) for c in clean.columns if found[c]["count"] for j in range(len(probs))]
    order = {}
    if brackets:
        edges = clean.agg(*[F.struct(F.count(F.when(F.col(c) < low, 1)), F.count(F.when(F.col(c) <= high, 1))).alias(f"{c}_{j}")
                            for c, j, low, high in brackets]).first()
        wanted, ranges = [], []
        for c, j, low, high in brackets:
            at, (below, upto) = int((found[c]["count"] - 1) * probs[j] + 0.5), edges[f"{c}_{j}"]
            if not below <= at < upto:  # a rank more or less is much in a small column, which is then ranked whole
                below, low, high = 0, found[c]["min"], found[c]["max"]
            wanted.append((c, j, at - below))
            ranges.append(F.when(F.col(c).between(low, high), F.struct(F.lit(c).alias("column"), F.lit(j).alias("j"), F.col(c).alias("value"))))
        counted = (clean.select(F.explode(F.array_compact(F.array(*ranges))).alias("v")).select("v.*")
                   .groupBy("column", "j", "value").agg(F.count("*").alias("n")))
        wanted = df.sparkSession.createDataFrame(wanted, "column string, j int, at long")
        ranked = running_totals(counted, ["column", "j"], "value", ["n"]).join(wanted, ["column", "j"])
        order = {(r.column, r.j): r.value for r in ranked.where((F.col("at") < F.col("n_to")) & (F.col("at") >= F.col("n_to") - F.col("n"))).collect()}
    return [{"column": name, "nulls": row["rows"] - found[c]["count"], **{k: v for k, v in found[c].items() if k != "bounds"},
             "values": [order.get((c, j)) for j in range(len(probs))]} for name, c in zip(columns, clean.columns)]
