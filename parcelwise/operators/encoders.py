"""Fitted category encoders and group statistics.

Every encoder learns on the training rows (``split = 'train'``) of a stacked
frame and attaches its state to all rows in one join. State tables have one
row per category (or per category and fold), never per listing; they are
materialised, counted and broadcast when small (see ``stats.lookup``), so the
listing side is never shuffled for a lookup and a hot category costs nothing
extra. Aggregations combine map-side before their shuffle.

Out-of-fold (OOF) means use "total minus own fold": one aggregation yields a
key's total and its per-fold sums as arrays, and a training row in fold f
reads total - fold f. Open listings read the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.operators.stats import lookup



def is_train() -> Column:
    """True on training rows of a stacked frame."""
    return F.col("split") == "train"


def _key_cond(left: DataFrame, right: DataFrame, keys: list[str], prefix: str, null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[prefix + k]) if null_safe else left[k] == right[prefix + k]
        cond = c if cond is None else cond & c
    return cond


def attach(df: DataFrame, state: DataFrame, keys: list[str], null_safe: bool = False,
           prefix: str = "_k_") -> DataFrame:
    """Left-join a fitted state table on ``keys`` and drop its key columns."""
    renamed = state.select(*[F.col(k).alias(prefix + k) for k in keys],
                           *[c for c in state.columns if c not in keys])
    renamed = lookup(renamed)
    out = df.join(renamed, _key_cond(df, renamed, keys, prefix, null_safe), "left")
    return out.drop(*[prefix + k for k in keys])


# ---------------------------------------------------------------------------
# Out-of-fold means


def fold_stats(train: DataFrame, keys: list[str], value: str, k: int, tag: str) -> DataFrame:
    """Per key: sum and count of ``value`` overall and per fold (arrays of length k)."""
    v, f = F.col(value), F.col("fold")
    return train.groupBy(*keys).agg(
        F.sum(v).alias(f"{tag}_ts"), F.count(v).alias(f"{tag}_tc"),
        F.array(*[F.coalesce(F.sum(F.when(f == i, v)), F.lit(0.0)) for i in range(k)]).alias(f"{tag}_fs"),
        F.array(*[F.count(F.when(f == i, v)) for i in range(k)]).alias(f"{tag}_fc"))


def donors(S: Column, C: Column, s: Column, c: Column) -> tuple[Column, Column]:
    """Donor sum and count: other folds for a training row, everything for an open row."""
    own = F.col("fold") + 1
    dsum = F.when(is_train(), S - F.element_at(s, own)).otherwise(S)
    dcnt = F.when(is_train(), C - F.element_at(c, own)).otherwise(C)
    return dsum, dcnt


def global_donors(df: DataFrame, value: str, k: int) -> tuple[Column, Column]:
    """Donor sum and count over all keys, as literals (one small aggregate)."""
    v, f = F.col(value), F.col("fold")
    row = df.where(is_train()).agg(
        F.sum(v).alias("S"), F.count(v).alias("C"),
        *[F.coalesce(F.sum(F.when(f == i, v)), F.lit(0.0)).alias(f"s{i}") for i in range(k)],
        *[F.count(F.when(f == i, v)).alias(f"c{i}") for i in range(k)]).first()
    S, C = F.lit(float(row["S"] or 0.0)), F.lit(int(row["C"]))
    s = F.array(*[F.lit(float(row[f"s{i}"])) for i in range(k)])
    c = F.array(*[F.lit(int(row[f"c{i}"])) for i in range(k)])
    return donors(S, C, s, c)


def oof_level(df: DataFrame, keys: list[str], value: str, k: int, tag: str) -> DataFrame:
    """Attach donor sum ``{tag}_sum`` and count ``{tag}_cnt`` for one key level.

    Rows with a null key part get null (no level match).
    """
    train = df.where(is_train())
    for key in keys:
        train = train.where(F.col(key).isNotNull())
    stats = fold_stats(train, keys, value, k, tag)
    out = attach(df, stats, keys)
    dsum, dcnt = donors(F.col(f"{tag}_ts"), F.col(f"{tag}_tc"), F.col(f"{tag}_fs"), F.col(f"{tag}_fc"))
    return (out.withColumn(f"{tag}_sum", dsum).withColumn(f"{tag}_cnt", dcnt)
            .drop(f"{tag}_ts", f"{tag}_tc", f"{tag}_fs", f"{tag}_fc"))


def oof_mean(df: DataFrame, keys: list[str], value: str = "y", k: int = 5, out: str = "te") -> DataFrame:
    """OOF mean of ``value`` per key, falling back to the donors' overall mean."""
    gsum, gcnt = global_donors(df, value, k)
    j = oof_level(df, keys, value, k, "_l")
    te = F.when(F.col("_l_cnt") > 0, F.col("_l_sum") / F.col("_l_cnt")).otherwise(
        F.try_divide(gsum, gcnt.cast("double")))
    return j.withColumn(out, te).drop("_l_sum", "_l_cnt")


def oof_hierarchical(df: DataFrame, levels: list[list[str]], value: str = "y", k: int = 5,
                     min_samples: int = 1, out: str = "te", level_out: str | None = "level") -> DataFrame:
    """OOF mean over ordered key levels: the first level with a complete key and
    at least ``min_samples`` donors wins; otherwise the donors' overall mean (level 0)."""
    gsum, gcnt = global_donors(df, value, k)
    j = df
    for i, keys in enumerate(levels):
        j = oof_level(j, keys, value, k, f"_h{i}")
    te, lvl = None, None
    for i in range(len(levels)):
        ok = F.coalesce(F.col(f"_h{i}_cnt") >= F.lit(max(min_samples, 1)), F.lit(False))
        mean = F.col(f"_h{i}_sum") / F.col(f"_h{i}_cnt")
        te = F.when(ok, mean) if te is None else te.when(ok, mean)
        lvl = F.when(ok, F.lit(i + 1)) if lvl is None else lvl.when(ok, F.lit(i + 1))
    te = te.otherwise(F.try_divide(gsum, gcnt.cast("double")))
    j = j.withColumn(out, te)
    if level_out:
        j = j.withColumn(level_out, lvl.otherwise(F.lit(0)).cast("int"))
    return j.drop(*[f"_h{i}_{s}" for i in range(len(levels)) for s in ("sum", "cnt")])


def oof_median(df: DataFrame, keys: list[str], value: str = "y", k: int = 5, out: str = "te") -> DataFrame:
    """OOF median per key; null or unseen keys take the donors' overall mean.

    Medians do not subtract, so each training row is copied to the k - 1 folds
    it donates to plus the open-listing target (-1) before grouping.
    """
    gsum, gcnt = global_donors(df, value, k)
    train = df.where(is_train())
    for key in keys:
        train = train.where(F.col(key).isNotNull())
    targets = F.filter(F.array(*[F.lit(i) for i in range(-1, k)]), lambda t: t != F.col("fold"))
    donated = train.select(*keys, F.col(value), F.explode(targets).alias("_target"))
    med = donated.groupBy(*keys, "_target").agg(F.median(value).alias("_med"))
    j = df.withColumn("_target", F.when(is_train(), F.col("fold")).otherwise(F.lit(-1)))
    j = attach(j, med, [*keys, "_target"])
    te = F.coalesce(F.col("_med"), F.try_divide(gsum, gcnt.cast("double")))
    return j.withColumn(out, te).drop("_target", "_med")


# ---------------------------------------------------------------------------
# Stateless-key encoders


def count_encode(df: DataFrame, column: str, out: str = "cnt", share: str | None = "share") -> DataFrame:
    """Training count (and share) of each value, null as a value; unseen gives 0."""
    train = df.where(is_train())
    counts = train.groupBy(column).agg(F.count("*").alias("_cnt"))
    n = train.count()
    j = attach(df, counts, [column], null_safe=True)
    j = j.withColumn(out, F.coalesce("_cnt", F.lit(0)).cast("long")).drop("_cnt")
    if share:
        j = j.withColumn(share, F.col(out) / F.lit(float(n)) if n else F.lit(None).cast("double"))
    return j


def dictionary_codes(values: DataFrame, order: list[Column], start: int) -> DataFrame:
    """Number the rows of a dictionary (one row per distinct value) in ``order``.

    The window runs over the dictionary, whose size is the vocabulary, not
    the table.
    """
    w = Window.orderBy(*order)
    return values.withColumn("_code", (F.row_number().over(w) - 1 + start).cast("int"))


def label_encode_first_seen(df: DataFrame, column: str, out: str = "code") -> DataFrame:
    """Codes from 1 in order of first appearance (smallest row_id) in training rows.

    Unseen non-null values give -1; null gives its code if null was seen in
    training, otherwise -2.
    """
    train = df.where(is_train())
    first = train.groupBy(column).agg(F.min("row_id").alias("_first"))
    codes = dictionary_codes(first, [F.col("_first")], 1).drop("_first")
    j = attach(df, codes, [column], null_safe=True)
    code = (F.when(F.col("_code").isNotNull(), F.col("_code"))
            .when(F.col(column).isNull(), F.lit(-2)).otherwise(F.lit(-1)))
    return j.withColumn(out, code.cast("int")).drop("_code")


NULL_TOKEN = "__NULL__"


def label_encode_sorted(df: DataFrame, column: str, out: str = "code") -> DataFrame:
    """Codes from 0 in code-point order of values; null as '__NULL__'; unseen -1."""
    filled = df.withColumn("_v", F.coalesce(F.col(column).cast("string"), F.lit(NULL_TOKEN)))
    values = filled.where(is_train()).select("_v").distinct()
    codes = dictionary_codes(values, [F.col("_v")], 0)
    j = attach(filled, codes, ["_v"])
    return j.withColumn(out, F.coalesce("_code", F.lit(-1)).cast("int")).drop("_code", "_v")


def top_values(df: DataFrame, column: str, n: int) -> list:
    """The n most frequent non-null training values, ties to the smaller value."""
    counts = (df.where(is_train() & F.col(column).isNotNull()).groupBy(column)
              .agg(F.count("*").alias("_n")))
    return [r[0] for r in counts.orderBy(F.col("_n").desc(), F.col(column).asc()).limit(n).collect()]


def top_n_encode(df: DataFrame, column: str, n: int = 10, other: str = "other",
                 value_out: str = "top_value", code_out: str = "code") -> DataFrame:
    """Keep the n most frequent values; the rest, nulls and unseen become ``other``."""
    kept = top_values(df, column, n)
    codes = F.create_map(*[x for i, v in enumerate(kept) for x in (F.lit(v), F.lit(i + 1))]) if kept else None
    v = F.col(column)
    is_kept = v.isin(*kept) if kept else F.lit(False)
    top = F.when(F.coalesce(is_kept, F.lit(False)), v.cast("string")).otherwise(F.lit(other))
    code = (F.when(F.coalesce(is_kept, F.lit(False)), F.element_at(codes, v)) if kept else F.lit(0))
    return df.withColumn(value_out, top).withColumn(code_out, F.coalesce(code, F.lit(0)).cast("int"))


def one_hot_vocabulary(df: DataFrame, column: str, min_count: int = 0) -> list:
    counts = (df.where(is_train() & F.col(column).isNotNull()).groupBy(column)
              .agg(F.count("*").alias("_n")).where(F.col("_n") > min_count))
    return sorted(r[0] for r in counts.select(column).collect())


def one_hot_long(df: DataFrame, column: str, vocabulary: list, value_out: str = "value",
                 flag_out: str = "flag") -> DataFrame:
    """One (value, flag) row per vocabulary value for every input row."""
    vocab = F.array(*[F.lit(v) for v in vocabulary]) if vocabulary else F.array().cast("array<string>")
    exploded = df.select("*", F.explode(vocab).alias(value_out))
    flag = F.when(F.col(column) == F.col(value_out), 1).otherwise(0)
    return exploded.withColumn(flag_out, flag.cast("int"))


def leave_one_out_mean(df: DataFrame, column: str, value: str, out: str = "te") -> DataFrame:
    """(sum - own) / (count - 1) over rows with the same non-null value; null for singletons."""
    stats = (df.where(F.col(column).isNotNull()).groupBy(column)
             .agg(F.sum(value).alias("_S"), F.count(value).alias("_C")))
    j = attach(df, stats, [column])
    te = F.when(F.col("_C") > 1, (F.col("_S") - F.col(value)) / (F.col("_C") - 1))
    return j.withColumn(out, te).drop("_S", "_C")


# ---------------------------------------------------------------------------
# Group statistics

GROUP_STATS = ("mean", "std", "min", "max", "median", "sum")


def _stat_exprs(v: Column) -> list[Column]:
    return [F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).cast("double").alias("min"),
            F.max(v).cast("double").alias("max"), F.median(v).cast("double").alias("median"),
            F.sum(v).cast("double").alias("sum")]


def group_stats(df: DataFrame, keys: list[str], value: str, prefix: str = "g_",
                stats: tuple[str, ...] = GROUP_STATS) -> DataFrame:
    """Per-group statistics of ``value`` learned on training rows, attached to all rows.

    Unseen groups, null key parts and undefined results (no value, std of
    one value) take the statistic over all training rows.
    """
    train = df.where(is_train())
    v = F.col(value)
    glob = train.agg(*_stat_exprs(v)).first()
    per = train
    for k in keys:
        per = per.where(F.col(k).isNotNull())
    per = per.groupBy(*keys).agg(*_stat_exprs(v))
    per = per.select(*keys, *[F.col(s).alias(f"_gs_{s}") for s in stats])
    j = attach(df, per, keys)
    for s in stats:
        j = j.withColumn(f"{prefix}{s}", F.coalesce(F.col(f"_gs_{s}"), F.lit(glob[s]).cast("double")))
    return j.drop(*[f"_gs_{s}" for s in stats])


def distinct_count_per_group(df: DataFrame, group: str, target: str, out: str) -> DataFrame:
    """Distinct non-null ``target`` values per non-null ``group`` in training rows; else 0."""
    train = df.where(is_train() & F.col(group).isNotNull() & F.col(target).isNotNull())
    pairs = train.select(group, target).distinct()
    counts = pairs.groupBy(group).agg(F.count("*").alias("_nu"))
    j = attach(df, counts, [group])
    return j.withColumn(out, F.coalesce("_nu", F.lit(0)).cast("long")).drop("_nu")


# ---------------------------------------------------------------------------
# Scaling


def fit_mean_std(df: DataFrame, columns: list[str]) -> dict:
    """Training mean and population std per column over non-null values (std 0 -> 1)."""
    row = df.where(is_train()).agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                              *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        out[c] = (float(m) if m is not None else 0.0, float(s) if s else 1.0)
    return out


def standardized(columns: list[str], fitted: dict) -> dict:
    """z = (value, or the mean when null, - mean) / std, as expressions by column."""
    return {c: (F.coalesce(F.col(c).cast("double"), F.lit(m)) - F.lit(m)) / F.lit(s)
            for c, (m, s) in fitted.items() if c in columns}
