"""Threshold binning: global and per-group percentile thresholds.

Thresholds are exact, linearly interpolated percentiles computed by ranks
(``stats.exact_percentiles``), so a group holding a third of the rows is
split across tasks; a bin is the number of thresholds <= the value,
duplicates kept, which ``Bucketizer`` cannot express because it needs
distinct splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.operators.stats import exact_percentiles


def percentile_thresholds(train: DataFrame, column: str, percentiles) -> list[float]:
    probs = [p / 100.0 for p in percentiles]
    row = exact_percentiles(train.select(F.col(column).cast("double").alias("_v")), "_v", probs).first()
    return [float(row[f"q{i}"]) for i in range(len(probs))] if row else []


def count_thresholds_le(value: Column, thresholds: Column) -> Column:
    """Number of thresholds <= value; -1 for a null value."""
    return F.when(value.isNull(), F.lit(-1)).otherwise(
        F.size(F.filter(thresholds, lambda t: t <= value))).cast("int")


def fit_group_thresholds(train: DataFrame, column: str, group: str, percentiles, min_samples: int):
    """Global thresholds and a table of per-group thresholds for groups with enough values."""
    glob = percentile_thresholds(train, column, percentiles)
    probs = [p / 100.0 for p in percentiles]
    rows = train.where(F.col(group).isNotNull()).select(group, F.col(column).cast("double").alias("_v"))
    counts = rows.groupBy(group).agg(F.count("_v").alias("_n")).where(F.col("_n") >= min_samples)
    th = exact_percentiles(rows, "_v", probs, [group])
    per = (th.join(counts, group)
           .select(group, F.array(*[F.col(f"q{i}") for i in range(len(probs))]).alias("_th")))
    return glob, per
