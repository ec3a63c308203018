"""Error metrics of predictions as aggregate expressions.

Every metric is a plain aggregate over ``actual`` and ``predicted`` columns, so
a whole report runs as one hash aggregation with map-side partial sums: a
group (a run, a band, a prefecture) never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.columns import ape


def residual(actual="actual", predicted="predicted") -> Column:
    """actual - predicted."""
    return F.col(actual) - F.col(predicted)


def mape() -> Column:
    """Mean absolute percentage error in percent; rows with actual 0 or null are skipped."""
    return F.avg(ape())


def rmse() -> Column:
    return F.sqrt(F.avg(F.pow(residual(), 2)))


def mae() -> Column:
    return F.avg(F.abs(residual()))


def r_squared() -> Column:
    """1 - SS_res / SS_tot over rows with an actual; 0 when the actual is constant."""
    have = F.col("actual").isNotNull()
    ss_res = F.sum(F.when(have, F.pow(residual(), 2)))
    ss_tot = F.var_pop("actual") * F.count("actual")
    return F.when(ss_tot > 0, F.lit(1.0) - ss_res / ss_tot).otherwise(F.lit(0.0))


def regression_report(df: DataFrame, group: list[str]) -> DataFrame:
    """n, n_mape, mape, rmse, mae, mse and r2 per group over rows with an actual."""
    df = df.where(F.col("actual").isNotNull())
    return df.groupBy(*group).agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col("actual") != 0, F.lit(1))).alias("n_mape"),
        mape().alias("mape"), rmse().alias("rmse"), mae().alias("mae"),
        F.avg(F.pow(residual(), 2)).alias("mse"), r_squared().alias("r2"))


def focal_loss(gamma: float = 2.0) -> Column:
    """Mean of (|r| + 1e-8)^gamma * r^2 with r = predicted - actual."""
    r = F.col("predicted") - F.col("actual")
    return F.avg(F.pow(F.abs(r) + F.lit(1e-8), F.lit(gamma)) * F.pow(r, 2))


def asymmetric_loss(alpha: float = 0.6) -> Column:
    """Mean of alpha * r^2 for over-prediction, (1 - alpha) * r^2 otherwise."""
    r = F.col("predicted") - F.col("actual")
    return F.avg(F.when(r > 0, F.lit(alpha) * F.pow(r, 2)).otherwise(F.lit(1.0 - alpha) * F.pow(r, 2)))


def huber_loss(delta: float = 1.0) -> Column:
    """Mean Huber loss: r^2 / 2 inside delta, delta * (|r| - delta / 2) outside."""
    r = F.col("predicted") - F.col("actual")
    return F.avg(F.when(F.abs(r) <= delta, F.pow(r, 2) / 2)
                 .otherwise(F.lit(delta) * (F.abs(r) - F.lit(delta / 2))))
