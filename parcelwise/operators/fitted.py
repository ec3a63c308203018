"""Features learned once, saved, and applied later to any number of new rows.

What a feature learns is a small table with one row per group. ``FittedFeatures`` keeps these tables in a folder
together with the declarations of the features, so that scoring needs neither the training rows nor the code that
chose the features. Applying is one left join per grouping, so a row's values never depend on other new rows.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.operators.stats import shuffled_if_long


def _with_group_value(df: DataFrame, state: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Join a learned value per group as ``out``; a null key matches a null key."""
    side = state.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("value").alias(out))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return df.join(shuffled_if_long(side), same, "left").drop(*[f"_key_{k}" for k in keys])


@dataclass(frozen=True)
class GroupCount:
    """Training rows with the same keys; 0 if there are none."""
    name: str
    keys: list[str]

    def within(self, key: str) -> GroupCount:
        """The same feature, learned apart for every value of ``key``."""
        return replace(self, keys=[key, *self.keys])

    def learn(self, train: DataFrame) -> DataFrame:
        return train.groupBy(*self.keys).agg(F.count("*").alias("value"))

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        return _with_group_value(df, state, self.keys, "_n").withColumn(self.name, F.coalesce("_n", F.lit(0)).cast("long")).drop("_n")


@dataclass(frozen=True)
class GroupMean:
    """Mean of ``value`` over training rows with the same keys, by the first of ``levels`` that has one, else over all rows.

    With ``ratio``, the row's own value divided by that mean; null where it is null or the mean is 0.
    """
    name: str
    value: str
    levels: list[list[str]]
    ratio: bool = False

    def within(self, key: str) -> GroupMean:
        """The same feature, learned apart for every value of ``key``."""
        return replace(self, levels=[[key, *level] for level in [*self.levels, []]])

    def learn(self, train: DataFrame) -> DataFrame:
        """One row per group of every level, from one pass over the rows; the last level is the whole table."""
        keys = list(dict.fromkeys(k for level in self.levels for k in level))
        means = (train.groupingSets([[F.col(k) for k in level] for level in self.levels] + [[]], *keys)
                 .agg(F.grouping_id().alias("grouping"), F.avg(self.value).alias("value")))
        return means.where("value is not null")

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        keys = list(dict.fromkeys(k for level in self.levels for k in level))
        # as in SQL, the first key is the highest bit, set where the key is not part of the grouping
        grouping = lambda level: sum(1 << i for i, k in enumerate(reversed(keys)) if k not in level)
        for i, level in enumerate(self.levels):
            df = _with_group_value(df, state.where(F.col("grouping") == grouping(level)), level, f"_mean{i}")
        overall = state.where(F.col("grouping") == grouping([])).first()
        mean = F.coalesce(*[F.col(f"_mean{i}") for i in range(len(self.levels))], F.lit(overall and overall["value"]).cast("double"))
        if self.ratio:
            mean = F.try_divide(F.col(self.value).cast("double"), mean)
        return df.withColumn(self.name, mean).drop(*[f"_mean{i}" for i in range(len(self.levels))])


@dataclass(frozen=True)
class ZScore:
    """Distance of ``value`` from the training mean in population standard deviations; null counts as the mean."""
    name: str
    value: str

    def learn(self, train: DataFrame) -> DataFrame:
        return train.agg(F.avg(self.value).alias("mean"), F.stddev_pop(self.value).alias("std"))

    def apply(self, df: DataFrame, state: DataFrame) -> DataFrame:
        mean, std = state.select("mean", "std").first()
        return df.withColumn(self.name, (F.coalesce(F.col(self.value).cast("double"), F.lit(mean)) - F.lit(mean)) / F.lit(std or 1.0))


KINDS = {kind.__name__: kind for kind in (GroupCount, GroupMean, ZScore)}


class NotFittedError(RuntimeError):
    """There is no saved state to apply."""


class FittedFeatures:
    """A saved set of learned features. Get one from ``learn_features`` or ``load_features``."""

    def __init__(self, features: list, states: dict[str, DataFrame]):
        self.features, self.states = features, states

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add every feature to ``df``, which needs their key and value columns."""
        return reduce(lambda rows, feature: feature.apply(rows, self.states[feature.name]), self.features, df)


def learn_features(train: DataFrame, features: list, path: str) -> FittedFeatures:
    """Learn ``features`` on ``train`` and save them under ``path``, which must not exist. The declarations are written last."""
    spark = train.sparkSession
    for feature in features:
        feature.learn(train).write.parquet(os.path.join(path, "state", feature.name))
    declared = [(i, type(f).__name__, json.dumps(asdict(f))) for i, f in enumerate(features)]
    spark.createDataFrame(declared, "position int, kind string, parameters string").coalesce(1).write.json(os.path.join(path, "features"))
    return load_features(spark, path)


def load_features(spark: SparkSession, path: str) -> FittedFeatures:
    """Load what ``learn_features`` saved; ``NotFittedError`` if nothing, or only a part, was saved there."""
    try:
        declared = spark.read.schema("position int, kind string, parameters string").json(os.path.join(path, "features")).orderBy("position").collect()
        features = [KINDS[row.kind](**json.loads(row.parameters)) for row in declared]
        return FittedFeatures(features, {f.name: spark.read.parquet(os.path.join(path, "state", f.name)) for f in features})
    except AnalysisException as error:
        raise NotFittedError(f"no saved features in {path}") from error
