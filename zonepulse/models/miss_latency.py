"""Predict the latency of computing an answer on a cache miss.

Miss latency is the run's added latency plus the compute time (``work``). Query type and zone scale only the latter:
``added + work * exp(effects)``. Errors are relative, so the model is fitted in log space, where it is approximately
``log(added + work) + share * effects`` with ``share = work / (added + work)``: a weighted linear regression.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import MISS_OK, outcome_is
from zonepulse.models.holdout import split_by_run
from zonepulse.workspace import materialize

_FEATURES = ["query_type", "zone_id"]
_MIN_WORK_MS = 1.0


def _baseline_ms(work_ms: float) -> Column:
    return F.greatest("added_latency_ms", F.lit(0.0)) + work_ms


@dataclass(frozen=True)
class MissLatencyModel:
    """Median compute time of a cache miss, scaled by query type and zone effects. Unseen values have no effect."""

    work_ms: float
    effects: PipelineModel | None

    @classmethod
    def fit(cls, misses: DataFrame) -> "MissLatencyModel":
        """Train on ``miss_ok`` events with positive latency, joined to their run's settings."""
        work_ms = misses.agg(
            F.percentile_approx(F.col("latency_ms") - _baseline_ms(0.0), 0.5, 1000)
        ).first()[0]
        if work_ms is None:
            return cls(_MIN_WORK_MS, None)
        work_ms = max(work_ms, _MIN_WORK_MS)
        work_share = work_ms / _baseline_ms(work_ms)
        # Pre-aggregate examples with identical features: least squares needs only their count and mean.
        weighted_examples = misses.groupBy(*_FEATURES, "added_latency_ms").agg(
            (
                F.avg(F.log(F.col("latency_ms") / _baseline_ms(work_ms))) / work_share
            ).alias("label"),
            (F.count("*") * work_share**2).alias("weight"),
        )
        stages = [
            FeatureHasher(
                inputCols=_FEATURES, outputCol="features", numFeatures=1 << 13
            ),
            LinearRegression(
                weightCol="weight",
                solver="l-bfgs",
                maxIter=10,
                regParam=1e-4,
                standardization=False,
            ),
        ]
        return cls(
            work_ms,
            Pipeline(stages=stages).fit(materialize(weighted_examples, "cells")),
        )

    def predict(self, misses: DataFrame) -> DataFrame:
        """Add ``predicted_ms`` to rows with ``query_type``, ``zone_id`` and ``added_latency_ms``."""
        scored = (
            self.effects.transform(misses)
            if self.effects
            else misses.withColumn("prediction", F.lit(0.0))
        )
        baseline = _baseline_ms(self.work_ms)
        predicted_ms = baseline * F.exp(F.col("prediction") * self.work_ms / baseline)
        return scored.select(*misses.columns, predicted_ms.alias("predicted_ms"))


def backtest_miss_latency(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the actual and predicted latency for each cache miss in the holdout runs."""
    misses = events.filter(outcome_is(MISS_OK) & (F.col("latency_ms") > 0))
    train_df, holdout_df = split_by_run(misses, runs, ["seq"])
    predictions = MissLatencyModel.fit(train_df).predict(holdout_df)
    return predictions.select(
        "seq", "run_id", F.col("latency_ms").alias("actual_ms"), "predicted_ms"
    )
