"""Predict the risk that a retried request is dead-lettered, so retries unlikely to succeed can be stopped early."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import has_id
from zonepulse.functions.numbers import coalesce_zero
from zonepulse.functions.requests import (
    COMPARISON,
    DLQ_TOPIC,
    HISTOGRAM,
    QUERY_TYPES,
    RETRY_TOPIC,
    on_topic,
    query_type_is,
)
from zonepulse.models.holdout import split_by_run
from zonepulse.operators.dead_letters import failure_cause
from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize


def _feature_columns() -> dict[str, Column]:
    """Return the features available at retry time, derived from the message and its run's settings."""
    is_malformed = (
        ~query_type_is(*QUERY_TYPES)
        | F.col("zone_id").isNull()
        | (query_type_is(COMPARISON) & F.col("zone_id_b").isNull())
        | (query_type_is(HISTOGRAM) & (coalesce_zero("bins") < 0))
    )
    return {
        "cause": failure_cause(),
        "failures": F.col("retry_count").cast("string"),
        "malformed": is_malformed,
        "scenario": F.col("scenario"),
        "failure_rate": F.round("failure_rate", 2),
        "outage_length": F.round(F.log1p(F.greatest("down_duration_s", F.lit(0.0))), 1),
    }


@dataclass(frozen=True)
class DeadLetterRiskModel:
    """Logistic regression that falls back to a constant ``base_rate`` if the training data lacks either class."""

    base_rate: float
    classifier: PipelineModel | None

    @classmethod
    def fit(cls, retries: DataFrame) -> "DeadLetterRiskModel":
        """Train on retry messages with their run's settings and the ``ended_dead`` label."""
        features = _feature_columns()
        label = F.col("ended_dead").cast("double").alias("label")
        weighted_examples = materialize(
            retries.withColumns(features).groupBy(*features, label).count(), "cases"
        )
        base_rate = weighted_examples.agg(
            F.sum(F.col("label") * F.col("count")) / F.sum("count")
        ).first()[0]
        if base_rate in (None, 0.0, 1.0):
            return cls(0.5 if base_rate is None else base_rate, None)
        stages = [
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=1 << 12
            ),
            LogisticRegression(weightCol="count", maxIter=15, regParam=0.01),
        ]
        return cls(base_rate, Pipeline(stages=stages).fit(weighted_examples))

    def predict(self, retries: DataFrame) -> DataFrame:
        """Add a ``risk`` column with the dead-letter probability, between 0 and 1."""
        if self.classifier is None:
            return retries.withColumn("risk", F.lit(self.base_rate))
        features = retries.select(
            F.struct("*").alias("retry"),
            *[col.alias(name) for name, col in _feature_columns().items()]
        )
        return self.classifier.transform(features).select(
            "retry.*", vector_to_array("probability")[1].alias("risk")
        )


def backtest_dead_letter_risk(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the actual outcome and predicted risk for each retry in the holdout runs."""
    requests_with_id = requests.filter(has_id())
    dead_letters = (
        requests_with_id.filter(on_topic(DLQ_TOPIC))
        .select("run_id", "id", F.lit(True).alias("ended_dead"))
        .distinct()
    )
    retries = requests_with_id.filter(on_topic(RETRY_TOPIC))
    retries = look_up(
        retries, materialize(dead_letters, "dead"), ["run_id", "id"], ["msg_id"], "left"
    )
    examples = materialize(retries.fillna({"ended_dead": False}).drop("id"), "retries")
    train_df, holdout_df = split_by_run(examples, runs, ["msg_id"])
    return (
        DeadLetterRiskModel.fit(train_df)
        .predict(holdout_df)
        .select("msg_id", "run_id", "ended_dead", "risk")
    )
