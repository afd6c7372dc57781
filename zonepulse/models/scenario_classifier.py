"""Classify a run's scenario, such as an outage or a traffic burst, using only its events."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import (
    MISS_OK,
    count_outcome,
    is_failure,
    is_success,
    is_recovery,
)
from zonepulse.functions.numbers import safe_divide
from zonepulse.models.holdout import split_by_run
from zonepulse.workspace import materialize

RUN_FEATURES = (
    "main_consumers",
    "active_slots",
    "peak_to_mean",
    "burstiness",
    "failure_share",
    "recovery_share",
    "failures_alone",
)

_SLOT_S = 5


def run_features(events: DataFrame) -> DataFrame:
    """Compute per-run features, using ratios and time slots to reduce sensitivity to run size.

    Bursts show up as uneven arrival rates. Outages and flaky services both produce many failures and recoveries,
    but only an outage concentrates its failures in slots with no computed answers.
    """
    is_first_attempt_success = is_success() & F.col("retried").eqNullSafe(False)
    event_time = F.when(is_success() & ~is_recovery(), F.col("created_at")).otherwise(
        F.col("ts")
    )
    slot_counts = events.groupBy(
        "run_id", F.when(event_time > 0, F.floor(event_time / _SLOT_S)).alias("slot")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(is_first_attempt_success & (event_time > 0)).alias("arrivals"),
        count_outcome(MISS_OK).alias("computed"),
        F.count_if(is_failure()).alias("failures"),
        F.count_if(is_recovery()).alias("recoveries"),
    )
    arrivals = F.when(F.col("arrivals") > 0, F.col("arrivals"))
    failures = F.col("failures")
    run_stats = slot_counts.groupBy("run_id").agg(
        F.count("slot").alias("active_slots"),
        safe_divide(F.max(arrivals), F.avg(arrivals)).alias("peak_to_mean"),
        safe_divide(F.stddev_pop(arrivals), F.avg(arrivals)).alias("burstiness"),
        safe_divide(F.sum(failures), F.sum("events")).alias("failure_share"),
        safe_divide(F.sum("recoveries"), F.sum("events")).alias("recovery_share"),
        safe_divide(
            F.sum(failures * safe_divide(failures, failures + F.col("computed"))),
            F.sum(failures),
        ).alias("failures_alone"),
    )
    consumer_counts = events.groupBy("run_id").agg(
        F.count_distinct(F.when(is_first_attempt_success, F.col("consumer_id"))).alias(
            "main_consumers"
        )
    )
    return run_stats.join(consumer_counts, "run_id")


@dataclass(frozen=True)
class ScenarioClassifier:
    """Random forest classifier over ``run_features``. Predicts null if the training set was empty."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> "ScenarioClassifier":
        """Train on run features labelled with ``scenario``."""
        if train_df.isEmpty():
            return cls(None)
        assembler = VectorAssembler(inputCols=list(RUN_FEATURES), outputCol="features")
        indexer = StringIndexer(
            inputCol="scenario", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(train_df)
        forest = RandomForestClassifier(
            numTrees=30, maxDepth=6, featureSubsetStrategy="0.6", seed=0
        )
        forest_model = forest.fit(indexer.transform(assembler.transform(train_df)))
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_scenario", labels=indexer.labels
        )
        return cls(PipelineModel([assembler, forest_model, label_decoder]))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a ``predicted_scenario`` column."""
        if self.pipeline is None:
            return features.withColumn("predicted_scenario", F.lit(None).cast("string"))
        return self.pipeline.transform(features).select(
            *features.columns, "predicted_scenario"
        )


def backtest_scenario_classifier(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the actual and predicted scenario for each holdout run."""
    train_df, holdout_df = split_by_run(
        materialize(run_features(events), "features"), runs, ["run_id"]
    )
    return (
        ScenarioClassifier.fit(train_df)
        .predict(holdout_df)
        .select("run_id", "scenario", "predicted_scenario")
    )
