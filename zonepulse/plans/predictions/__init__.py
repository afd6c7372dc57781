"""Backtesting queries that train a model on earlier runs and predict on the last 25% of runs."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.models.backlog_forecast import backtest_backlog_forecast
from zonepulse.models.dead_letter_risk import backtest_dead_letter_risk
from zonepulse.models.miss_latency import backtest_miss_latency
from zonepulse.models.scenario_classifier import backtest_scenario_classifier
from zonepulse.sources.tables import read_tables


def miss_latency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cache miss latency from query type, zone and run settings."""
    return backtest_miss_latency(*read_tables(spark, data_dir, "metric_events", "runs"))


def dead_letter_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each retried request's risk of being dead-lettered."""
    return backtest_dead_letter_risk(*read_tables(spark, data_dir, "requests", "runs"))


def scenario_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each run's operating condition using only its events."""
    return backtest_scenario_classifier(
        *read_tables(spark, data_dir, "metric_events", "runs")
    )


def backlog_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each run's backlog five samples ahead."""
    return backtest_backlog_forecast(
        *read_tables(spark, data_dir, "backlog_samples", "runs")
    )
