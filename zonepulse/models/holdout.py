"""Chronological train/holdout split, so a model is evaluated only on runs later than all its training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.events import BY_RUN
from zonepulse.parallel.joins import look_up
from zonepulse.parallel.running import count, with_running_aggregates
from zonepulse.workspace import materialize


def split_by_run(
    examples: DataFrame, runs: DataFrame, salt_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and holdout sets, joining each example to its run's settings.

    Runs that have examples are ordered by start time, and the last 25%, rounded up, are held out.
    Examples from unknown runs are dropped. ``salt_cols`` are columns that vary within a run.
    """
    runs_with_examples = runs.join(
        examples.select("run_id").distinct(), "run_id", "left_semi"
    )
    ranked_runs = materialize(
        with_running_aggregates(
            runs_with_examples, [], ["started_at", "run_id"], run_no=count()
        ),
        "runs",
    )
    is_training = F.col("run_no") <= 3 * ranked_runs.count() // 4
    train_runs, holdout_runs = (
        ranked_runs.filter(condition).drop("run_no")
        for condition in (is_training, ~is_training)
    )
    return look_up(examples, train_runs, BY_RUN, salt_cols), look_up(
        examples, holdout_runs, BY_RUN, salt_cols
    )
