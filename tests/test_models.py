"""Tests for model quality on held-out runs and for diagnosis of incidents with known root causes."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.comparison import run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    at,
    collect_dicts,
    make_event,
    create_df,
    make_lag_samples,
    make_request,
    collect_sorted_tuples,
    write_tables,
)
from zonepulse.models.backlog_forecast import TRENDS, BacklogForecast, backlog_trends
from zonepulse.models.holdout import split_by_run
from zonepulse.operators.diagnosis import diagnose_incidents
from zonepulse.plans import incidents, predictions


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_holds_out_latest_quarter_of_runs_with_examples(spark):
    start_times = {1: 50, 2: 40, 3: 40, 4: 20, 5: 10, 6: 99}
    runs = create_df(
        spark,
        "runs",
        [{"run_id": run_id, "started_at": at(t)} for run_id, t in start_times.items()],
    )
    examples = create_df(
        spark,
        "metric_events",
        [make_event(run_id, run_id=run_id) for run_id in (1, 2, 3, 4, 5, 7)],
    )
    train_df, holdout_df = split_by_run(examples, runs, ["seq"])
    assert (
        collect_sorted_tuples(train_df, "run_id"),
        collect_sorted_tuples(holdout_df, "run_id"),
    ) == ([(2,), (4,), (5,)], [(1,), (3,)])


def test_miss_latency_model_outperforms_median_baseline(spark, large_dir):
    rows = predictions.miss_latency_model(spark, large_dir).toPandas()
    training_median_sql = f"""
        SELECT median(latencia_ms) FROM metric_events JOIN runs USING (run_id)
        WHERE outcome = 'miss_ok' AND latencia_ms > 0 AND run_id NOT IN {rows.run_id.unique().tolist()}
    """
    median = run_sql(training_median_sql, large_dir)[0][0].as_py()
    model_error, baseline_error = (
        np.abs(np.log(predicted / rows.actual_ms)).mean()
        for predicted in (rows.predicted_ms, median)
    )
    assert model_error <= 0.8 * baseline_error


def test_dead_letter_risk_model_meets_auc_threshold(spark, large_dir):
    rows = predictions.dead_letter_risk_model(spark, large_dir).toPandas()
    pairwise_diffs = np.subtract.outer(
        rows.risk[rows.ended_dead].to_numpy(), rows.risk[~rows.ended_dead].to_numpy()
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.75


def test_scenario_classifier_meets_accuracy_threshold(spark, large_dir):
    rows = predictions.scenario_classifier(spark, large_dir).toPandas()
    assert (rows.scenario == rows.predicted_scenario).mean() >= 0.7


def test_backlog_forecast_outperforms_persistence_baseline(spark, large_dir):
    rows = predictions.backlog_forecast(spark, large_dir).toPandas()
    assert (rows.predicted_lag - rows.actual_lag).abs().mean() < (
        rows.lag_total - rows.actual_lag
    ).abs().mean()


def test_backlog_forecast_has_no_lookahead_leakage(spark):
    history = [0, 5, 40, 0, 80, 70]
    samples = create_df(
        spark,
        "backlog_samples",
        make_lag_samples(1, history + [0] * 6)
        + make_lag_samples(2, history + [900] * 6),
    )
    forecast = (
        BacklogForecast((0.5,) * len(TRENDS))
        .predict(backlog_trends(samples))
        .where("t_rel < 6")
    )
    assert len(set(collect_sorted_tuples(forecast, "t_rel", "predicted_lag"))) == len(
        history
    )


@pytest.fixture(scope="module")
def single_run_dir(tmp_path_factory):
    tables = generate_edge_case_tables()
    return write_tables(
        tmp_path_factory.mktemp("single"), tables | {"runs": tables["runs"][:1]}
    )


@pytest.mark.parametrize("tables", ["odd_dir", "single_run_dir"])
@pytest.mark.parametrize(
    ("query", "is_usable"),
    [
        (
            predictions.miss_latency_model,
            lambda row: 0 < row["predicted_ms"] < math.inf,
        ),
        (predictions.dead_letter_risk_model, lambda row: 0 <= row["risk"] <= 1),
        (
            predictions.scenario_classifier,
            lambda row: row["predicted_scenario"] in ("outage", "steady", None),
        ),
        (
            predictions.backlog_forecast,
            lambda row: 0 <= row["predicted_lag"] < math.inf,
        ),
    ],
)
def test_edge_case_predictions_are_valid_even_without_training_runs(
    spark, request, tables, query, is_usable
):
    rows = collect_dicts(query(spark, request.getfixturevalue(tables)))
    assert rows and all(map(is_usable, rows))


def make_run_with_backlog(run_id: int, cause: str | None) -> dict[str, list[dict]]:
    """Build a synthetic 100 s run at 2 requests/s, with a backlog from 20 s to 40 s due to `cause`, if given."""
    tables = {"metric_events": [], "requests": [], "offset_snapshots": []}
    for t in range(100):
        active_cause = cause if 20 <= t < 40 else None
        is_cache_miss = active_cause == "cold_cache" or cause == "too_few_consumers"
        event_overrides = (
            {"outcome": "miss_ok", "latencia_ms": 900} if is_cache_miss else {}
        )
        request_count = 20 if active_cause == "traffic_spike" else 2
        tables["metric_events"] += [
            make_event(t, t, run_id=run_id, **event_overrides)
        ] * request_count
        tables["requests"] += [make_request(t, t, run_id=run_id)] * request_count
        error = {"status_code": 503 if active_cause == "failing_service" else 400}
        tables["requests"].append(
            make_request(t, t, run_id=run_id, topic="queries.retry", last_error=error)
        )
        poll = {
            "run_id": run_id,
            "sampled_at": at(t),
            "topic": "queries.main",
            "end_offset": 50 if active_cause else 0,
        }
        tables["offset_snapshots"].append(poll)
    tables["metric_events"].append({"seq": 100, "run_id": run_id})
    return tables | {"runs": [{"run_id": run_id, "rate_per_s": 2.0, "consumers": 1}]}


def test_diagnosis_identifies_each_root_cause(either_spark):
    causes = [
        "traffic_spike",
        "failing_service",
        "cold_cache",
        "too_few_consumers",
        "unexplained",
    ]
    runs = [
        make_run_with_backlog(run_id, cause)
        for run_id, cause in enumerate([*causes, None])
    ]
    inputs = [
        create_df(either_spark, name, [row for run in runs for row in run[name]])
        for name in runs[0]
    ]
    actual = collect_sorted_tuples(
        diagnose_incidents(*inputs),
        "run_id",
        "cause",
        "started_at",
        "ended_at",
        "peak_backlog",
    )
    assert actual == [
        (run_id, cause, at(20), at(40), 50) for run_id, cause in enumerate(causes)
    ]


def test_most_diagnoses_match_scenario_root_cause(spark, large_dir):
    expected_causes = {
        "burst": "traffic_spike",
        "outage": "failing_service",
        "flaky": "failing_service",
        "steady": "cold_cache",
        "single_consumer": "too_few_consumers",
    }
    diagnoses = collect_sorted_tuples(
        incidents.incident_diagnosis(spark, large_dir), "scenario", "cause"
    )
    for scenario, cause in expected_causes.items():
        cause_counts = Counter(
            diagnosed_cause
            for run_scenario, diagnosed_cause in diagnoses
            if run_scenario == scenario
        )
        assert cause_counts[cause] > cause_counts.total() / 2
