"""Tests for report output, read as plain CSV and JSON files."""

import csv
import json
from pathlib import Path

import pytest

from tests.rows import (
    T0,
    at,
    make_event,
    create_df,
    make_lag_samples,
    collect_sorted_tuples,
    make_window_write,
)
from zonepulse import schemas
from zonepulse.jobs import reports
from zonepulse.jobs.metrics import backfill_windows
from zonepulse.sources.reports import read_scenario_files
from zonepulse.sources.summary_files import SUMMARY, write_summary_files

pytestmark = pytest.mark.side_by_side

RUNS = [
    {"run_id": 1, "scenario": "steady", "started_at": at(0)},
    {"run_id": 2, "scenario": "burst", "started_at": at(0)},
    {"run_id": 3, "scenario": "steady", "started_at": at(60)},
]


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for file in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def read_json_reports(directory: Path) -> dict[int, dict]:
    return {
        int(file.parent.name.split("=")[1]): json.loads(file.read_text())
        for file in directory.glob("*/*.json")
    }


def make_main_lag_sample(run_id: int, t: float, lag: int) -> dict:
    return {
        "run_id": run_id,
        "sampled_at": at(t),
        "topic": "queries.main",
        "partition_no": 0,
        "end_offset": lag,
    }


def test_exported_windows_have_fixed_columns_in_time_order(either_spark, tmp_path):
    updates = [
        make_window_write(n, -30 * n, run_id=1 + n // 20, ok_events=n)
        for n in range(22)
    ]
    reports.export_windows(
        create_df(either_spark, "window_updates", updates), str(tmp_path)
    )
    assert [
        row["ok_events"]
        for row in read_csv_rows(tmp_path / "windows/version=0/run_id=2")
    ] == ["21", "20"]
    rows = read_csv_rows(tmp_path / "windows/version=0/run_id=1")
    assert list(rows[0]) == [
        "window_start",
        "window_end",
        *schemas.WINDOW_METRICS.names,
    ]
    assert [int(row["ok_events"]) for row in rows] == list(reversed(range(20)))
    assert (rows[-1]["window_end"], rows[-1]["hit_rate"]) == (
        "2024-01-01T00:01:00.000000Z",
        "",
    )

    reports.export_windows(
        create_df(either_spark, "window_updates", [make_window_write(1, ok_events=5)]),
        str(tmp_path),
    )
    exported_df = reports.WINDOWS.read(either_spark, str(tmp_path))
    assert collect_sorted_tuples(exported_df, "run_id", "ok_events") == [
        (1, 5),
        (2, 20),
        (2, 21),
    ]


def test_backfill_overwrites_only_rebuilt_runs(spark, tmp_path):
    for events in (
        [make_event(1, 0), make_event(2, 0, run_id=2)],
        [make_event(3, 600)],
    ):
        stored_df = backfill_windows(
            create_df(spark, "metric_events", events),
            str(tmp_path),
            "5 minutes",
            "5 minutes",
        )
    assert collect_sorted_tuples(stored_df, "run_id", "window_start") == [
        (1, at(600)),
        (2, at(0)),
    ]


def test_writes_stats_json_for_each_run(spark, tmp_path):
    events_df = create_df(
        spark, "metric_events", [make_event(1), make_event(2, outcome=None, tipo=None)]
    )
    reports.report_run_stats(events_df, str(tmp_path), create_df(spark, "runs", RUNS))
    stats_by_run = read_json_reports(tmp_path / "stats/version=0")
    assert stats_by_run[1]["outcomes"] == {"hit": 1, "unknown": 1}
    assert stats_by_run[1]["by_type"]["Q1"]["p95_ms"] == 1.0
    assert stats_by_run[2] == {"total_events": 0}


def test_backlog_series_is_rounded_only_on_export(spark, tmp_path):
    offsets_df = create_df(
        spark,
        "offset_snapshots",
        [make_main_lag_sample(1, 3.12345, 4), make_main_lag_sample(1, 0, 0)],
    )
    events_df = create_df(
        spark,
        "metric_events",
        [
            make_event(1, 1),
            make_event(2, 2),
            make_event(3, 3, outcome="retry"),
            make_event(4, 4),
        ],
    )
    backlog_df = reports.sample_backlog(offsets_df, events_df, str(tmp_path))
    first, second = read_csv_rows(tmp_path / "backlog/version=0/run_id=1")
    assert list(first) == schemas.BACKLOG_FIELDS.names
    assert first["ts"] == "1704067200.000"
    assert list(map(float, second.values())) == [
        3.12,
        T0 + 3.123,
        4,
        0,
        0,
        4,
        1,
        1,
        1,
        33.333,
        0,
        0,
        2,
        3,
    ]
    assert collect_sorted_tuples(backlog_df, "t_rel", "total_events") == [
        (0, 0),
        (3.12345, 3),
    ]


def test_comparison_uses_latest_run_per_scenario(spark, tmp_path):
    runs_df = create_df(spark, "runs", RUNS)
    assert reports.compare_scenarios(runs_df, str(tmp_path)).isEmpty()
    assert not (tmp_path / "scenario_comparison").exists()

    updates = [
        make_window_write(run_id, run_id=run_id, hit_rate=run_id / 7)
        for run_id in (1, 2, 3)
    ]
    reports.summarize_runs(create_df(spark, "window_updates", updates), str(tmp_path))
    reports.export_backlog(
        create_df(spark, "backlog_samples", make_lag_samples(3, [0, 10, 0])),
        str(tmp_path),
    )
    reports.summarize_runs(
        create_df(spark, "window_updates", updates), str(tmp_path), run_ids=[3]
    )
    assert read_json_reports(tmp_path / "summaries/version=1").keys() == {3}

    reports.compare_scenarios(runs_df, str(tmp_path))
    rows = read_csv_rows(tmp_path / "scenario_comparison/version=0")
    assert list(rows[0]) == ["scenario", *schemas.SUMMARY_METRICS.names]
    assert [
        (row["scenario"], row["hit_rate_avg"], row["backlog_avg"]) for row in rows
    ] == [
        ("burst", "0.2857", ""),
        ("steady", "0.4286", "3.3"),
    ]


def test_freshness_report_skips_unparseable_timestamps(spark, tmp_path):
    updates = [
        make_window_write(1, 0, ingested_at="2024-01-01T00:01:02.346Z"),
        make_window_write(2, 30, ingested_at="soon"),
    ]
    reports.report_freshness(create_df(spark, "window_updates", updates), str(tmp_path))
    assert [
        row["viz_latency_s"]
        for row in read_csv_rows(tmp_path / "freshness/version=0/run_id=1")
    ] == ["2.35"]
    assert [
        row["p95_s"]
        for row in read_csv_rows(tmp_path / "freshness_summary/version=0/run_id=1")
    ] == ["2.3"]


def test_freshness_report_overwrites_exactly_the_input_runs(spark, tmp_path):
    valid_timestamp = at(61).isoformat()
    for timestamps in (
        {1: valid_timestamp, 2: valid_timestamp},
        {2: "soon", 3: valid_timestamp},
    ):
        updates = [
            make_window_write(run_id, run_id=run_id, ingested_at=ts)
            for run_id, ts in timestamps.items()
        ]
        reports.report_freshness(
            create_df(spark, "window_updates", updates), str(tmp_path)
        )
    for report in (reports.FRESHNESS, reports.FRESHNESS_SUMMARY):
        assert collect_sorted_tuples(report.read(spark, str(tmp_path)), "run_id") == [
            (1,),
            (3,),
        ]


def test_rerun_without_offsets_or_event_times_clears_stale_output(spark, tmp_path):
    runs_df = create_df(spark, "runs", RUNS)
    for offsets, events in (
        ([make_main_lag_sample(1, 0, 9)], [make_event(2, run_id=2)]),
        ([], [make_event(2, run_id=2, ts=0.0)]),
    ):
        events_df = create_df(spark, "metric_events", [make_event(1), *events])
        reports.evaluate_runs(
            events_df,
            create_df(spark, "offset_snapshots", offsets),
            runs_df,
            str(tmp_path),
        )
        backfilled_df = backfill_windows(events_df, f"{tmp_path}/backfill")
    assert reports.BACKLOG.read(spark, str(tmp_path)).isEmpty()
    for df in (
        backfilled_df,
        *(
            report.read(spark, str(tmp_path))
            for report in (reports.WINDOWS, reports.SUMMARIES)
        ),
    ):
        assert set(collect_sorted_tuples(df, "run_id")) == {(1,)}


def test_reevaluating_one_scenario_preserves_others_in_comparison(spark, tmp_path):
    offsets_df = create_df(spark, "offset_snapshots", [make_main_lag_sample(2, 0, 9)])
    runs_df = create_df(spark, "runs", RUNS)
    for num_copies, scenarios in ((1, None), (2, ["burst"])):
        events_df = create_df(
            spark,
            "metric_events",
            [make_event(1), make_event(2, run_id=2)] * num_copies,
        )
        reports.evaluate_runs(events_df, offsets_df, runs_df, str(tmp_path), scenarios)
    rows = read_csv_rows(tmp_path / "run_comparison/version=1")
    assert [
        (row["scenario"], row["throughput_max_per_min"], row["backlog_max"])
        for row in rows
    ] == [
        ("burst", "2.0", "9.0"),
        ("steady", "1.0", ""),
    ]


def test_reads_and_compares_scenario_files(spark, tmp_path):
    window_line = "2024-01-01T00:00:00.000Z,2024-01-01T00:01:00.000Z,4,3,1,2,1,0,3.0,,9.5,0.3333,0.25"
    (tmp_path / "one_consumer_aggregated.csv").write_text(
        f"{','.join(reports.WINDOWS.schema.names)}\r\n{window_line}\r\n"
    )
    samples = [
        f"{t},0,{lag},0,0,{lag},0,0,0,0,0,0,0,0" for t, lag in ((0, 8), (1.5, 0))
    ]
    (tmp_path / "one_consumer_backlog.csv").write_text(
        "\n".join([",".join(schemas.BACKLOG_FIELDS.names), *samples])
    )
    comparison_df = reports.compare_scenario_files(
        spark, str(tmp_path), f"{tmp_path}/reports"
    )
    assert collect_sorted_tuples(comparison_df) == [
        ("one_consumer", 1, 3, 3, 0, 9.5, 0.3333, 0.25, 0, 8, 4, 1.5, 1.5)
    ]

    (tmp_path / "burst_summary.json").write_text(
        json.dumps({"dlq_total": 2, "note": "dropped"}, indent=2)
    )
    summaries_df = read_scenario_files(
        spark, str(tmp_path), "_summary.json", schemas.SUMMARY_METRICS
    )
    assert collect_sorted_tuples(
        summaries_df, "scenario", "dlq_total", "backlog_max"
    ) == [("burst", 2, None)]


def test_compares_summary_directories_using_only_their_files(spark, tmp_path):
    current_dir, previous_dir, report_dir = (
        tmp_path / name for name in ("current", "previous", "reports")
    )
    summaries = [
        {"scenario": name, "windows": 6, "dlq_total": 1}
        for name in ("burst", "Burst", "../ñ", "")
    ]
    write_summary_files(create_df(spark, SUMMARY, summaries), str(current_dir))
    summary_json = (current_dir / "burst_resumen.json").read_text()
    assert summary_json == json.dumps(
        {"escenario": "burst", "ventanas": 6, "dlq_total": 1}, indent=2
    )
    assert (
        len(
            collect_sorted_tuples(
                reports.gather_summary_files(spark, str(current_dir), str(report_dir))
            )
        )
        == 4
    )
    assert (
        reports.compare_summary_folders(
            spark, str(current_dir), str(previous_dir), str(report_dir)
        ).count()
        == 4 * 12
    )

    previous_dir.mkdir()
    (previous_dir / "old_resumen.json").write_text(
        '{"escenario": "burst", "ventanas": 4, "dlq_total": 0, "note": "x"}'
    )
    (previous_dir / "notes.json").write_text('{"escenario": "Burst", "ventanas": 1}')
    reports.compare_summary_folders(
        spark, str(current_dir), str(previous_dir), str(report_dir)
    )
    rows = [
        list(row.values())
        for row in read_csv_rows(report_dir / "summary_changes/version=1")
    ]
    assert rows == sorted(rows)
    rows_with_previous = [row[1:] for row in rows if row[3]]
    assert rows_with_previous == [
        ["dlq_total", "1.0", "0.0", ""],
        ["windows", "6.0", "4.0", "1.5"],
    ]
