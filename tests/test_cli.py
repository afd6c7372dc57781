"""End-to-end tests for the CLI commands, chained as in a deployment."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.rows import at, make_request, collect_sorted_tuples, write_tables
from zonepulse.cli import batch, build_parser, main, streams
from zonepulse.jobs import reports

OTHER_COMMANDS = [
    "query zone_count --format csv --out {out}",
    "assign-zones --target {out}",
    "merge-totals --files {empty} --target {out}",
    "answer --target {out}",
    "replay-dead-letters --topics {out}-topics --target {out}",
    "decode --target {out}",
    "latest-events --limit 3 --out {out}",
    "backfill --target {out}",
    "sample-backlog --reports {out}",
    "export-windows --reports {out}",
    "freshness --reports {out}",
    "dashboard --as-of 2024-01-01T00:05 --out {out}",
    "evaluate --scenarios steady --reports {out}",
    "intake --topics {out}-topics --target {out} --once",
    "replay-failures --target {out}",
    "live --topics {out}-topics --target {out} --once",
    "store-windows --target {out} --once",
    "dedup --target {out} --once",
    "count-runs --target {out} --once",
    "track-completion --target {out} --once",
    "alert --target {out} --once",
    "zone-totals --target {out} --once",
    "top-zones --target {out} --once",
]


def run(command_line: str) -> None:
    main(command_line.split())


def test_end_to_end_pipeline_produces_scenario_comparison(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files/a.csv").write_text(
        "latitude,longitude,area_in_meters,confidence\n-33.425,-70.61,10,0.5\n"
    )
    requests = [
        make_request(1, 1),
        make_request(2, 2),
        make_request(3, 3),
        make_request(4, 4, zone_id="Z9"),
    ]
    runs = [{"run_id": 1, "scenario": "steady", "started_at": at(0)}]
    base_dir = write_tables(tmp_path, {"requests": requests, "runs": runs})
    topics_arg = f"--topics {base_dir}/topics"
    report_dir = f"{base_dir}/reports"

    run(f"load-buildings --files {base_dir}/files --target {base_dir}/buildings")
    run(f"publish --data {base_dir} {topics_arg} --delivery first")
    for mode in ("main", "retry"):
        options = f"--mode {mode} --buildings {base_dir}/buildings --max-attempts 2"
        run(f"consume {topics_arg} {options} --target {base_dir}/consumer --once")
    log_dirs = f"{base_dir}/consumer/main/log {base_dir}/consumer/retry/log"
    run(
        f"record --event-log {log_dirs} {topics_arg} --target {base_dir}/recorder --once"
    )
    run(
        f"metrics-stream {topics_arg} --starting earliest --target {base_dir}/metrics --once"
    )
    run(f"run-stats --event-log {base_dir}/recorder/log --reports {report_dir}")
    run(f"summarize --windows {base_dir}/metrics --reports {report_dir}")
    run(f"compare --data {base_dir} --reports {report_dir}")

    assert collect_sorted_tuples(
        reports.RUN_STATS.read(spark, report_dir), "total_events", "dlq_rate_pct"
    ) == [(5, 25.0)]
    comparison_df = reports.SCENARIO_COMPARISON.read(spark, report_dir)
    assert collect_sorted_tuples(
        comparison_df, "scenario", "windows", "hit_rate_avg", "retry_rate_max"
    ) == [("steady", 2, 0.6667, 0.2)]


def test_other_commands_write_output_for_edge_case_tables(spark, odd_dir, tmp_path):
    (tmp_path / "empty").mkdir()
    command_names = [command_line.split()[0] for command_line in OTHER_COMMANDS]

    def run_on_edge_case_tables(command_line: str, name: str) -> None:
        run(
            f"{command_line} --data {odd_dir}".format(
                out=tmp_path / name, empty=tmp_path / "empty"
            )
        )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_on_edge_case_tables, OTHER_COMMANDS, command_names))
    assert [name for name in command_names if not (tmp_path / name).is_dir()] == []


def test_list_prints_queries_with_descriptions(capsys):
    run("list")
    assert "zone_count: Q1: the number of buildings" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", [*batch.COMMANDS, *streams.COMMANDS], ids=lambda command: command.name
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.name, "--help"])
    assert command.run.__doc__.split()[0] in capsys.readouterr().out


def test_missing_input_error_names_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="--data"):
        run(f"run-stats --reports {tmp_path}")
