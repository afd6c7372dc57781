"""CLI commands for batch jobs."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame

from zonepulse.cli.inputs import Inputs
from zonepulse.cli.options import (
    BUILDING_OPTIONS,
    EVENT_OPTIONS,
    OUTPUT_OPTIONS,
    STORED_WINDOW_OPTIONS,
    TOPIC_OPTIONS,
    Command,
)
from zonepulse.jobs import buildings, metrics, reports, requests
from zonepulse.operators.dashboard import dashboard
from zonepulse.operators.run_stats import latest_events
from zonepulse.plans import catalog
from zonepulse.sources.event_log import EventLog


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.save(args.out, args.format, header=True)
    else:
        df.show(truncate=False)


def _list_queries(inputs: Inputs, args: Namespace) -> None:
    """List the predefined queries."""
    print(
        "".join(
            f"{name}: {inspect.getdoc(query)}\n" for name, query in catalog().items()
        ),
        end="",
    )


def _run_query(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(catalog()[args.name](inputs.spark, inputs.data_dir()), args)


def _load_buildings(inputs: Inputs, args: Namespace) -> None:
    """Load plain or gzipped building CSV files into a table, keeping only buildings inside a zone."""
    buildings.load_buildings(inputs.spark, args.files, inputs.zones(), args.target)


def _assign_zones(inputs: Inputs, args: Namespace) -> None:
    """Write each building once per zone that contains it."""
    buildings.write_buildings_by_zone(inputs.buildings(), args.target, inputs.zones())


def _merge_totals(inputs: Inputs, args: Namespace) -> None:
    """Merge building files into the stored zone totals, skipping files already merged."""
    totals = buildings.ZoneTotals(inputs.zones(), args.target)
    totals.start_from(inputs.buildings())
    totals.merge(args.files)


def _publish(inputs: Inputs, args: Namespace) -> None:
    """Publish the requests table as keyed JSON messages."""
    requests.publish_requests(inputs.table("requests"), inputs.topics(), args.delivery)


def _answer(inputs: Inputs, args: Namespace) -> None:
    """Compute answers for all main and retry requests and write them to a table."""
    requests.write_answers(
        inputs.table("requests"), inputs.buildings(), inputs.zones(), args.target
    )


def _replay_dead_letters(inputs: Inputs, args: Namespace) -> None:
    """Replay valid, unanswered dead letters to the main topic, tracking the replayed ones in the target."""
    requests_df = inputs.table("requests")
    requests.replay_dead_letters(
        requests_df, inputs.events(), inputs.zones(), inputs.topics(), args.target
    )


def _decode(inputs: Inputs, args: Namespace) -> None:
    """Decode raw metric messages into typed events and quarantine invalid messages."""
    metrics.DecodedMessages(inputs.spark, args.target).load(
        inputs.table("metric_messages")
    )


def _get_latest_events(inputs: Inputs, args: Namespace) -> None:
    """Output the latest events for each run, oldest first."""
    _write_or_show(
        latest_events(inputs.events(), args.limit).orderBy("run_id", "row_no"), args
    )


def _reset_log(inputs: Inputs, args: Namespace) -> None:
    """Clear one run's events from the target event log."""
    EventLog(inputs.spark, args.target).reset(args.run_id)


def _backfill(inputs: Inputs, args: Namespace) -> None:
    """Backfill the windows of every run in the event log, with all late events and exact percentiles."""
    metrics.backfill_windows(inputs.events(), args.target, args.window, args.slide)


def _report_run_stats(inputs: Inputs, args: Namespace) -> None:
    """Write each run's throughput, latency and failure rates as JSON."""
    reports.report_run_stats(
        inputs.events(), args.reports, inputs.optional_table("runs")
    )


def _sample_backlog(inputs: Inputs, args: Namespace) -> None:
    """Write each run's backlog time series as CSV."""
    reports.sample_backlog(
        inputs.table("offset_snapshots"), inputs.events(), args.reports
    )


def _export_windows(inputs: Inputs, args: Namespace) -> None:
    """Write each run's current windows as CSV."""
    reports.export_windows(inputs.windows(), args.reports)


def _summarize(inputs: Inputs, args: Namespace) -> None:
    """Summarize runs as JSON, using their windows and the backlog time series in the report directory."""
    reports.summarize_runs(inputs.windows(), args.reports, args.run_ids)


def _compare(inputs: Inputs, args: Namespace) -> None:
    """Combine the summaries in the report directory into a comparison table with one row per scenario."""
    reports.compare_scenarios(inputs.table("runs"), args.reports)


def _compare_files(inputs: Inputs, args: Namespace) -> None:
    """Build the scenario comparison table from SCENARIO_aggregated.csv and SCENARIO_backlog.csv files."""
    reports.compare_scenario_files(inputs.spark, args.files, args.reports)


def _gather_summaries(inputs: Inputs, args: Namespace) -> None:
    """Build the scenario comparison table from SCENARIO_resumen.json files."""
    reports.gather_summary_files(inputs.spark, args.files, args.reports)


def _diff_summaries(inputs: Inputs, args: Namespace) -> None:
    """Compare each metric across current and previous directories of SCENARIO_resumen.json files."""
    reports.compare_summary_folders(
        inputs.spark, args.files, args.previous, args.reports
    )


def _report_freshness(inputs: Inputs, args: Namespace) -> None:
    """Report the delay between each window's end and the time it became visible."""
    reports.report_freshness(inputs.windows(), args.reports)


def _build_dashboard(inputs: Inputs, args: Namespace) -> None:
    """Compute the time series for the five dashboard panels."""
    series_df = dashboard(inputs.windows(), args.as_of, args.lookback_s, args.bucket_s)
    _write_or_show(series_df.orderBy("run_id", "bucket_start"), args)


def _evaluate(inputs: Inputs, args: Namespace) -> None:
    """Write each run's windows, backlog time series and summary, plus a run comparison table."""
    offsets_df = inputs.table("offset_snapshots")
    runs_df = inputs.table("runs")
    reports.evaluate_runs(
        inputs.events(), offsets_df, runs_df, args.reports, args.scenarios
    )


COMMANDS = (
    Command("list", _list_queries),
    Command("query", _run_query, ("name", "--data", *OUTPUT_OPTIONS)),
    Command("load-buildings", _load_buildings, ("--files", "--data", "--target")),
    Command("assign-zones", _assign_zones, (*BUILDING_OPTIONS, "--target")),
    Command("merge-totals", _merge_totals, ("--files", *BUILDING_OPTIONS, "--target")),
    Command("publish", _publish, ("--data", *TOPIC_OPTIONS, "--delivery")),
    Command("answer", _answer, (*BUILDING_OPTIONS, "--target")),
    Command(
        "replay-dead-letters",
        _replay_dead_letters,
        (*EVENT_OPTIONS, *TOPIC_OPTIONS, "--target"),
    ),
    Command("decode", _decode, ("--data", "--target")),
    Command(
        "latest-events",
        _get_latest_events,
        (*EVENT_OPTIONS, "--limit", *OUTPUT_OPTIONS),
    ),
    Command("reset-log", _reset_log, ("--target", "--run-id")),
    Command("backfill", _backfill, (*EVENT_OPTIONS, "--target", "--window", "--slide")),
    Command("run-stats", _report_run_stats, (*EVENT_OPTIONS, "--reports")),
    Command("sample-backlog", _sample_backlog, (*EVENT_OPTIONS, "--reports")),
    Command("export-windows", _export_windows, (*STORED_WINDOW_OPTIONS, "--reports")),
    Command(
        "summarize", _summarize, (*STORED_WINDOW_OPTIONS, "--reports", "--run-ids")
    ),
    Command("compare", _compare, ("--data", "--reports")),
    Command("compare-files", _compare_files, ("--files", "--reports")),
    Command("gather-summaries", _gather_summaries, ("--files", "--reports")),
    Command("diff-summaries", _diff_summaries, ("--files", "--previous", "--reports")),
    Command("freshness", _report_freshness, (*STORED_WINDOW_OPTIONS, "--reports")),
    Command(
        "dashboard",
        _build_dashboard,
        (
            *STORED_WINDOW_OPTIONS,
            "--as-of",
            "--lookback-s",
            "--bucket-s",
            *OUTPUT_OPTIONS,
        ),
    ),
    Command("evaluate", _evaluate, (*EVENT_OPTIONS, "--reports", "--scenarios")),
)
