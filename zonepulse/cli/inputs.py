"""Resolve command inputs from the tables under ``--data`` or from an upstream job's output."""

from argparse import Namespace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from zonepulse.folders import Folder
from zonepulse.jobs.buildings import read_loaded_buildings
from zonepulse.operators.windows import current_windows
from zonepulse.session import build_session
from zonepulse.sources.event_log import EventLog
from zonepulse.sources.search_index import SearchIndex
from zonepulse.sources.tables import read_table, stream_table, create_zone_table
from zonepulse.sources.topics import Topics, open_topics
from zonepulse.streaming.windows import MetricsStream


class Inputs:
    """Input sources configured by a command's options."""

    def __init__(self, args: Namespace):
        self._args = args

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(f"zonepulse {self._args.command.name}", self._args.master)

    def data_dir(self) -> str:
        if not self._args.data:
            raise SystemExit(
                f"zonepulse {self._args.command.name}: --data is needed to find the input tables"
            )
        return self._args.data

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir(), name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir(), name)

    def topics(self) -> Topics:
        options = dict(self._args.topic_option)
        rate_limit = self._args.messages_per_trigger
        return open_topics(
            self.spark,
            self._args.topics,
            options=options,
            messages_per_trigger=rate_limit,
        )

    def search_index(self) -> SearchIndex | None:
        nodes = self._args.search_nodes
        return (
            SearchIndex(nodes, options=dict(self._args.search_option))
            if nodes
            else None
        )

    def optional_table(self, name: str) -> DataFrame | None:
        table_exists = self._args.data and Folder(self.spark, self._args.data).holds(
            f"{name}.parquet"
        )
        return self.table(name) if table_exists else None

    def zones(self) -> DataFrame:
        """Return the zones table, or the default zones if ``--data`` is not set."""
        return self.table("zones") if self._args.data else create_zone_table(self.spark)

    def buildings(self) -> DataFrame:
        buildings_path = self._args.buildings
        return (
            read_loaded_buildings(self.spark, buildings_path)
            if buildings_path
            else self.table("buildings")
        )

    def events(self) -> DataFrame:
        event_dfs = [
            EventLog(self.spark, log_path).read()
            for log_path in self._args.event_log or ()
        ]
        return (
            reduce(DataFrame.union, event_dfs)
            if event_dfs
            else self.table("metric_events")
        )

    def event_stream(self) -> DataFrame:
        event_dfs = [
            EventLog(self.spark, log_path).stream()
            for log_path in self._args.event_log or ()
        ]
        return (
            reduce(DataFrame.union, event_dfs)
            if event_dfs
            else self.stream("metric_events")
        )

    def windows(self) -> DataFrame:
        path = self._args.windows
        return (
            MetricsStream(self.spark, path).read()
            if path
            else current_windows(self.table("window_updates"))
        )
