"""Command-line option definitions and option groups shared across commands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from zonepulse.cli.inputs import Inputs
from zonepulse.operators.dashboard import BUCKET_S, LOOKBACK_S
from zonepulse.operators.request_flow import ConsumerSettings
from zonepulse.operators.windows import LATENESS, SLIDE, WINDOW
from zonepulse.plans import catalog
from zonepulse.sources.topics import EARLIEST, LATEST
from zonepulse.streaming.runner import TRIGGER
from zonepulse.streaming.topic_consumers import MODES


@dataclass(frozen=True)
class Command:
    """A subcommand's name, handler and options. The handler's docstring is used as the help text."""

    name: str
    run: Callable[[Inputs, Namespace], None]
    options: tuple[str, ...] = ()


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` connector option."""
    name, value = text.split("=", 1)
    return name, value


def _settings(help_text: str) -> dict:
    return _optional_option(
        f"{help_text}; may be repeated",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )


def _required_option(help_text: str, **kwargs: object) -> dict:
    return {"help": help_text, "required": True, **kwargs}


def _optional_option(help_text: str, **kwargs: object) -> dict:
    return {"help": help_text, **kwargs}


def _option_with_default(help_text: str, default: object, **kwargs: object) -> dict:
    return {
        "help": f"{help_text} (default: {default})",
        "default": default,
        "type": type(default),
        **kwargs,
    }


OPTIONS = {
    "name": _optional_option(
        "the query; see the list command", choices=list(catalog()), metavar="NAME"
    ),
    "--data": _optional_option("folder that holds the input tables as NAME.parquet"),
    "--files": _required_option("folder of input files"),
    "--previous": _required_option(
        "folder of the earlier summaries, which may be missing"
    ),
    "--buildings": _optional_option(
        "target of load-buildings, in place of the buildings table"
    ),
    "--event-log": _optional_option(
        "log folders of consume or record, in place of the metric_events table",
        nargs="+",
    ),
    "--windows": _optional_option(
        "target of metrics-stream, in place of the window_updates table"
    ),
    "--topics": _required_option("folder of the topics, or kafka://HOST:PORT"),
    "--topic-option": _settings("option for the topics' connector"),
    "--messages-per-trigger": _optional_option(
        "most messages in a micro-batch (default: all that are waiting)", type=int
    ),
    "--mode": _option_with_default(
        "which request topics to consume", "both", choices=list(MODES)
    ),
    "--answer-store": _optional_option(
        "folder of the answers that consumers share (default: inside the target)"
    ),
    "--target": _required_option("folder for the job's output"),
    "--reports": _required_option("report folder"),
    "--out": _optional_option(
        "new folder for the result; without it, the first rows are shown"
    ),
    "--format": _option_with_default(
        "file format of --out", "parquet", choices=("parquet", "json", "csv")
    ),
    "--delivery": _required_option(
        "name of this set of messages; a folder of topics takes each name once"
    ),
    "--run-id": _required_option("the run", type=int),
    "--run-ids": _optional_option(
        "the runs to cover (default: all)", type=int, nargs="+"
    ),
    "--scenarios": _optional_option("the scenarios to cover (default: all)", nargs="+"),
    "--limit": _option_with_default("events per run; 0 means all", 100),
    "--as-of": _optional_option(
        "viewing time (default: the end of each run's last window)", type=instant
    ),
    "--lookback-s": _option_with_default(
        "seconds shown before the viewing time", LOOKBACK_S
    ),
    "--bucket-s": _option_with_default("seconds per point", BUCKET_S),
    "--window": _option_with_default("window length", WINDOW),
    "--slide": _option_with_default("time between window starts", SLIDE),
    "--lateness": _option_with_default(
        "how long after its end a window takes events", LATENESS
    ),
    "--starting": _option_with_default(
        "where a new checkpoint starts reading", LATEST, choices=(EARLIEST, LATEST)
    ),
    "--checkpoint": _optional_option("checkpoint folder (default: inside the target)"),
    "--search-nodes": _optional_option(
        "Elasticsearch nodes that also get every changed window"
    ),
    "--search-option": _settings(
        "option for the Elasticsearch connector, such as es.nodes.wan.only=true"
    ),
    "--trigger": _option_with_default("time between micro-batches", TRIGGER),
    "--once": _optional_option("work off what is waiting and end", action="store_true"),
    "--clock": _optional_option(
        "time given to events that have none (default: now)", type=instant
    ),
    "--ttl-s": _option_with_default(
        "seconds for which a stored answer serves", float(ConsumerSettings.ttl_s)
    ),
    "--max-attempts": _option_with_default(
        "attempts before a request is dead-lettered", ConsumerSettings.max_attempts
    ),
    "--backoff-ms": _option_with_default(
        "delay before a retry", ConsumerSettings.backoff_ms
    ),
    "--consumer-id": _option_with_default(
        "name of this consumer in its events", ConsumerSettings.consumer_id
    ),
    "--strict-keys": _optional_option(
        "store histograms per threshold", action="store_true"
    ),
}

BUILDING_OPTIONS = ("--data", "--buildings")
EVENT_OPTIONS = ("--data", "--event-log")
STORED_WINDOW_OPTIONS = ("--data", "--windows")
OUTPUT_OPTIONS = ("--out", "--format")
STREAM_OPTIONS = ("--target", "--trigger", "--once")
TOPIC_OPTIONS = ("--topics", "--topic-option", "--messages-per-trigger")
