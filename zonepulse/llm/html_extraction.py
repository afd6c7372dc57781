"""Main-text extraction with one wrapper per host, inferred from all of that host's pages.

Each task pre-aggregates its pages into partial wrappers, and only those are shuffled and merged. The wrappers
are then joined to the pages, so a heavily skewed host is distributed across all tasks in both passes.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.html_tree import parse_page
from zonepulse.llm.main_text import extract_main_text
from zonepulse.llm.steps import pack_row_struct
from zonepulse.llm.texts import block_slices, text_bytes
from zonepulse.llm.wrappers import Term
from zonepulse.parallel.joins import look_up
from zonepulse.workspace import materialize

_WRAPPERS_SCHEMA = "host string, wrapper string"
_MAX_HOSTS_IN_MEMORY = 256
_SALT_BUCKETS = 32


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.make_valid_utf8(F.lower(host)), F.lit(""))


def infer_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host``, readable with ``Term.from_json``. The table can be reused for later crawls."""

    def build_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = (
            (host, parse_page(html.decode(errors="replace")))
            for host, html in _iter_rows(batches)
        )
        return _merge_terms_by_host(
            (host, Term.of(tree)) for host, tree in trees if tree.children
        )

    def merge_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_terms_by_host(
            (host, Term.from_json(wrapper)) for host, wrapper in _iter_rows(batches)
        )

    wrappers = pages.select(
        extract_host(url_column).alias("host"), text_bytes(html_column).alias("html")
    )
    wrappers = wrappers.mapInArrow(build_partial_wrappers, _WRAPPERS_SCHEMA)
    # A large host has a partial wrapper from every task, so merge on a salted key first to limit skew.
    for partition_key in (
        ["host", F.pmod(F.hash("wrapper"), F.lit(_SALT_BUCKETS))],
        ["host"],
    ):
        repartitioned = wrappers.repartition(*partition_key).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = repartitioned.mapInArrow(merge_partial_wrappers, _WRAPPERS_SCHEMA)
    return materialize(wrappers, "wrappers")


def extract_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Replace the HTML column with ``text``: the article's blocks in document order, one per line.

    Character references are decoded, and whitespace and line breaks within a block collapse to one space. If
    ``wrappers`` is omitted, it is inferred from the pages. A page whose host has no wrapper uses one built from
    that page alone.

    Null, empty or boilerplate-only HTML yields empty text. Pages without a host share one wrapper. Duplicate
    rows are preserved. An existing ``text`` column is overwritten, and all other columns are kept.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(_MAX_HOSTS_IN_MEMORY)(Term.from_json)
        for htmls, serialized_wrappers in batches:
            for block in block_slices(htmls):
                texts = []
                for html, wrapper in zip(
                    htmls[block].to_pylist(), serialized_wrappers[block].to_pylist()
                ):
                    page = parse_page(html.decode(errors="replace"))
                    texts.append(
                        extract_main_text(
                            page, parse_wrapper(wrapper) if wrapper else Term.of(page)
                        )
                    )
                yield pa.array(texts, pa.string())

    wrappers = (
        infer_wrappers(pages, url_column, html_column) if wrappers is None else wrappers
    )
    keyed_pages = pack_row_struct(
        pages, host=extract_host(url_column), salt=F.xxhash64(url_column, html_column)
    )
    text = F.arrow_udf(extract_batches, "string")(
        text_bytes(F.col("row")[html_column]), "wrapper"
    )
    passthrough = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in (html_column, "text")
    ]
    return look_up(keyed_pages, wrappers, ["host"], ["salt"], "left").select(
        *passthrough, text.alias("text")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for hosts, contents in (batch.columns for batch in batches):
        for block in block_slices(contents):
            yield from zip(hosts[block].to_pylist(), contents[block].to_pylist())


def _merge_terms_by_host(terms: Iterable[tuple[str, Term]]) -> Iterator[pa.RecordBatch]:
    """Merge terms by host. A host whose terms are contiguous in the input produces a single row."""

    def to_batch(by_host: dict[str, Term]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "host": list(by_host),
                "wrapper": [wrapper.to_json() for wrapper in by_host.values()],
            }
        )

    wrappers: dict[str, Term] = {}
    for host, term in terms:
        if host in wrappers:
            wrappers[host].absorb(term)
            continue
        if len(wrappers) == _MAX_HOSTS_IN_MEMORY:
            yield to_batch(wrappers)
            wrappers = {}
        wrappers[host] = term
    if wrappers:
        yield to_batch(wrappers)
