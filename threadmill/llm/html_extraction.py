"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Inference uses every page without shuffling pages by host. Each task aligns the pages it reads,
and only the partial wrappers, each a few times the size of a page, are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import (
    MAX_BROADCAST_BYTES,
    materialize_with_size,
    text_or_empty,
    unique_column_name,
)
from threadmill.llm.html_tokens import tokenize
from threadmill.llm.main_slots import find_main_blocks
from threadmill.llm.url_filter import url_host
from threadmill.llm.workers import limit_arrow_batch_size, map_batches
from threadmill.llm.wrappers import (
    WrapperNode,
    from_json,
    generalise,
    to_json,
    prune_rare_nodes,
)
from threadmill.operators.skew import SALT, hot_keys, replicate_for_salts, add_salt

_SCHEMA = "host string, pages bigint, pattern string, wrapper string"
_HOSTS_IN_MEMORY = 128
_SALTS = 32


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Return each ``host`` with its ``pages`` count and its ``wrapper`` as JSON and a ``pattern``.

    Pages without a host or without HTML are skipped. Duplicates of a page do not cause its text
    to be treated as part of the template.
    """

    def infer_partial_wrappers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _infer_host_wrappers(
            (host, tokenize(page)[0])
            for host, page in _iter_host_values(batches, "html")
        )

    def merge_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _infer_host_wrappers(
            (host, from_json(wrapper_json))
            for host, wrapper_json in _iter_host_values(batches, "wrapper")
        )

    samples = pages.select(
        url_host(text_or_empty(url)).alias("host"), text_or_empty(html).alias("html")
    )
    wrappers = samples.mapInArrow(infer_partial_wrappers, _SCHEMA)
    for partition_keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(_SALTS))],
        ["host"],
    ):
        partitioned_df = wrappers.select("host", "wrapper").repartition(*partition_keys)
        sorted_df = partitioned_df.sortWithinPartitions("host", "wrapper")
        wrappers = sorted_df.mapInArrow(merge_wrappers, _SCHEMA)
    return wrappers


def extract_main_text(
    pages: DataFrame, wrappers: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's decoded article blocks, space-joined in order.

    If a page does not match its host's wrapper, the wrapper is generalised for that page only. A
    page with no wrapper uses its own structure, so no page is truncated, regardless of length or
    nesting depth. Null, empty and textless HTML produce an empty string. Ties between regions go
    to the first and innermost. Duplicate rows are each extracted, empty input produces empty
    output, and an existing ``text`` column is overwritten.

    Wrappers are broadcast if their measured size is within the limit. Otherwise pages are shuffled
    by host, with hot hosts salted, and one copy of the wrapper is sorted ahead of each page group.
    """
    materialized_wrappers, size_bytes = materialize_with_size(
        wrappers.select("host", "wrapper")
    )
    if size_bytes > MAX_BROADCAST_BYTES:
        return _extract_in_groups(pages, materialized_wrappers, url, html)
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(
        dict(materialized_wrappers.collect())
    )

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(_HOSTS_IN_MEMORY)(from_json)
        for hosts, sources in batches:
            serialized_wrappers = map(broadcast_wrappers.value.get, hosts.to_pylist())
            texts = (
                _extract_page_text(page, wrapper_json and load_wrapper(wrapper_json))
                for page, wrapper_json in zip(sources, serialized_wrappers)
            )
            yield pa.array(texts, pa.string())

    limit_arrow_batch_size(pages.sparkSession)
    return pages.withColumn(
        "text", extract(url_host(text_or_empty(url)), text_or_empty(html))
    )


def _extract_in_groups(
    pages: DataFrame, wrappers: DataFrame, url: str, html: str
) -> DataFrame:
    pages_with_host = pages.select(
        url_host(text_or_empty(url)).alias("host"),
        F.xxhash64(url, html).alias("spread"),
        F.struct("*").alias("page"),
    )
    hot_hosts = hot_keys(pages_with_host, "host")
    text_col = unique_column_name(pages, "text")
    salted_pages = add_salt(pages_with_host, "host", hot_hosts, "spread").drop("spread")
    combined_df = salted_pages.unionByName(
        replicate_for_salts(wrappers, "host", hot_hosts), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("host", SALT).sortWithinPartitions(
        "host", F.isnull("wrapper")
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrapper_cache = {}
        for batch in batches:
            hosts, texts = batch["host"].to_pylist(), []
            for host, wrapper_json, page in zip(hosts, batch["wrapper"], batch["html"]):
                if wrapper_json.is_valid:
                    wrapper_cache = {host: from_json(wrapper_json.as_py())}
                else:
                    texts.append(_extract_page_text(page, wrapper_cache.get(host)))
            page_rows = batch["page"].filter(batch["wrapper"].is_null())
            yield pa.record_batch(
                {"page": page_rows, text_col: pa.array(texts, pa.string())}
            )

    input_df = sorted_df.withColumn("html", text_or_empty(f"page.{html}"))
    schema = input_df.select("page", F.col("wrapper").alias(text_col)).schema
    extracted_df = map_batches(input_df, extract, schema).select("page.*", text_col)
    return extracted_df.withColumn("text", F.col(text_col)).drop(*{text_col} - {"text"})


def _extract_page_text(source: pa.Scalar, wrapper: WrapperNode | None) -> str:
    page_tree, blocks = tokenize(source.as_py())
    aligned_tree = generalise(wrapper, page_tree) if wrapper else page_tree
    return " ".join(blocks[index] for index in find_main_blocks(aligned_tree, blocks))


def _iter_host_values(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, str]]:
    for batch in batches:
        pairs = (
            (host.as_py(), value.as_py())
            for host, value in zip(batch["host"], batch[column])
        )
        yield from filter(all, pairs)


def _infer_host_wrappers(
    samples: Iterable[tuple[str, WrapperNode]],
) -> Iterator[pa.RecordBatch]:
    """Merge samples by host, emitting the least recently used wrapper when the cache is full."""
    wrappers: dict[str, WrapperNode] = {}
    evicted = []
    for host, sample in samples:
        cached = wrappers.pop(host, None)
        wrappers[host] = (
            prune_rare_nodes(generalise(cached, sample)) if cached else sample
        )
        if len(wrappers) > _HOSTS_IN_MEMORY:
            evicted.append((lru_host := next(iter(wrappers)), wrappers.pop(lru_host)))
        if len(evicted) == _HOSTS_IN_MEMORY:
            yield _to_record_batch(evicted)
            evicted = []
    if wrappers:
        yield _to_record_batch([*evicted, *wrappers.items()])


def _to_record_batch(wrappers: list[tuple[str, WrapperNode]]) -> pa.RecordBatch:
    rows = [
        {
            "host": host,
            "pages": wrapper.seen,
            "pattern": wrapper.pattern(),
            "wrapper": to_json(wrapper),
        }
        for host, wrapper in wrappers
    ]
    return pa.RecordBatch.from_pylist(rows)
