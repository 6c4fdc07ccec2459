"""Extract the main text of web pages using a suffix array over each host's pages.

Text repeated across a host's pages is treated as boilerplate, and the remaining text locates the
article. Filtering on repetition alone would drop a paragraph that two articles happen to share and
keep reader comments, which are unique. Instead, the unique text is used to select the article
container, and within it only text repeated on nearly every page is removed. Elements that the
markup labels as menus, comments and similar are removed as well.

Hosts too large for one task are parsed map-side into compressed shards, each with its own suffix
array. Spark sums the per-shard page counts of each token window, keyed by its 64-bit hash, and
blocks are selected using those global counts.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.llm import arrays, tasks
from matchledger.llm.html_blocks import Page
from matchledger.llm.parcels import PAYLOAD_SCHEMA, ShardRouter, hash_to_shard
from matchledger.llm.suffix_arrays import build_by_prefix_doubling, window_classes
from matchledger.llm.tasks import (
    MEGABYTE,
    broadcast_if_small,
    grouped,
    map_blocks,
    releasing_shuffles,
)
from matchledger.llm.texts import WHITE_SPACE, Texts
from matchledger.llm.url_filter import extract_host
from matchledger.operators.upsert import union_by_name
from matchledger.session import get_shuffle_partitions
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

# A block counts as repeated if repeated windows cover at least this fraction of its tokens.
_COVERAGE_RATIO = 0.8
# Minimum fraction and minimum number of distinct pages that template text must appear on.
_TEMPLATE_SHARE, _TEMPLATE_PAGES = 0.8, 5
# Without article markup, use the deepest element containing this fraction of the unique text.
_ARTICLE_RATIO = 0.6
_PARAGRAPH_TAGS = frozenset(
    "blockquote dd dl dt figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Window hashes take twice the space of the shards, so they are aggregated one range at a time.
_HASH_RANGES = 2


def extract_main_text(
    pages: DataFrame, min_tokens: int = 8, shard_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Extract the article ``text`` from each row's ``html``, keeping ``page_id`` and ``url``.

    The text has one line per block. ``n_blocks`` counts the page's visible blocks and
    ``n_repeated`` those covered by repeats: sequences of at least ``min_tokens`` tokens (words and
    block starts) that also occur on another page of the host. Pages with identical blocks count
    as one page.

    A host with more than ``shard_bytes`` of pages is split into shards of about that size, which
    bounds task memory without affecting the result. Null HTML yields empty text, and URLs without
    a host are grouped as one host. Duplicate rows are preserved, and other columns are ignored.
    """
    pages_df = pages.select(
        "page_id",
        F.col("url").cast("string"),
        F.col("html").cast("string"),
        F.xxhash64(extract_host("url")).alias("host"),
    )
    host_bytes = F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 100)
    shards_per_host = pages_df.groupBy("host").agg(
        F.ceil(host_bytes / shard_bytes).alias("shards")
    )
    large_hosts = broadcast_if_small(shards_per_host.filter(F.col("shards") > 1))
    sized_pages = pages_df.join(large_hosts, "host", "left")
    schema = pages_df.select("page_id", "url").schema.toNullable().add("text", "string")
    schema = schema.add("n_blocks", "long").add("n_repeated", "long")
    small_host_pages = sized_pages.filter(F.isnull("shards")).drop("shards")
    articles = grouped(
        small_host_pages, get_shuffle_partitions(pages.sparkSession), "host"
    ).applyInArrow(
        lambda rows: _extract_articles(rows, _parse(rows["html"]), min_tokens), schema
    )
    if shard_count := large_hosts.agg(F.sum("shards")).first()[0]:
        large_host_pages = sized_pages.filter(F.isnotnull("shards")).withColumnRenamed(
            "html", "text"
        )
        parsed = map_blocks(
            large_host_pages,
            _pack_shard,
            "pages binary, digests array<binary>",
            shard_bytes,
        )
        return articles.union(
            _extract_across_shards(parsed, shard_count, min_tokens, schema)
        )
    return articles


def _extract_across_shards(
    parsed: DataFrame, estimated_shards: int, width: int, schema: StructType
) -> DataFrame:
    """Extract articles for hosts that span several shards, using host-wide window counts."""
    spark = parsed.sparkSession
    shard_id = F.monotonically_increasing_id()
    shards, n_shards = materialize_with_metric(
        parsed.withColumn("shard", shard_id), F.count("*")
    )
    hash_router = ShardRouter.to(estimated_shards // 4 + 1, columns=3)
    reply_router = ShardRouter(n_shards, columns=1, span=1)
    with releasing_shuffles(spark), temporary_folder(spark, "main-text") as scratch:
        flagged_shards = shards.join(
            _find_cross_shard_duplicates(shards, scratch), "shard", "left"
        )
        updates = []
        for part in range(_HASH_RANGES):
            partial_counts = flagged_shards.mapInArrow(
                partial(_emit_window_counts, width, part, hash_router), PAYLOAD_SCHEMA
            )
            totals = hash_router.deliver(partial_counts).applyInArrow(
                lambda payloads: _aggregate_window_counts(
                    *hash_router.gather(payloads), reply_router
                ),
                PAYLOAD_SCHEMA,
            )
            updates.append(materialize(totals))

    def extract_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        return _extract_articles(
            *_unpack_shard(shard["pages"][0].as_py()),
            width,
            reply_router.gather(totals),
        )

    by_shard = grouped(shards.drop("digests"), n_shards, "shard")
    return by_shard.cogroup(reply_router.deliver(union_by_name(*updates))).applyInArrow(
        extract_shard, schema
    )


def _find_cross_shard_duplicates(shards: DataFrame, scratch: str) -> DataFrame:
    """Return each shard's ``copies``: the digests of pages that also occur in an earlier shard."""
    shard_digests = shards.select(
        "shard", F.explode(F.array_distinct("digests")).alias("digest")
    )
    first_shards = shard_digests.groupBy("digest").agg(F.min("shard").alias("shard"))
    duplicates = shard_digests.join(first_shards, ["digest", "shard"], "anti")
    by_shard = duplicates.groupBy("shard").agg(F.collect_list("digest").alias("copies"))
    by_shard, n_duplicates = materialize_with_metric(
        by_shard, F.sum(F.size("copies")), scratch
    )
    return (
        F.broadcast(by_shard)
        if (n_duplicates or 0) <= tasks.BROADCAST_ROWS
        else by_shard
    )


class _Windows:
    """Sliding windows of ``width`` tokens over distinct pages. Windows never match across hosts.

    The entries are the windows followed by one sentinel per page. A host's sentinels are all equal,
    so counting the pages that contain each entry also gives the page count of each host.
    """

    def __init__(self, pages: list[Page], hosts: np.ndarray, width: int):
        blocks = Texts.joining(block for page in pages for block in _token_stream(page))
        self._tokens = blocks.split(WHITE_SPACE)
        self._hosts = hosts
        self._width = width
        self._first_blocks = arrays.lengths_to_offsets(
            [len(page.blocks) for page in pages]
        )
        self._by_page = replace(
            self._tokens, offsets=self._tokens.offsets[self._first_blocks]
        )
        page_indices = self._by_page.owners()
        fits_in_page = (
            np.arange(len(page_indices)) + width
            <= self._by_page.offsets[page_indices + 1]
        )
        self._starts = np.flatnonzero(fits_in_page)
        self._owners = np.append(page_indices[fits_in_page], np.arange(len(pages)))

    def classes(self) -> np.ndarray:
        """Return the equivalence class id of each entry."""
        token_ids = self._tokens.numbered()[0]
        window_ids = window_classes(
            token_ids, build_by_prefix_doubling(token_ids), self._width
        )[self._starts]
        host_ids = np.unique(self._hosts, return_inverse=True)[1]
        keys = (
            np.append(window_ids, np.full(len(host_ids), -1)) * len(host_ids)
            + host_ids[self._owners]
        )
        return np.unique(keys, return_inverse=True)[1]

    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct hashes, stable across shards, and each entry's index into them."""
        hashes = arrays.mix64(self._hosts)[self._owners]
        hashes[: len(self._starts)] += self._by_page.window_hashes(self._width)[
            self._starts
        ]
        return np.unique(hashes, return_inverse=True)

    def pages_with(self, classes: np.ndarray, page_mask: np.ndarray) -> np.ndarray:
        """Count the pages selected by ``page_mask`` that contain each equivalence class."""
        pairs = np.sort(classes * len(page_mask) + self._owners)
        classes, page_indices = np.divmod(
            pairs[arrays.is_run_start(pairs)], len(page_mask)
        )
        return np.bincount(classes, page_mask[page_indices]).astype(np.int64)

    def repeats(self, page_counts: np.ndarray) -> list[np.ndarray]:
        """Return two block masks per page: repeated on another page, and on nearly all pages."""
        tokens, width = self._tokens, self._width
        counts_by_start = np.zeros(len(tokens) + width, np.int64)
        counts_by_start[self._starts + width], host_page_counts = np.split(
            page_counts, [len(self._starts)]
        )
        # For each token, the highest page count of any window that covers it.
        support = sliding_window_view(counts_by_start, width)[1:].T.max(axis=0)

        def is_covered(min_pages: int | np.ndarray) -> np.ndarray:
            n_covered = arrays.segment_sums(support >= min_pages, tokens.offsets)
            return n_covered >= _COVERAGE_RATIO * tokens.counts

        template_thresholds = np.maximum(
            _TEMPLATE_PAGES, _TEMPLATE_SHARE * host_page_counts
        )
        masks = np.array(
            [is_covered(2), is_covered(template_thresholds[self._by_page.owners()])]
        )
        return np.split(masks, self._first_blocks[1:-1], axis=1)


def _parse(column: pa.ChunkedArray) -> list[Page]:
    return [Page(html.as_py() or "") for html in column]


def _pack_shard(rows: pa.Table) -> pa.Table:
    """Parse a shard into a single row of compressed ``pages`` and their ``digests``."""
    pages = _parse(rows["text"])
    sink = pa.BufferOutputStream()
    table = rows.select(["page_id", "url", "host"])
    table = table.append_column("page", pa.array(map(Page.to_json, pages), pa.string()))
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table.combine_chunks())
    return pa.table(
        {
            "pages": [sink.getvalue().to_pybytes()],
            "digests": [_page_digests(rows, pages)],
        }
    )


def _unpack_shard(packed: bytes) -> tuple[pa.Table, list[Page]]:
    rows = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    return rows, [Page.from_json(page.as_py()) for page in rows["page"]]


def _distinct_windows(
    rows: pa.Table, pages: list[Page], digests: list[bytes], width: int
) -> tuple[list[bytes], _Windows]:
    index_by_digest = {digest: i for i, digest in enumerate(digests)}
    hosts = rows["host"].to_numpy()[list(index_by_digest.values())]
    return list(index_by_digest), _Windows(
        [pages[i] for i in index_by_digest.values()], hosts, width
    )


def _emit_window_counts(
    width: int, part: int, route: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each shard's window hashes in range ``part``, with local indices and page counts."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        rows, pages = _unpack_shard(shard["pages"])
        distinct_digests, windows = _distinct_windows(
            rows, pages, shard["digests"], width
        )
        (hashes, classes), duplicates = windows.hashes(), set(shard["copies"] or ())
        counts = windows.pages_with(
            classes, np.array([digest not in duplicates for digest in distinct_digests])
        )
        hash_ranges, target_shards = np.divmod(
            hash_to_shard(hashes, _HASH_RANGES * route.shards), route.shards
        )
        indices = np.flatnonzero(hash_ranges == part)
        columns = [np.full(len(indices), shard["shard"]), indices, counts[indices]]
        yield from route.deal(
            target_shards[indices], hashes[indices], columns
        ).to_batches()


def _aggregate_window_counts(
    hashes: np.ndarray, columns: np.ndarray, route: ShardRouter
) -> pa.Table:
    """Sum page counts by window hash and route the totals back to their source shards.

    Each shard emits a window once, however frequent it is, which limits skew. A total is sent back
    only if it exceeds both 1 and the shard's local count.
    """
    shards, indices, counts = columns
    starts, lengths = arrays.find_runs(hashes)
    totals = np.repeat(np.add.reduceat(counts, starts), lengths)
    needs_update = totals > np.maximum(counts, 1)
    return route.deal(
        shards[needs_update],
        indices[needs_update].view(np.uint64),
        [totals[needs_update]],
    )


def _extract_articles(
    rows: pa.Table,
    pages: list[Page],
    width: int,
    count_updates: tuple[np.ndarray, np.ndarray] | None = None,
) -> pa.Table:
    """Extract the articles of a whole host, or of one shard given host-wide ``count_updates``."""
    digests = _page_digests(rows, pages)
    distinct_digests, windows = _distinct_windows(rows, pages, digests, width)
    classes = windows.classes()
    page_counts = windows.pages_with(classes, np.ones(len(distinct_digests), bool))[
        classes
    ]
    if count_updates is not None:
        hashes, hash_indices = windows.hashes()
        totals = np.zeros(len(hashes), np.int64)
        totals[count_updates[0]] = count_updates[1][0]
        page_counts = np.maximum(page_counts, totals[hash_indices])
    repeat_masks = dict(zip(distinct_digests, windows.repeats(page_counts)))
    texts = [
        _extract_article_text(page, *repeat_masks[digest])
        for page, digest in zip(pages, digests)
    ]
    return pa.table(
        {
            "page_id": rows["page_id"],
            "url": rows["url"],
            "text": texts,
            "n_blocks": [len(page.blocks) for page in pages],
            "n_repeated": [int(repeat_masks[digest][0].sum()) for digest in digests],
        }
    )


def _token_stream(page: Page) -> list[bytes]:
    """Encode each block as a token for its element path, followed by its words."""
    return [
        f"<{page.elements[block.element].path}> {block.text}".encode()
        for block in page.blocks
    ]


def _page_digests(rows: pa.Table, pages: list[Page]) -> list[bytes]:
    """Hash each page's host and blocks into a digest for deduplication."""
    return [
        blake2b(
            b"\n".join([b"%d" % host, *_token_stream(page)]), digest_size=16
        ).digest()
        for host, page in zip(rows["host"].to_pylist(), pages)
    ]


def _extract_article_text(
    page: Page, is_repeat: np.ndarray, is_template: np.ndarray
) -> str:
    if not page.blocks:
        return ""
    elements = page.elements
    element_indices = np.array([block.element for block in page.blocks])
    link_density = np.array([block.link_share for block in page.blocks])
    is_boilerplate = _boilerplate_mask(page)
    in_header = _subtree_mask(page, [element.is_header for element in elements])[
        element_indices
    ]
    lengths = np.array([len(block.text) for block in page.blocks]) * (1 - link_density)
    lengths[is_boilerplate[element_indices] | in_header] = 0

    # A near-duplicate page has little unique text. Fall back to non-template text, then all text.
    candidate_weights = (lengths * ~is_repeat, lengths * ~is_template, lengths)
    scores = next(
        weights for weights in candidate_weights if weights.sum() >= 0.1 * lengths.sum()
    )
    container, has_article_markup = _find_article_container(
        page, element_indices, scores, lengths
    )
    in_container = _subtree_mask(page, np.arange(len(elements)) == container)[
        element_indices
    ]
    keep_mask = in_container.copy()
    if lengths[in_container & is_template].sum() < lengths[in_container].sum() / 2:
        keep_mask &= ~is_template
    if not has_article_markup:
        # The article may span elements with the same path. Repeats at either end are boilerplate.
        path = elements[container].path
        keep_mask |= _subtree_mask(
            page, [element.path == path for element in elements]
        )[element_indices] & (scores > 0)
        keep_mask |= np.array([elements[i].tag == "h1" for i in element_indices]) & (
            scores > 0
        )
        keep_mask &= link_density <= 0.5
        if elements[container].tag in ("", "html", "body"):
            keep_mask &= (
                np.maximum.accumulate(scores > 0)
                & np.maximum.accumulate(scores[::-1] > 0)[::-1]
            )
    is_heading = np.array([elements[i].tag in ("h1", "h2") for i in element_indices])
    keep_mask &= ~is_boilerplate[element_indices] & (
        ~in_header | is_heading & in_container & has_article_markup
    )
    return "\n".join(block.text for block, keep in zip(page.blocks, keep_mask) if keep)


def _subtree_mask(page: Page, is_selected: list[bool] | np.ndarray) -> np.ndarray:
    """Return a mask of the selected elements and their descendants."""
    mask = list(is_selected)
    for i, element in enumerate(page.elements[1:], 1):
        mask[i] = mask[i] or mask[element.parent]
    return np.array(mask)


def _subtree_sums(page: Page, values: list[float] | np.ndarray) -> np.ndarray:
    """Sum ``values`` over each element and its descendants."""
    totals = np.asarray(values, float).tolist()
    for i in range(len(totals) - 1, 0, -1):
        totals[page.elements[i].parent] += totals[i]
    return np.array(totals)


def _boilerplate_mask(page: Page) -> np.ndarray:
    """Return a mask of subtrees labelled as boilerplate, except those wrapping article markup."""
    elements = page.elements
    in_article = _subtree_mask(page, [element.tag == "article" for element in elements])
    article_markers = [
        element.is_main or element.tag == "h1" and inside
        for element, inside in zip(elements, in_article)
    ]
    return _subtree_mask(
        page,
        [element.is_furniture for element in elements]
        & (_subtree_sums(page, article_markers) == 0),
    )


def _find_article_container(
    page: Page, element_indices: np.ndarray, unique: np.ndarray, lengths: np.ndarray
) -> tuple[int, bool]:
    """Return the article container's element index and whether the markup identifies it."""
    unique, total_lengths = (
        _subtree_sums(page, np.bincount(element_indices, weights, len(page.elements)))
        for weights in (unique, lengths)
    )
    non_empty = [
        (i, element) for i, element in enumerate(page.elements) if total_lengths[i]
    ]
    articles = [i for i, element in non_empty if element.tag == "article"]
    if explicit_containers := articles or [
        i for i, element in non_empty if element.is_main
    ]:
        return (
            max(explicit_containers, key=lambda i: (unique[i], total_lengths[i])),
            True,
        )
    candidates = (
        i
        for i, element in non_empty
        if unique[i] >= _ARTICLE_RATIO * unique[0]
        and element.tag not in _PARAGRAPH_TAGS
    )
    return max(candidates, default=0), False
