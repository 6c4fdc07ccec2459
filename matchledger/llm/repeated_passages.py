"""Exact substring deduplication against earlier documents, using suffix arrays.

A suffix array covers only one shard, so identical windows must first be co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its n-grams. Identical windows have
   the same anchor, and adjacent windows usually do too.
2. Each block of documents emits its distinct anchors. An anchor found in several documents gets a
   partition key, ``home``: its first position in the corpus. Other anchors cannot be duplicates.
3. Each run of windows with the same partition key is shuffled as one passage. Each shard builds a
   suffix array by induced sorting, and its common prefixes identify the windows that also occur
   under a lower id.
4. Hot partition keys are salted across several shards. Each of those forwards only the first
   occurrence of each window, and these are compared across the shards.

Anchors only determine where bytes are compared, so collisions affect runtime but not the result.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchledger.llm import arrays
from matchledger.llm.parcels import PAYLOAD_SCHEMA, ShardRouter, hash_to_shard
from matchledger.llm.spans import SPANS_TYPE
from matchledger.llm.suffix_arrays import build_by_induced_sorting, window_classes
from matchledger.llm.tasks import MEGABYTE, grouped, text_bytes
from matchledger.llm.texts import Texts, uint64_windows

_PASSAGES_SCHEMA = """
    home bigint, part bigint, is_split boolean, block bigint, doc_id bigint, start bigint,
    passage binary"""
_SHARD_MATCHES_SCHEMA = (
    "block bigint, doc_id bigint, start bigint, end bigint, undecided binary"
)
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, spans {SPANS_TYPE}, kept binary"

_MAX_DOC_ID = np.iinfo(np.int64).max
# Anchors first seen in the same byte range of this size within a block share a partition key.
_HOME_BYTES = 512
# Windows are hashed in batches of this size to keep the working set in the CPU cache.
_TILE = 2**15


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 * MEGABYTE,
    occurrences_per_shard: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur under a lower ``doc_id``.

    Returns one row per input row: ``doc_id``; ``n_bytes``, the UTF-8 size of its ``text``;
    ``spans``, the maximal removed byte ranges; and ``kept``, the remaining bytes. A span boundary
    can fall inside a character, so ``kept`` is binary. Other columns are ignored.

    Duplicates are detected on the original input and never span two documents. Null text is
    treated as empty. Rows with equal ids are not deduplicated against each other, and a null id
    counts as the highest.

    Args:
        block_bytes: Approximate amount of text that a task processes at a time.
        occurrences_per_shard: Passages that occur more often are salted across several shards.
            Neither setting affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    total_bytes = text_bytes(texts)
    n_blocks = total_bytes // block_bytes + 1
    n_shards = n_blocks // 3 + 1
    # Every anchor is shuffled, so use just enough bits to keep collisions rare.
    find_anchors = partial(
        _find_anchor_runs, min_bytes, min(total_bytes.bit_length() + 6, 64)
    )
    texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    )
    blocks = partial(grouped, texts, n_blocks, "block")
    anchor_router = ShardRouter.to(n_shards, columns=2)
    block_router = ShardRouter.to(n_blocks, columns=2)

    def extract(rows: pa.Table, payloads: pa.Table) -> pa.Table:
        return _extract_passages(
            rows, block_router.gather(payloads), find_anchors, min_bytes
        )

    anchor_stats = blocks().applyInArrow(
        lambda rows: _emit_anchors(rows, find_anchors, anchor_router), PAYLOAD_SCHEMA
    )
    assignments = anchor_router.deliver(anchor_stats).applyInArrow(
        lambda rows: _assign_anchor_partitions(
            anchor_router.gather(rows), occurrences_per_shard, block_router
        ),
        PAYLOAD_SCHEMA,
    )
    passages = (
        blocks()
        .cogroup(block_router.deliver(assignments))
        .applyInArrow(extract, _PASSAGES_SCHEMA)
    )
    sharded = passages.withColumn(
        "shard", F.pmod(F.xxhash64("home", "part"), F.lit(2 * n_blocks))
    )
    matches = grouped(sharded.drop("home", "part"), n_shards, "shard").applyInArrow(
        lambda rows: _find_shard_duplicates(rows, min_bytes), _SHARD_MATCHES_SCHEMA
    )
    removals = grouped(_resolve_duplicate_spans(matches, min_bytes), n_blocks, "block")
    return blocks().cogroup(removals).applyInArrow(_remove_spans, _RESULT_SCHEMA)


def _sort_block(rows: pa.Table) -> tuple[pa.ChunkedArray, Texts]:
    """Return a block's ids and texts, sorted so that offsets are the same on every read."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"], Texts.of(rows["text"])


def _window_starts(texts: Texts, width: int) -> np.ndarray:
    """Return a mask of the positions where a ``width``-byte window fits within its text."""
    starts = texts.offsets[:-1]
    return arrays.coverage_mask(
        starts, starts + np.maximum(texts.sizes - width + 1, 0), len(texts.data)
    )


def _find_anchor_runs(width: int, bits: int, texts: Texts) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start and end of each run of windows sharing an anchor."""
    gram_size = max(8, width * 9 // 16)
    grams_per_window = width - gram_size + 1
    words = uint64_windows(texts.data + bytes(width))
    is_window = _window_starts(texts, width)
    anchors, starts = [], []
    for tile_start in range(0, len(is_window), _TILE):
        valid = is_window[tile_start : tile_start + _TILE]
        tile = words[tile_start : tile_start + len(valid) + width].copy()
        hashes = np.zeros(len(valid) + grams_per_window - 1, np.uint64)
        for offset in (*range(0, gram_size - 8, 8), gram_size - 8):
            hashes += tile[offset : offset + len(hashes)]
            hashes ^= hashes >> 32
            hashes *= arrays.GOLDEN_GAMMA
        covered = 1
        while step := min(covered, grams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        boundaries = np.flatnonzero(arrays.is_run_start(hashes, valid))
        anchors.append(hashes[boundaries])
        starts.append(tile_start + boundaries)
    starts = np.concatenate(starts)
    is_valid_run = is_window[starts]
    ends = np.append(starts[1:], len(is_window))
    anchors = arrays.mix64(np.concatenate(anchors)[is_valid_run]) >> (64 - bits)
    starts = starts[is_valid_run]
    return (
        anchors,
        arrays.parent_indices(starts.searchsorted(texts.offsets)),
        starts,
        ends[is_valid_run],
    )


def _emit_anchors(
    rows: pa.Table, find_anchors: partial, router: ShardRouter
) -> pa.Table:
    """Emit a block's distinct anchors, each with its first position and occurrence count.

    An anchor that occurs in only one document gets a count of one.
    """
    anchors, text_idx, run_starts, _ = find_anchors(_sort_block(rows)[1])
    order = np.argsort(anchors)
    starts, counts = arrays.find_runs(anchors[order])
    first = np.minimum.reduceat(order, starts)
    last = np.maximum.reduceat(order, starts)
    counts[text_idx[first] == text_idx[last]] = 1
    positions = rows["block"][0].as_py() << 32 | run_starts[first] // _HOME_BYTES
    destinations = hash_to_shard(arrays.mix64(anchors[first]), router.shards)
    return router.deal(destinations, anchors[first], [positions, counts])


def _assign_anchor_partitions(
    anchor_stats: tuple, occurrences_per_shard: int, router: ShardRouter
) -> pa.Table:
    """Send each block the partition key and salt count of each of its shared anchors."""
    anchors, (positions, counts) = anchor_stats
    starts, lengths = arrays.find_runs(anchors)
    totals = np.repeat(np.add.reduceat(counts, starts), lengths)
    shared = np.flatnonzero(totals > 1)
    partition_keys = np.repeat(np.minimum.reduceat(positions, starts), lengths)[shared]
    # Round up to a power of two, so that the anchors of one passage mostly share a salt count.
    salt_bits = (
        np.ceil(np.log2(totals[shared] / occurrences_per_shard))
        .clip(0)
        .astype(np.int64)
    )
    return router.deal(
        positions[shared] >> 32, anchors[shared], [partition_keys, 1 << salt_bits]
    )


def _extract_passages(
    rows: pa.Table, assignments: tuple, find_anchors: partial, width: int
) -> pa.Table:
    ids, texts = _sort_block(rows)
    anchors, text_idx, run_starts, run_ends = find_anchors(texts)
    shared_anchors, (partition_keys, n_salts) = assignments
    matched, assignment_idx = arrays.find_sorted(shared_anchors, anchors)
    partition_keys = partition_keys[assignment_idx]
    n_salts = n_salts[assignment_idx]
    starts, lengths = arrays.find_runs(
        matched - np.arange(len(matched)), text_idx[matched], partition_keys, n_salts
    )
    first = matched[starts]
    last = matched[starts + lengths - 1]
    n_salts = n_salts[starts]
    block = rows["block"][0].as_py()
    bounds = zip(run_starts[first].tolist(), (run_ends[last] + width - 1).tolist())
    return pa.table(
        {
            "home": partition_keys[starts],
            "part": arrays.mix64(block << 32 | run_starts[first]).view(np.int64)
            % n_salts,
            "is_split": n_salts > 1,
            "block": np.full(len(first), block),
            "doc_id": ids.fill_null(_MAX_DOC_ID).take(text_idx[first]),
            "start": run_starts[first],
            "passage": pa.array(
                [texts.data[start:end] for start, end in bounds], pa.binary()
            ),
        }
    )


def _find_shard_duplicates(passages: pa.Table, width: int) -> pa.Table:
    """Find spans that occur under a lower id in this shard, or that need a cross-shard check."""
    encoded = passages["passage"].combine_chunks().dictionary_encode()
    texts = Texts.of(encoded.dictionary)
    dict_idx = encoded.indices.to_numpy()
    ids = passages["doc_id"].to_numpy()
    min_id_by_text = np.full(len(texts), _MAX_DOC_ID)
    np.minimum.at(min_id_by_text, dict_idx, ids)

    window_counts = texts.sizes - width + 1
    classes = window_classes(texts.codes, build_by_induced_sorting(texts.codes), width)
    classes = classes[_window_starts(texts, width)]
    min_id_by_class = np.full(len(texts.data), _MAX_DOC_ID)
    np.minimum.at(min_id_by_class, classes, np.repeat(min_id_by_text, window_counts))

    # A passage whose id exceeds the minimum id for its text is removed entirely. For the others,
    # remove only the windows that the suffix array found under an even lower id.
    offsets = arrays.lengths_to_offsets(window_counts)
    text_idx = arrays.parent_indices(offsets)
    is_duplicate = min_id_by_class[classes] < min_id_by_text[text_idx]
    starts, lengths = arrays.find_runs(text_idx, is_duplicate)
    bounds = starts.searchsorted(offsets)
    row = arrays.parent_indices(arrays.lengths_to_offsets(np.diff(bounds)[dict_idx]))
    run = arrays.concat_ranges(bounds[dict_idx], np.diff(bounds)[dict_idx])
    removed = is_duplicate[starts[run]] | (ids > min_id_by_text[dict_idx])[row]
    should_emit = removed | passages["is_split"].to_numpy()[row]
    row = row[should_emit]
    run = run[should_emit]
    removed = removed[should_emit]

    run_offsets = starts[run] - offsets[dict_idx[row]]
    sizes = lengths[run] + width - 1
    spans = zip(
        removed.tolist(),
        (texts.offsets[dict_idx[row]] + run_offsets).tolist(),
        sizes.tolist(),
    )
    undecided = [
        None if is_removed else texts.data[pos : pos + size]
        for is_removed, pos, size in spans
    ]
    span_starts = passages["start"].to_numpy()[row] + run_offsets
    return pa.table(
        {
            "block": passages["block"].take(row),
            "doc_id": ids[row],
            "start": span_starts,
            "end": span_starts + sizes,
            "undecided": pa.array(undecided, pa.binary()),
        }
    )


def _resolve_duplicate_spans(matches: DataFrame, width: int) -> DataFrame:
    """Return the spans to remove, comparing undecided windows (sent once per shard) globally."""
    is_decided = F.isnull("undecided")
    max_offset = F.when(is_decided, 0).otherwise(F.length("undecided") - width)
    start = F.col("start") + F.col("skipped")
    content = F.col("undecided")
    # Decided spans go through the same shuffle under unique keys, so each shard is sorted once.
    key = F.coalesce(
        F.unhex(F.md5(F.substring(content, F.col("skipped") + 1, width))),
        F.concat_ws(":", "block", "start").cast("binary"),
    )
    windows = matches.withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        "block",
        "doc_id",
        start.alias("start"),
        F.when(is_decided, F.col("end")).alias("end"),
        key.alias("key"),
    )
    return (
        windows.withColumn("least", F.min("doc_id").over(Window.partitionBy("key")))
        .filter(F.isnotnull("end") | (F.col("doc_id") > F.col("least")))
        .select(
            "block", "start", F.coalesce("end", F.col("start") + width).alias("end")
        )
    )


def _remove_spans(rows: pa.Table, removals: pa.Table) -> pa.Table:
    ids, texts = _sort_block(rows)
    starts, ends = arrays.merge_spans(
        removals["start"].to_numpy(), removals["end"].to_numpy()
    )
    remaining = texts.codes[
        ~arrays.coverage_mask(starts, ends, len(texts.data))
    ].tobytes()
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        starts.searchsorted(texts.offsets)
    ]
    bounds = (texts.offsets - removed_before).tolist()
    deduplicated = [
        remaining[start : end - 1] for start, end in zip(bounds, bounds[1:])
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": texts.sizes,
            "spans": arrays.spans_by_list(starts, ends, texts.offsets),
            "kept": pa.array(deduplicated, pa.binary()),
        }
    )
