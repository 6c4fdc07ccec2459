"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The steps before the prefix tree join only prune pairs that cannot reach the threshold:

1. Prefilter to documents whose shingles mostly occur in other documents too. Few documents pass.
2. Deduplicate identical texts, so each is joined only once.
3. Order shingles by document frequency. Similar sets must share one of their rarest shingles
   (prefix filtering), so each set is replicated to the *leader* of each of those shingles: the
   lowest id that contains it.
4. Join the sets in each leader's bucket with a :class:`PrefixTree`. A bucket too large for one tree
   is first joined within salted blocks. Only members outside the largest component found so far
   are then joined with all the others, so a large cluster of near-duplicates takes linear time.

:func:`near_duplicate_groups` needs only enough links to connect each group. :func:`jaccard_join`
returns every link between distinct texts, so it compares all pairs of a bucket's blocks in step 4.
So does :func:`groups_with_link_counts`, which counts the links in the task that finds them.

Shingles are compared by their 64-bit hashes.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matchledger.llm import arrays
from matchledger.llm.parcels import PAYLOAD_SCHEMA, ShardRouter, hash_to_shard
from matchledger.llm.prefix_tree import PrefixTree
from matchledger.llm.tasks import (
    MEGABYTE,
    broadcast_if_small,
    grouped,
    map_blocks,
    map_texts,
    text_bytes,
)
from matchledger.llm.texts import WHITE_SPACE, Texts, chunk_slices
from matchledger.operators.components import connected_components
from matchledger.session import get_shuffle_partitions
from matchledger.sources.scratch import materialize, temporary_folder

# Record types emitted by the prefilter: a shingle that recurs within its block, one that occurs
# there once, and the shingle count of a document with or without an id.
_RECURRING, _SINGLE, _SIZE, _SIZE_WITHOUT_ID = range(4)

_SHINGLE_SETS_SCHEMA = """
    doc_id bigint, n_shingles bigint, shingles array<bigint>, frequencies array<bigint>,
    leaders array<bigint>"""


class JaccardJoin(NamedTuple):
    """All similar pairs in a corpus. Identical texts appear once, under their lowest id.

    ``pairs`` has a ``doc_id``, a greater ``other`` id and their Jaccard ``similarity``. ``copies``
    maps the ``doc_id`` of each exact duplicate to ``other``, its canonical id in ``pairs``.
    """

    pairs: DataFrame
    copies: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_sets: int = 1024,
    block_shingles: int = 250_000,
    screen_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's lowest id.

    A document's shingle set is its distinct n-grams of ``words`` words, split on whitespace and
    ASCII-lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent.

    The result has one row per row of ``docs``, whose other columns are ignored. A null or blank
    text has an empty set and no links. Rows with the same id are in the same component. A row with
    a null id has no links and a null component.

    Args:
        block_sets, block_shingles: Approximate number of sets and shingles per prefix tree. They
            bound task memory without affecting the result.
        screen_bytes: Approximate bytes of text to prefilter at a time. Also only bounds memory.
    """
    with temporary_folder(docs.sparkSession, "near-duplicates") as scratch:
        counts, duplicates, sets = _prefilter(
            docs, words, percent, screen_bytes, scratch
        )
        roots = _cluster_similar_sets(
            sets, duplicates, percent, block_sets, block_shingles, scratch
        )
        component = F.coalesce("root", "doc_id").alias("component_id")
        return materialize(
            counts.join(roots, "doc_id", "left").select(
                "doc_id", "n_shingles", component
            )
        )


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_sets: int = 512,
    block_shingles: int = 250_000,
    screen_bytes: int = 8 * MEGABYTE,
) -> JaccardJoin:
    """Return all similar pairs. See :func:`near_duplicate_groups` for arguments and definitions.

    Task size stays bounded, but the output is quadratic in a text's distinct near-duplicates.
    Null or blank texts and null ids are excluded from both tables. An id with several texts is
    never paired with itself, and each of its pairs gets the maximum similarity over those texts.
    """
    with temporary_folder(docs.sparkSession, "jaccard-join") as scratch:
        _, duplicates, sets = _prefilter(docs, words, percent, screen_bytes, scratch)
        members, large_buckets = _replicate_by_leader(
            sets, block_sets, block_shingles, scratch
        )
        with_block_counts = members.join(large_buckets, "leader", "left").fillna(
            {"blocks": 1}
        )
        cells = _group_by_cell(
            _replicate_to_cells(
                with_block_counts, _salted_block_id(0, "blocks"), F.col("blocks")
            )
        )
        cell_pairs = cells.applyInArrow(
            lambda rows: _find_cell_pairs(rows, percent),
            "doc_id bigint, other bigint, similarity double",
        )
        pairs = (
            cell_pairs.filter(F.col("doc_id") != F.col("other"))
            .groupBy("doc_id", "other")
            .agg(F.max("similarity").alias("similarity"))
        )
        return JaccardJoin(materialize(pairs), materialize(duplicates))


def groups_with_link_counts(
    docs: DataFrame,
    words: int = 5,
    percent: int = 75,
    block_sets: int = 512,
    block_shingles: int = 250_000,
    screen_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Return :func:`near_duplicate_groups` output plus ``n_links``, the number of linked rows.

    Exact duplicates count as links, and rows that share an id each get the total for that id. Every
    similar pair is enumerated but not stored, so a cluster of near-duplicates takes quadratic time.
    """
    with temporary_folder(docs.sparkSession, "link-counts") as scratch:
        counts, texts = _find_candidates(docs, words, percent, screen_bytes, scratch)
        distinct_texts, duplicates = _deduplicate_exact(texts, scratch)
        set_ids = distinct_texts.select(_digest(), "set_id")
        doc_to_set = (
            texts.select(_digest(), "doc_id").join(set_ids, "digest").drop("digest")
        )
        doc_to_set = materialize(doc_to_set, scratch)
        agg_exprs = F.min("doc_id").alias("doc_id"), F.count("*").alias("weight")
        weights = broadcast_if_small(
            doc_to_set.groupBy("set_id").agg(*agg_exprs), scratch
        )
        keyed_by_set = distinct_texts.withColumn("doc_id", F.col("set_id"))
        sets = _ordered_sets(keyed_by_set, words, percent, screen_bytes)
        sets = materialize(
            sets.withColumnRenamed("doc_id", "set_id").join(weights, "set_id"), scratch
        )

        sets = sets.withColumn("visited", F.col("leaders"))
        members, large_buckets = _replicate_by_leader(
            sets, block_sets, block_shingles, scratch
        )
        with_block_counts = members.join(large_buckets, "leader", "left").fillna(
            {"blocks": 1}
        )
        salted = with_block_counts.withColumn("block", _salted_block_id(0, "blocks"))
        replicated = _replicate_to_cells(salted, F.col("block"), F.col("blocks"))
        cell_links = _group_by_cell(
            replicated, "set_id", "weight", "visited", "block"
        ).applyInArrow(
            lambda rows: _count_cell_links(rows, percent),
            "set_id bigint, n_links bigint, doc_id bigint, other bigint",
        )
        cell_links = materialize(cell_links, scratch)

        duplicate_counts = weights.select("set_id", F.col("weight") - 1)
        total_links = F.sum("n_links").alias("n_links")
        counts_by_set = (
            cell_links.select("set_id", "n_links")
            .union(duplicate_counts)
            .groupBy("set_id")
            .agg(total_links)
        )
        counts_by_row = doc_to_set.join(
            broadcast_if_small(counts_by_set, scratch), "set_id"
        )
        counts_by_id = broadcast_if_small(
            counts_by_row.groupBy("doc_id").agg(total_links), scratch
        )
        links = duplicates.union(cell_links.select("doc_id", "other"))
        roots = connected_components(links, "doc_id", "other", scratch).toDF(
            "doc_id", "root"
        )
        with_roots = counts.join(broadcast_if_small(roots, scratch), "doc_id", "left")
        return materialize(
            with_roots.join(counts_by_id, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, unchanged.

    If several rows share that id, only one is kept. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, words, percent).filter(F.isnotnull("doc_id"))
    id_counts = groups.groupBy("doc_id", "component_id").count()
    is_canonical = F.col("doc_id") == F.col("component_id")
    is_duplicate_id = F.col("count") > 1

    def filter_docs(condition: Column, how: str) -> DataFrame:
        ids = broadcast_if_small(id_counts.filter(condition).select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    tied_rows = filter_docs(is_canonical & is_duplicate_id, "semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("row.doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return filter_docs(~is_canonical | is_duplicate_id, "anti").union(
        deduplicated.select("row.*")
    )


def _prefilter(
    docs: DataFrame, words: int, percent: int, block_bytes: int, scratch: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row shingle counts, exact-duplicate links and the candidate sets to join."""
    # The join does not need the materialized texts, so they are deleted before it starts.
    with temporary_folder(docs.sparkSession, "candidates") as candidates_dir:
        counts, texts = _find_candidates(
            docs, words, percent, block_bytes, candidates_dir
        )
        distinct_texts, duplicates = _deduplicate_exact(texts, candidates_dir)
        sets = _ordered_sets(distinct_texts, words, percent, block_bytes)
        return (
            materialize(counts, scratch),
            materialize(duplicates, scratch),
            materialize(sets, scratch),
        )


def _find_candidates(
    docs: DataFrame, words: int, percent: int, block_bytes: int, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row shingle counts and the rows that share enough shingles to possibly match."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counts = materialize(_count_shingles(texts, words, block_bytes), scratch)
    candidates = counts.filter(
        (F.col("n_shared") > 0) & _can_meet_threshold(F.col("n_shared"), percent)
    )
    texts = texts.join(
        broadcast_if_small(candidates.select("doc_id"), scratch), "doc_id", "semi"
    )
    return counts, materialize(texts, scratch)


def _can_meet_threshold(n_shared: Column, percent: int) -> Column:
    return 100 * n_shared.cast("bigint") >= percent * F.col("n_shingles")


def _shingle_sets(words: int, column: pa.Array) -> pa.ListArray:
    tokens = Texts.of(column).lower().split(WHITE_SPACE)
    starts, doc_indices = tokens.windows(words)
    hashes = tokens.window_hashes(words)[starts].view(np.int64)
    offsets = doc_indices.searchsorted(np.arange(len(column) + 1))
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_distinct = arrays.is_run_start(doc_indices, hashes)
    return arrays.as_lists(
        hashes[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]
    )


def _count_shingles(texts: DataFrame, words: int, block_bytes: int) -> DataFrame:
    """Compute each row's ``n_shingles`` and ``n_shared``, an upper bound on its shared shingles."""
    total_bytes = text_bytes(texts)
    n_shards = total_bytes // block_bytes + 1
    shingle_router = ShardRouter.to(n_shards, columns=2)
    id_router = ShardRouter.to(n_shards, columns=3)
    # Truncated hashes are safe here: a collision only causes a false positive in the prefilter.
    emit = partial(
        _emit_shingles, words, min(total_bytes.bit_length() + 4, 64), shingle_router
    )
    partial_counts = shingle_router.deliver(
        map_blocks(texts, emit, PAYLOAD_SCHEMA, block_bytes)
    ).applyInArrow(
        lambda payloads: _aggregate_shingle_counts(
            *shingle_router.gather(payloads), id_router
        ),
        PAYLOAD_SCHEMA,
    )
    return id_router.deliver(partial_counts).applyInArrow(
        lambda payloads: _aggregate_document_counts(*id_router.gather(payloads)),
        "doc_id bigint, n_shingles bigint, n_shared bigint",
    )


def _emit_shingles(
    words: int, bits: int, route: ShardRouter, rows: pa.Table
) -> pa.Table:
    """Emit a block's distinct shingles, each with one document id, and each document's set size.

    Shingles that recur within the block are counted as shared map-side, and that count is packed
    into the size record.
    """
    keys, offsets = _block_shingles(rows, words)
    keys = keys >> (64 - bits)
    order = np.argsort(keys)
    keys = keys[order]
    doc_indices = arrays.parent_indices(offsets)[order]
    starts, lengths = arrays.find_runs(keys)
    keys = keys[starts]
    doc_indices = doc_indices[starts]
    is_single = lengths == 1

    ids = rows["doc_id"].fill_null(0).to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    n_shared = sizes - np.bincount(doc_indices[is_single], minlength=len(ids))
    record_types = np.append(
        np.where(is_single, _SINGLE, _RECURRING),
        np.where(rows["doc_id"].is_null(), _SIZE_WITHOUT_ID, _SIZE),
    )
    shards = hash_to_shard(
        np.append(keys << (64 - bits), arrays.mix64(ids)), route.shards
    )
    keys = np.append(keys, (sizes << 32 | n_shared).view(np.uint64))
    return route.deal(shards, keys, [np.append(ids[doc_indices], ids), record_types])


def _aggregate_shingle_counts(
    keys: np.ndarray, columns: np.ndarray, route: ShardRouter
) -> pa.Table:
    """Count each id's shingles shared only across blocks, and route the counts and sizes by id."""
    ids, record_types = columns
    is_size = record_types >= _SIZE
    _, lengths = arrays.find_runs(keys)
    is_shared = np.repeat(lengths > 1, lengths) & (record_types == _SINGLE)
    distinct_ids, counts = np.unique(ids[is_shared], return_counts=True)
    count_records = [np.full_like(counts, _RECURRING), np.zeros_like(counts), counts]
    size_records = [
        record_types[is_size],
        *np.divmod(keys[is_size].view(np.int64), 2**32),
    ]
    ids = np.append(distinct_ids, ids[is_size]).view(np.uint64)
    return route.deal(
        hash_to_shard(arrays.mix64(ids), route.shards),
        ids,
        np.hstack([count_records, size_records]),
    )


def _aggregate_document_counts(ids: np.ndarray, columns: np.ndarray) -> pa.Table:
    record_types, sizes, n_shared = columns
    starts, lengths = arrays.find_runs(ids)
    n_shared = np.repeat(np.add.reduceat(n_shared, starts), lengths)
    is_size = record_types >= _SIZE
    ids = pa.array(
        ids[is_size].view(np.int64), mask=record_types[is_size] == _SIZE_WITHOUT_ID
    )
    return pa.table(
        {"doc_id": ids, "n_shingles": sizes[is_size], "n_shared": n_shared[is_size]}
    )


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _deduplicate_exact(texts: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text with its lowest id, and links from its duplicates to that id."""
    digest = _digest()
    # A blank text can pass the prefilter by sharing its id with a candidate.
    non_blank = texts.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    deduplicated = non_blank.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    # Several texts may share a doc_id, so each text gets a surrogate key.
    distinct_texts = materialize(
        deduplicated.withColumn("set_id", F.monotonically_increasing_id()), scratch
    )
    canonical_ids = distinct_texts.select(digest, F.col("doc_id").alias("other"))
    links = (
        texts.select(digest, "doc_id")
        .join(canonical_ids, "digest")
        .select("doc_id", "other")
    )
    return distinct_texts, materialize(
        links.filter(F.col("doc_id") != F.col("other")), scratch
    )


def _ordered_sets(
    texts: DataFrame, words: int, percent: int, screen_bytes: int
) -> DataFrame:
    """Return the remaining candidate sets with their shared ``shingles`` and prefix ``leaders``.

    Each block of texts emits each of its shingles once, so frequent shingles do not cause skew.
    The block then receives the global frequency and leader of its shared shingles.
    """
    n_blocks = 2 * text_bytes(texts) // screen_bytes + 1
    shingle_router = ShardRouter.to(n_blocks, columns=4)
    reply_router = ShardRouter.to(n_blocks, columns=2)
    with_block_ids = texts.select(
        F.pmod(F.xxhash64("set_id"), n_blocks).alias("block"), "doc_id", "text"
    )
    local_stats = grouped(with_block_ids, n_blocks, "block").applyInArrow(
        lambda rows: _emit_shingle_frequencies(rows, words, shingle_router),
        PAYLOAD_SCHEMA,
    )
    global_stats = shingle_router.deliver(local_stats).applyInArrow(
        lambda payloads: _aggregate_shingle_frequencies(
            *shingle_router.gather(payloads), reply_router
        ),
        PAYLOAD_SCHEMA,
    )
    cogrouped = grouped(with_block_ids, n_blocks, "block").cogroup(
        reply_router.deliver(global_stats)
    )
    return cogrouped.applyInArrow(
        lambda rows, payloads: _order_block(
            rows, words, percent, *reply_router.gather(payloads)
        ),
        _SHINGLE_SETS_SCHEMA,
    )


def _block_shingles(rows: pa.Table, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's shingle sets as a flat array of hashes and the offsets of each set."""
    column = rows["text"]
    sets = pa.concat_arrays(
        [
            _shingle_sets(words, column[chunk])
            for chunk in chunk_slices(column, MEGABYTE)
        ]
    )
    return sets.values.to_numpy().view(np.uint64), sets.offsets.to_numpy().astype(
        np.int64
    )


def _emit_shingle_frequencies(
    rows: pa.Table, words: int, route: ShardRouter
) -> pa.Table:
    """Emit a block's distinct shingles, each with its local index, frequency and leader."""
    shingles, offsets = _block_shingles(rows, words)
    order = np.argsort(shingles)
    starts, frequencies = arrays.find_runs(shingles[order])
    doc_ids = rows["doc_id"].to_numpy()[arrays.parent_indices(offsets)[order]]
    keys = shingles[order[starts]]
    leaders = np.minimum.reduceat(doc_ids, starts)
    source_columns = [
        np.full(len(keys), rows["block"][0].as_py()),
        np.arange(len(keys)),
    ]
    return route.deal(
        hash_to_shard(keys, route.shards), keys, [*source_columns, frequencies, leaders]
    )


def _aggregate_shingle_frequencies(
    keys: np.ndarray, columns: np.ndarray, route: ShardRouter
) -> pa.Table:
    """Route each shared shingle's global frequency and leader to its blocks, by local index."""
    blocks, indices, frequencies, leaders = columns
    starts, lengths = arrays.find_runs(keys)
    global_stats = [
        np.add.reduceat(frequencies, starts),
        np.minimum.reduceat(leaders, starts),
    ]
    global_stats = np.repeat(global_stats, lengths, axis=1)
    is_shared = global_stats[0] > 1
    return route.deal(
        blocks[is_shared],
        indices[is_shared].view(np.uint64),
        global_stats[:, is_shared],
    )


def _order_block(
    rows: pa.Table,
    words: int,
    percent: int,
    indices: np.ndarray,
    global_stats: np.ndarray,
) -> pa.Table:
    shingles, offsets = _block_shingles(rows, words)
    distinct, inverse = np.unique(shingles, return_inverse=True)
    stats_lookup = np.zeros((2, len(distinct)), np.int64)
    stats_lookup[:, indices] = global_stats
    (frequencies, leaders), doc_indices = stats_lookup[
        :, inverse
    ], arrays.parent_indices(offsets)
    sizes = np.diff(offsets)
    n_shared = arrays.segment_sums(frequencies > 1, offsets)
    is_candidate = (n_shared > 0) & (100 * n_shared >= percent * sizes)

    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[doc_indices])
    shared_indices = shared_indices[
        np.lexsort((frequencies[shared_indices], doc_indices[shared_indices]))
    ]
    shared_offsets = arrays.lengths_to_offsets(n_shared[is_candidate])
    # Prefix filter: a match shares min_overlap shingles, so one precedes the last min_overlap - 1.
    min_overlap = (percent * sizes + 99) // 100
    prefix_lengths = (n_shared - min_overlap + 1)[is_candidate]
    prefixes = shared_indices[arrays.concat_ranges(shared_offsets[:-1], prefix_lengths)]
    prefixes = prefixes[np.lexsort((leaders[prefixes], doc_indices[prefixes]))]
    is_new_leader = arrays.is_run_start(doc_indices[prefixes], leaders[prefixes])
    leader_offsets = arrays.lengths_to_offsets(is_new_leader)[
        arrays.lengths_to_offsets(prefix_lengths)
    ]
    return pa.table(
        {
            "doc_id": rows["doc_id"].to_numpy()[is_candidate],
            "n_shingles": sizes[is_candidate],
            "shingles": arrays.as_lists(
                shingles[shared_indices].view(np.int64), shared_offsets
            ),
            "frequencies": arrays.as_lists(frequencies[shared_indices], shared_offsets),
            "leaders": arrays.as_lists(
                leaders[prefixes[is_new_leader]], leader_offsets
            ),
        }
    )


def _cluster_similar_sets(
    sets: DataFrame,
    duplicates: DataFrame,
    percent: int,
    most_sets: int,
    most_shingles: int,
    scratch: str,
) -> DataFrame:
    """Return the connected component ``root`` of every linked ``doc_id``."""
    count_blocks = partial(_required_blocks, most_sets, most_shingles)

    def find_roots(links: DataFrame) -> DataFrame:
        roots = connected_components(links, "doc_id", "other", scratch).toDF(
            "doc_id", "root"
        )
        return broadcast_if_small(roots, scratch)

    members, large_buckets = _replicate_by_leader(
        sets, most_sets, most_shingles, scratch
    )
    # Split large buckets with two salts, so the second split's blocks connect those of the first.
    block_ids = F.array(
        _salted_block_id(0, "blocks"), F.col("blocks") + _salted_block_id(1, "blocks")
    )
    cell = F.explode(F.array_distinct(block_ids))
    salted = members.join(large_buckets, "leader", "left").withColumn("cell", cell)
    roots = find_roots(duplicates.union(_link_cells(salted, percent)))
    if large_buckets.isEmpty():
        return roots

    skewed_members = members.join(large_buckets, "leader", "semi").join(
        roots, "doc_id", "left"
    )
    component_sizes = (
        skewed_members.filter(F.isnotnull("root")).groupBy("leader", "root").count()
    )
    largest_components = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("core")
    )
    skewed_members = skewed_members.join(
        broadcast_if_small(largest_components, scratch), "leader", "left"
    )
    in_largest = F.coalesce(F.col("root") == F.col("core"), F.lit(False))
    block_counts = skewed_members.groupBy("leader").agg(
        count_blocks(~in_largest).alias("outer"),
        count_blocks(in_largest).alias("inner"),
    )
    # Outer blocks are numbered first and pair with all blocks; inner blocks only with outer ones.
    block = F.when(in_largest, F.col("outer") + _salted_block_id(2, "inner")).otherwise(
        _salted_block_id(2, "outer")
    )
    n_paired_blocks = F.col("outer") + F.when(in_largest, 0).otherwise(F.col("inner"))
    unresolved_buckets = broadcast_if_small(
        block_counts.filter(F.col("outer") > 0), scratch
    )
    replicated = _replicate_to_cells(
        skewed_members.join(unresolved_buckets, "leader"), block, n_paired_blocks
    )
    return find_roots(
        roots.toDF("doc_id", "other").union(_link_cells(replicated, percent))
    )


def _replicate_by_leader(
    sets: DataFrame, most_sets: int, most_shingles: int, scratch: str
) -> tuple[DataFrame, DataFrame]:
    """Return one row per set and ``leader``, and the number of ``blocks`` per oversized bucket."""
    members = sets.withColumn("leader", F.explode("leaders")).drop("leaders")
    n_blocks = _required_blocks(most_sets, most_shingles, F.lit(True)).alias("blocks")
    large_buckets = members.groupBy("leader").agg(n_blocks).filter(F.col("blocks") > 1)
    return members, broadcast_if_small(large_buckets, scratch)


def _required_blocks(most_sets: int, most_shingles: int, chosen: Column) -> Column:
    n_sets = F.count_if(chosen)
    n_shingles = F.sum(F.when(chosen, F.size("shingles")).otherwise(0))
    return F.ceil(
        F.greatest(n_sets / most_sets, F.least(n_shingles / most_shingles, n_sets / 4))
    )


def _salted_block_id(salt: int, block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col(block_count_col))


def _replicate_to_cells(
    members: DataFrame, block: Column, n_paired_blocks: Column
) -> DataFrame:
    """Replicate each member to every ``cell`` (block pair) it must be compared in.

    The member's block is paired with each of the first ``n_paired_blocks`` blocks.
    """
    cell = F.shiftleft(F.least(block, "met"), 32) + F.greatest(block, "met")
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    return members.withColumn("met", paired_block).withColumn("cell", cell)


def _group_by_cell(members: DataFrame, *extra_columns: str) -> GroupedData:
    columns = "doc_id", "n_shingles", "shingles", "frequencies", *extra_columns
    cells = members.select("leader", "cell", *columns)
    return grouped(
        cells, get_shuffle_partitions(members.sparkSession), "leader", "cell"
    )


def _link_cells(members: DataFrame, percent: int) -> DataFrame:
    return _group_by_cell(members).applyInArrow(
        lambda rows: _link_cell(rows, percent), "doc_id bigint, other bigint"
    )


def _build_prefix_tree(rows: pa.Table) -> PrefixTree:
    shingles = rows["shingles"].combine_chunks()
    frequencies = rows["frequencies"].combine_chunks().flatten().to_numpy()
    _, first_indices, inverse = np.unique(
        shingles.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.argsort(-frequencies[first_indices], kind="stable"))
    offsets = arrays.lengths_to_offsets(shingles.value_lengths().to_numpy())
    sets = [np.sort(tokens) for tokens in np.split(ranks[inverse], offsets[1:-1])]
    return PrefixTree(sets, rows["n_shingles"].to_numpy())


def _link_cell(rows: pa.Table, percent: int) -> pa.Table:
    """Return links that form the same connected components as the cell's similar pairs."""
    ids = rows["doc_id"].to_numpy()
    labels = np.arange(len(rows))
    for probe, matches, _ in _build_prefix_tree(rows).similar(percent):
        if (labels[matches] != labels[probe]).any():
            labels[np.isin(labels, labels[matches])] = labels[probe]
    is_linked = ids != ids[labels]
    return pa.table({"doc_id": ids[is_linked], "other": ids[labels[is_linked]]})


def _count_cell_links(rows: pa.Table, percent: int) -> pa.Table:
    """Return each set's count of linked rows in this cell, and links that span its components.

    A pair may occur in many cells. To avoid double counting, it counts only under its lowest common
    leader, and a pair from one block only in the cell that pairs that block with itself.
    """
    ids, weights, blocks = (
        rows[name].to_numpy() for name in ("doc_id", "weight", "block")
    )
    lower_block, higher_block = divmod(rows["cell"][0].as_py(), 2**32)
    lower_leaders = _lower_leader_bitmaps(rows)
    n_links = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    for probe, matches, _ in _build_prefix_tree(rows).similar(percent):
        matches = matches[
            (lower_block == higher_block) | (blocks[matches] != blocks[probe])
        ]
        matches = matches[~(lower_leaders[matches] & lower_leaders[probe]).any(axis=1)]
        n_links[probe] += weights[matches].sum()
        n_links[matches] += weights[probe]
        if (labels[matches] != labels[probe]).any():
            labels[np.isin(labels, labels[matches])] = labels[probe]
    columns = {
        "set_id": rows["set_id"],
        "n_links": n_links,
        "doc_id": ids,
        "other": ids[labels],
    }
    return pa.table(columns).filter(n_links > 0)


def _lower_leader_bitmaps(rows: pa.Table) -> np.ndarray:
    """Return a bitmap per set of its leaders that are lower than this cell's leader."""
    leader_lists = rows["visited"].combine_chunks()
    leaders = leader_lists.flatten().to_numpy()
    set_indices = arrays.parent_indices(
        arrays.lengths_to_offsets(leader_lists.value_lengths().to_numpy())
    )
    is_lower = leaders < rows["leader"][0].as_py()
    distinct, bit_indices = np.unique(leaders[is_lower], return_inverse=True)
    bitmaps = np.zeros((len(rows), len(distinct) // 64 + 1), np.int64)
    np.bitwise_or.at(
        bitmaps, (set_indices[is_lower], bit_indices // 64), 1 << bit_indices % 64
    )
    return bitmaps


def _find_cell_pairs(rows: pa.Table, percent: int) -> pa.Table:
    """Return the cell's similar pairs, with the lower id first."""
    ids = rows["doc_id"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    pairs = [np.empty((3, 0), np.int64)]
    for probe, matches, overlaps in _build_prefix_tree(rows).similar(percent):
        pairs.append([np.full_like(matches, probe), matches, overlaps])
    left, right, n_shared = np.hstack(pairs)
    lower_ids, higher_ids = np.sort([ids[left], ids[right]], axis=0)
    similarity = n_shared / (sizes[left] + sizes[right] - n_shared)
    return pa.table(
        {"doc_id": lower_ids, "other": higher_ids, "similarity": similarity}
    )
