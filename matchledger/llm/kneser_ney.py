"""A word n-gram language model with interpolated modified Kneser-Ney smoothing.

Smoothing follows Chen and Goodman (1998). An n-gram's key is its bit-packed word hashes, so a shift
extracts its context and a mask extracts its suffix. Each order takes one shuffle: shards aggregate
their n-gram counts and emit continuation counts and context totals for the next lower order.

The model is a table of sorted hash arrays, one row per order and shard, and grows with the corpus.
Small models are broadcast. For larger ones, each block of documents sends deduplicated n-gram
lookups to the shards, so frequent n-grams do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm import arrays, hash_arrays
from matchledger.llm.parcels import (
    PAYLOAD_SCHEMA,
    ShardRouter,
    pack,
    hash_to_shard,
    unpack,
)
from matchledger.llm.tasks import (
    MEGABYTE,
    grouped,
    map_blocks,
    map_texts,
    releasing_shuffles,
    text_bytes,
)
from matchledger.llm.texts import WHITE_SPACE, Texts, chunk_slices
from matchledger.operators.upsert import union_by_name
from matchledger.sources.scratch import materialize_with_metric, temporary_folder

# An n-gram's count, followed by its statistics as a context: the sum of its continuations' counts,
# and how many of those counts are 1, 2, and 3 or more. Highest-order n-grams have only the count.
_NUM_STATISTICS = 5
# Discounted count, 1 / context total, and backoff weight. The highest order has only the first.
_NUM_WEIGHTS = 3
# Discounts for counts of 1, 2, and 3 or more when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Maps (order, addresses) to the indices of the addresses found in the model and their weights.
LookUp = Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NgramSpec:
    """Key encoding and sharding for n-grams up to ``order``. Symbol 0 marks text boundaries."""

    order: int
    shards: int

    @property
    def word_bits(self) -> int:
        """The number of bits per word hash."""
        return 64 // self.order

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest n-gram ending at each word or end marker, and the text offsets."""
        words = Texts.of(column).split(WHITE_SPACE)
        symbols = words.hashes() % (2**self.word_bits - 1) + 1
        symbols = np.insert(symbols, words.offsets[1:][words.counts > 0], 0)
        offsets = arrays.lengths_to_offsets(words.counts + (words.counts > 0))
        keys, lagged_symbols = symbols.copy(), symbols
        for lag in range(1, self.order):
            lagged_symbols = np.roll(lagged_symbols, 1)
            lagged_symbols[offsets[:-1][words.counts > 0]] = 0
            keys |= lagged_symbols << lag * self.word_bits
        return keys, offsets

    def suffix(self, keys: np.ndarray, n: int) -> np.ndarray:
        """Return the last ``n`` words of each key."""
        return keys & (2 ** (n * self.word_bits) - 1)

    def context(self, keys: np.ndarray) -> np.ndarray:
        """Return each key without its last word."""
        return keys >> self.word_bits

    def addresses(self, keys: np.ndarray) -> np.ndarray:
        """Return the hash array address of each key."""
        return hash_arrays.compute_addresses(keys, self.shards)

    def route(self, n: int) -> ShardRouter:
        """Return the shard router for ``n``-gram statistics."""
        return ShardRouter.to(self.shards, 1 if n == self.order else _NUM_STATISTICS)


@dataclass(frozen=True)
class PerplexityScorer:
    """Compute perplexities using an n-gram lookup function.

    ``unigram_total`` is the sum of the unigram counts, and ``floor`` is the uniform probability
    that every word receives from the discounted unigram mass.
    """

    grams: NgramSpec
    unigram_total: float
    floor: float

    def perplexities(self, look_up: LookUp, column: pa.Array) -> pa.Array:
        """Return each text's per-word perplexity, including its end marker, or null if no words."""
        grams = self.grams
        keys, offsets = grams.of(column)
        keys, inverse = np.unique(keys, return_inverse=True)
        probs = np.full(len(keys), self.floor)
        for n in range(1, grams.order + 1):
            ngram_keys = grams.suffix(keys, n)
            counts = np.zeros(len(keys))
            matched, weights = look_up(n, grams.addresses(ngram_keys))
            counts[matched] = weights[:, 0]
            if n == 1:
                probs += counts / self.unigram_total
            else:
                matched, weights = look_up(
                    n - 1, grams.addresses(grams.context(ngram_keys))
                )
                probs[matched] = (
                    counts[matched] * weights[:, 1] + probs[matched] * weights[:, 2]
                )
        lengths = np.diff(offsets)
        log_probs = np.bincount(
            arrays.parent_indices(offsets), np.log(probs)[inverse], len(lengths)
        )
        return pa.array(np.exp(-log_probs / np.maximum(lengths, 1)), mask=lengths == 0)

    def wanted(self, column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct addresses needed to score these texts, and their n-gram orders."""
        grams, keys = self.grams, self.grams.of(column)[0]
        keys_and_contexts = np.append(keys, grams.context(keys))
        addresses = []
        for n in range(1, grams.order + 1):
            lookup_keys = grams.suffix(
                keys if n == grams.order else keys_and_contexts, n
            )
            lookup_keys = np.sort(grams.addresses(lookup_keys))
            addresses.append(lookup_keys[arrays.is_run_start(lookup_keys)])
        orders = np.repeat(np.arange(grams.order) + 1, list(map(len, addresses)))
        return np.concatenate(addresses), orders


@dataclass(frozen=True)
class NgramModel:
    """A trained model: its ``stored`` hash arrays, their size in bytes, and its scorer."""

    stored: DataFrame
    size_bytes: int
    scorer: PerplexityScorer

    @classmethod
    def count(
        cls,
        docs: DataFrame,
        order: int = 2,
        prune: bool = True,
        shard_bytes: int = 12 * MEGABYTE,
    ) -> NgramModel:
        """Train a model on the entire ``text`` column, tokenized on whitespace.

        Args:
            order: Maximum n-gram length, from 2 to 4.
            prune: Move all probability mass of singleton n-grams, except unigrams, to the next
                lower order, so a training text does not benefit from n-grams unique to it.
            shard_bytes: Bytes of corpus text per shard.
        """
        if not 2 <= order <= 4:
            raise ValueError("the order must be from 2 to 4")
        spark = docs.sparkSession
        texts_df = docs.select(F.col("text").cast("string"))
        grams = NgramSpec(order, text_bytes(texts_df) // shard_bytes + 1)
        partials_df = map_blocks(
            texts_df, partial(_count_block, grams), PAYLOAD_SCHEMA, 16 * MEGABYTE
        )
        tally_sums = F.array(
            *(F.coalesce(F.sum(F.get("tally", i)), F.lit(0)) for i in range(6))
        )
        weight_dfs, discounts = [], None
        with releasing_shuffles(spark), temporary_folder(
            spark, "ngrams"
        ) as scratch_dir:
            for n in range(order, 0, -1):
                aggregated_df = _aggregate_counts(
                    partials_df, grams, n, prune and n > 1
                )
                counts_df, (*count_of_counts, num_types, total) = (
                    materialize_with_metric(aggregated_df, tally_sums, scratch_dir)
                )
                discounts, discounts_above = (
                    _estimate_discounts(count_of_counts, prune and n > 1),
                    discounts,
                )
                compute_weights = partial(
                    _compute_weights, grams, n, discounts, discounts_above
                )
                statistics_df = counts_df.filter(F.isnotnull("tally"))
                weight_dfs.append(
                    statistics_df.mapInArrow(compute_weights, hash_arrays.SCHEMA)
                )
                partials_df = counts_df.filter(F.isnull("tally")).drop("tally")
            size_expr = F.sum(
                F.length("hashes") + F.length("codes") + F.length("weights")
            )
            model_df, size_bytes = materialize_with_metric(
                union_by_name(*weight_dfs), size_expr
            )
        discount_mass = discounts[1:] @ [
            count_of_counts[0],
            count_of_counts[1],
            num_types - count_of_counts[0] - count_of_counts[1],
        ]
        floor = discount_mass / total / (num_types + 1) if total else 1.0
        return cls(
            model_df, size_bytes or 0, PerplexityScorer(grams, max(total, 1), floor)
        )

    def with_perplexity(
        self,
        docs: DataFrame,
        broadcast_bytes: int = 128 * MEGABYTE,
        block_bytes: int = 4 * MEGABYTE,
        **extra_columns: Column,
    ) -> DataFrame:
        """Add a ``perplexity`` column to ``docs``, null where ``text`` has no words.

        Models larger than ``broadcast_bytes`` are queried in document blocks of about
        ``block_bytes`` instead of being broadcast. Both strategies give the same scores.
        ``extra_columns`` are added in the same pass.
        """
        docs = docs.drop("perplexity")
        scorer = self.scorer
        if self.size_bytes > broadcast_bytes:
            return self._score_by_blocks(docs, block_bytes).withColumns(extra_columns)
        shards_by_order = {n: {} for n in range(1, scorer.grams.order + 1)}
        for row in self.stored.toLocalIterator():
            shards_by_order[row.n][row.shard] = row.asDict()
        model_bc = docs.sparkSession.sparkContext.broadcast(shards_by_order)

        def look_up(n: int, addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return hash_arrays.look_up(model_bc.value[n], addresses, _NUM_WEIGHTS)

        perplexity = map_texts(docs, partial(scorer.perplexities, look_up), "double")
        return docs.withColumns({"perplexity": perplexity, **extra_columns})

    def _score_by_blocks(self, docs: DataFrame, block_bytes: int) -> DataFrame:
        scorer = self.scorer
        num_shards = self.scorer.grams.shards
        num_blocks = text_bytes(docs) // block_bytes + 1
        request_router = ShardRouter.to(num_shards, columns=2)
        response_router = ShardRouter.to(num_blocks, columns=1 + _NUM_WEIGHTS)
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).alias(
            "block"
        )
        other_columns = F.struct("*").withField("text", F.lit("")).alias("others")
        blocks_df = docs.select(block_id, "text", other_columns)

        def build_requests(rows: pa.Table) -> pa.Table:
            addresses, orders = scorer.wanted(rows["text"])
            block_ids = np.full(len(orders), rows["block"][0].as_py())
            return request_router.deal(addresses >> 32, addresses, [orders, block_ids])

        def serve_requests(requests: pa.Table, model_rows: pa.Table) -> pa.Table:
            addresses, (orders, block_ids) = request_router.gather(requests)
            weights = np.zeros((len(orders), _NUM_WEIGHTS), np.float32)
            is_found = orders < 0
            for row in model_rows.to_pylist():
                indices = np.flatnonzero(orders == row["n"])
                matched, matched_weights = hash_arrays.look_up(
                    {row["shard"]: row}, addresses[indices], _NUM_WEIGHTS
                )
                weights[indices[matched]], is_found[indices[matched]] = (
                    matched_weights,
                    True,
                )
            columns = [orders[is_found], *weights[is_found].view(np.int32).T]
            return response_router.deal(
                block_ids[is_found], addresses[is_found], columns
            )

        def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
            look_up = _build_lookup(*response_router.gather(responses))
            column = rows["text"]
            scores = [
                scorer.perplexities(look_up, column[chunk])
                for chunk in chunk_slices(column, MEGABYTE)
            ]
            return rows.drop_columns("block").append_column(
                "perplexity", pa.chunked_array(scores)
            )

        requests = request_router.deliver(
            grouped(blocks_df, num_blocks, "block").applyInArrow(
                build_requests, PAYLOAD_SCHEMA
            )
        )
        shard_groups = requests.cogroup(grouped(self.stored, num_shards, "shard"))
        scored_df = (
            grouped(blocks_df, num_blocks, "block")
            .cogroup(
                response_router.deliver(
                    shard_groups.applyInArrow(serve_requests, PAYLOAD_SCHEMA)
                )
            )
            .applyInArrow(
                score_block, blocks_df.drop("block").schema.add("perplexity", "double")
            )
        )
        row = F.col("others").withField("text", F.col("text")).alias("row")
        return scored_df.select(row, "perplexity").select("row.*", "perplexity")


def _count_block(grams: NgramSpec, rows: pa.Table) -> pa.Table:
    column = rows["text"]
    keys = np.concatenate(
        [grams.of(column[chunk])[0] for chunk in chunk_slices(column, MEGABYTE)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return grams.route(grams.order).deal(
        hash_to_shard(arrays.mix64(keys), grams.shards), keys, [counts]
    )


def _aggregate_counts(
    partials_df: DataFrame, grams: NgramSpec, n: int, prune: bool
) -> DataFrame:
    """Return each shard's final statistics and ``tally``, plus payloads for the next lower order.

    ``tally`` holds the number of n-grams with each count from 1 to 4, the number of distinct
    n-grams, and the sum of their counts.
    """

    def emit_lower_order(keys: np.ndarray, statistics: list[np.ndarray]) -> pa.Table:
        key_order = np.argsort(keys)
        keys, sums = _sum_by_key(
            keys[key_order], (column[key_order] for column in statistics)
        )
        return grams.route(n - 1).deal(
            hash_to_shard(arrays.mix64(keys), grams.shards), keys, sums
        )

    def aggregate_shard(payloads: pa.Table) -> pa.Table:
        keys, statistics = _sum_by_key(*grams.route(n).gather(payloads))
        seen_keys = keys[statistics[0] > 0]
        counts = statistics[0, statistics[0] > 0]
        tally = [
            *(int((counts == k).sum()) for k in range(1, 5)),
            len(seen_keys),
            counts.sum(),
        ]
        if prune:
            keep_mask = (statistics[0] > 1) | statistics[3:].any(axis=0)
            keys = keys[keep_mask]
            statistics = statistics[:, keep_mask]
        rows = [
            pa.table(
                {"shard": payloads["shard"][:1], "parcel": [pack(keys, statistics)]}
            )
        ]
        if n > 1:
            zeros = np.zeros(len(seen_keys), np.int64)
            context_statistics = [zeros, counts, counts == 1, counts == 2, counts > 2]
            rows.append(
                emit_lower_order(
                    grams.suffix(seen_keys, n - 1),
                    [zeros + 1, zeros, zeros, zeros, zeros],
                )
            )
            rows.append(emit_lower_order(grams.context(seen_keys), context_statistics))
        rows = pa.concat_tables(rows)
        return rows.append_column("tally", pa.array([tally] + [None] * (len(rows) - 1)))

    return (
        grams.route(n)
        .deliver(partials_df)
        .applyInArrow(aggregate_shard, f"{PAYLOAD_SCHEMA}, tally array<bigint>")
    )


def _sum_by_key(
    keys: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    starts, _ = arrays.find_runs(keys)
    return keys[starts], np.array(
        [np.add.reduceat(column, starts, dtype=np.int64) for column in columns]
    )


def _estimate_discounts(count_of_counts: list[int], prune: bool) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2, and 3 or more from the count-of-counts n1 to n4."""
    discounts = _FALLBACK_DISCOUNTS
    if all(count_of_counts):
        scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
        estimates = [
            k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return np.array([0.0, 1.0 if prune else discounts[0], *discounts[1:]])


def _compute_weights(
    grams: NgramSpec,
    n: int,
    discounts: np.ndarray,
    discounts_above: np.ndarray | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterable[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        keys, statistics = unpack(row["parcel"])
        weights = [statistics[0] - discounts[np.minimum(statistics[0], 3)]]
        if discounts_above is not None:
            totals = statistics[1]
            discount_mass = discounts_above[1:] @ statistics[2:]
            inverse_totals = 1 / np.maximum(totals, 1)
            weights += [
                inverse_totals,
                np.where(totals > 0, discount_mass * inverse_totals, 1),
            ]
        serialized = hash_arrays.store(grams.addresses(keys), np.column_stack(weights))
        yield pa.RecordBatch.from_pylist([serialized | {"n": n, "shard": row["shard"]}])


def _build_lookup(addresses: np.ndarray, columns: np.ndarray) -> LookUp:
    orders = columns[0]
    weights = columns[1:].astype(np.int32).view(np.float32).T

    def look_up(n: int, query_addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(orders == n)
        matched, positions = arrays.find_sorted(addresses[indices], query_addresses)
        return matched, weights[indices[positions]]

    return look_up
