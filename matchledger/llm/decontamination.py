"""Detect benchmark contamination in training documents using one FM-index per shard.

A shard holds a few megabytes of whole documents and is indexed in the task that reads it, so the
corpus is never shuffled. The benchmark is broadcast in blocks of bounded size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm import arrays
from matchledger.llm.fm_index import FmIndex
from matchledger.llm.spans import SPANS_TYPE, merged, replace_spans, total_length
from matchledger.llm.tasks import MEGABYTE, map_texts, text_bytes, unique_column_name
from matchledger.llm.texts import NON_ALPHANUMERIC, Texts
from matchledger.sources.scratch import materialize

_HITS_SCHEMA = f"n_words bigint, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
# Document separator symbol. The index reserves 0, and word IDs start after the separator.
_END_OF_DOCUMENT = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 16 * MEGABYTE,
) -> DataFrame:
    """Annotate ``docs`` with the overlap between ``text`` and an ``(item_id, text)`` benchmark.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A phrase is
    any ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.

    Adds or overwrites these columns: ``n_words``; ``n_hit``, the number of words covered by a
    phrase match; ``spans``, the merged code point ranges of those words; and ``item_ids``, the
    distinct IDs of the matched items, sorted as strings.

    Rows are checked independently, including duplicates. Documents and items with null text or no
    words never match. Items with a null ID are matched but omitted from ``item_ids``. A benchmark
    larger than ``block_bytes`` requires one pass over the documents per block of that size.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    num_blocks = text_bytes(items_df) // block_bytes + 1
    hits_col = unique_column_name(docs, "hits")
    new_hits_col = unique_column_name(docs, "more_hits")

    def search_block(block_id: int) -> Column:
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        phrases = _extract_phrases(block_df.distinct().toArrow(), window)
        phrases_bc = docs.sparkSession.sparkContext.broadcast(phrases)
        return map_texts(
            docs, partial(_search_shard, phrases_bc), _HITS_SCHEMA, shard_bytes
        )

    hits_df = docs.withColumn(hits_col, search_block(0))
    for block_id in range(1, num_blocks):
        hits_df = materialize(hits_df).withColumn(new_hits_col, search_block(block_id))
        hits_df = hits_df.withColumn(
            hits_col, _merge_hits(F.col(hits_col), F.col(new_hits_col))
        ).drop(new_hits_col)
    columns = {
        "n_words": F.col(hits_col)["n_words"],
        "n_hit": total_length(F.col(hits_col)["word_spans"]),
        "spans": F.col(hits_col)["spans"],
        "item_ids": F.col(hits_col)["item_ids"],
    }
    return hits_df.withColumns(columns).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` hits, unchanged."""
    hits_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return hits_df.filter(F.col("n_hit") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return all rows of ``docs`` with matched benchmark passages removed from ``text``."""
    hits_df = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    cleaned_row = F.col("row").withField(
        "text", replace_spans(F.col("text"), F.col("spans"), "")
    )
    return hits_df.select(cleaned_row.alias("row")).select("row.*")


def _merge_hits(left: Column, right: Column) -> Column:
    spans = [
        merged(F.concat(left[field], right[field])).alias(field)
        for field in ("word_spans", "spans")
    ]
    item_ids = F.sort_array(F.array_union(left["item_ids"], right["item_ids"]))
    return F.struct(
        left["n_words"].alias("n_words"), *spans, item_ids.alias("item_ids")
    )


def _extract_phrases(items: pa.Table, window: int) -> tuple:
    """Return the items' word IDs and vocabulary, and each phrase's start, length and item ID."""
    words = Texts.of(items["text"]).lower().split(NON_ALPHANUMERIC)
    starts, item_indices = words.windows(window)
    lengths = np.minimum(words.counts, window)[item_indices]
    return (
        *words.numbered(),
        starts,
        lengths,
        items["item_id"].combine_chunks().take(item_indices),
    )


def _search_shard(phrases: Broadcast, column: pa.Array) -> pa.Array:
    phrase_word_ids, phrase_vocabulary, starts, lengths, item_ids = phrases.value
    texts = Texts.of(column).lower()
    words = texts.split(NON_ALPHANUMERIC)
    word_ids, vocabulary = words.numbered()
    symbol_offset = _END_OF_DOCUMENT + 1
    index = FmIndex(
        np.insert(word_ids + symbol_offset, words.offsets[1:], _END_OF_DOCUMENT)
    )

    symbols = pc.add(
        pc.index_in(phrase_vocabulary, vocabulary), symbol_offset
    ).fill_null(0)
    first_rows, counts = index.search(
        symbols.to_numpy()[phrase_word_ids], starts, lengths
    )
    # Deduplicate phrases by (first row, length) so that each is located only once.
    matched = np.flatnonzero(counts)
    phrase_keys = first_rows << 32 | lengths
    distinct = matched[np.unique(phrase_keys[matched], return_index=True)[1]]
    positions = index.locate(
        arrays.concat_ranges(first_rows[distinct], counts[distinct])
    )
    phrase_indices = np.repeat(distinct, counts[distinct])

    # Merge spans before removing the separators so that spans never merge across documents.
    separators = words.offsets[1:] + np.arange(len(texts))
    spans = np.array(arrays.merge_spans(positions, positions + lengths[phrase_indices]))
    span_starts, span_ends = spans - separators.searchsorted(spans[0])
    char_spans = texts.in_code_points(
        words.starts[span_starts], words.ends[span_ends - 1], texts.offsets
    )
    occurrences = pa.table(
        {
            "phrase": phrase_keys[phrase_indices],
            "doc": separators.searchsorted(positions),
        }
    )
    phrase_items = pa.table(
        {"phrase": phrase_keys[matched], "item_id": item_ids.take(matched)}
    )
    return arrays.as_struct(
        n_words=words.counts,
        word_spans=arrays.spans_by_list(span_starts, span_ends, words.offsets),
        spans=arrays.spans_by_list(*char_spans),
        item_ids=_items_by_document(occurrences, phrase_items.drop_null(), len(texts)),
    )


def _items_by_document(
    occurrences: pa.Table, phrase_items: pa.Table, num_docs: int
) -> pa.Array:
    def select_distinct(table: pa.Table, *columns: str) -> pa.Table:
        return table.group_by(list(columns), use_threads=False).aggregate([])

    pairs = select_distinct(occurrences, "phrase", "doc").join(
        select_distinct(phrase_items, "phrase", "item_id"),
        "phrase",
        join_type="inner",
        use_threads=False,
    )
    pairs = select_distinct(pairs, "doc", "item_id").sort_by("item_id").sort_by("doc")
    offsets = pairs["doc"].to_numpy().searchsorted(np.arange(num_docs + 1))
    return arrays.as_lists(pairs["item_id"].combine_chunks(), offsets)
