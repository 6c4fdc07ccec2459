"""Word-level BPE encoding and decoding of a corpus, backed by a compiled lexicon.

Spark counts word frequencies. The most frequent words are encoded once and compiled into a
transducer that every executor memory-maps; other words are encoded on the fly. Token ids match
those of the ``tokenizers`` library, whose file format and Unicode tables are used.
"""

from __future__ import annotations

import heapq
import json
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchledger.llm import arrays
from matchledger.llm.tasks import (
    MEGABYTE,
    limit_arrow_batch_size,
    map_blocks,
    map_texts,
    with_fields,
)
from matchledger.llm.texts import WHITE_SPACE, Texts, Words
from matchledger.llm.transducer import Transducer, compile_transducer
from matchledger.sources.filesystem import Folder
from matchledger.sources.scratch import new_scratch_path

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {code: code for code in _PRINTABLE} | dict(
    enumerate((code for code in range(256) if code not in _PRINTABLE), 0x100)
)
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Pre-tokenizer pattern: English contractions, letter runs, single digits and runs of other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Plain text contains only printable ASCII and Latin letters, with no apostrophes. It is already
# normalised and can be split into words by byte class alone.
_NOT_PLAIN = "[^!-&(-~À-ÖØ-öø-įı-ɏ]"
_OTHER, _LETTER, _DIGIT, _LINE_FEED = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*string.ascii_letters.encode(), *range(128, 256)]] = _LETTER
_BYTE_CLASSES[[*string.digits.encode()]] = _DIGIT
_BYTE_CLASSES[ord("\n")] = _LINE_FEED
# Words of at least this many bytes are encoded individually and excluded from the lexicon.
_LONG_WORD = 32
# Words are deduplicated within blocks of this size, so each is processed once per block.
_BLOCK_BYTES = 4 * MEGABYTE


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's lookup tables and its rules for splitting whitespace-free chunks into words."""

    tokens: pa.Array
    # Indexed by merge rank: the pair of ids packed into one integer, and the resulting id.
    pairs: pa.Array
    results: np.ndarray
    ranks: dict[int, int]
    inner_bytes: list[int]
    final_bytes: list[int]
    special: dict[bytes, int]
    special_pattern: re.Pattern
    normalizer: object
    pre_tokenizer: object

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a lower-casing, byte-level BPE with an end-of-word suffix, or raise ValueError."""
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        flags = ("normalized", "single_word", "lstrip", "rstrip")
        if (
            not model.get("end_of_word_suffix")
            or config["decoder"]
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
            or [step["type"] for step in steps] != ["Split", "ByteLevel"]
            or steps[0]["pattern"] != {"Regex": _WORD_PATTERN}
            or any(token[flag] for token in config["added_tokens"] for flag in flags)
        ):
            raise ValueError(
                f"{path} is not a lower-casing, byte-level BPE with word ends"
            )
        ids = model["vocab"]
        suffix = model["end_of_word_suffix"]
        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = map(re.escape, sorted(special, key=len, reverse=True))
        pairs = [ids[left] << 32 | ids[right] for left, right in model["merges"]]
        return cls(
            tokens=pa.array(
                map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            ),
            pairs=pa.array(pairs, pa.int64()),
            results=np.array([ids[left + right] for left, right in model["merges"]]),
            ranks={pair: rank for rank, pair in enumerate(pairs)},
            inner_bytes=[ids[char] for char in alphabet],
            final_bytes=[ids[char + suffix] for char in alphabet],
            special={token.encode(): token_id for token, token_id in special.items()},
            special_pattern=re.compile(f"({'|'.join(longest_first) or '(?!)'})"),
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
        )

    def words(self, chunks: pa.Array) -> tuple[pa.ListArray, pa.Array]:
        """Split chunks into normalised words and special tokens, as ``(indices, dictionary)``."""
        chunks = chunks.cast(pa.large_string())
        is_plain = ~np.asarray(pc.match_substring_regex(chunks, _NOT_PLAIN))
        for token in self.special:
            is_plain &= ~np.asarray(pc.match_substring(chunks, token.decode()))
        plain = Texts.of(pc.utf8_lower(chunks.filter(is_plain)))
        byte_classes = _BYTE_CLASSES[plain.codes]
        boundaries = np.flatnonzero(
            arrays.is_run_start(byte_classes) | (byte_classes == _DIGIT)
        )
        is_word = byte_classes[boundaries[:-1]] != _LINE_FEED
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]
        split = Words(
            plain.data, b"\n", starts, ends, starts.searchsorted(plain.offsets)
        )
        plain_words = arrays.as_lists(split.spelt(), split.offsets)

        others = [
            list(self._words_of_any(chunk))
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        words = pa.concat_arrays([plain_words, pa.array(others, plain_words.type)])
        encoded = words.values.dictionary_encode()
        indices = arrays.as_lists(encoded.indices, words.offsets.to_numpy())
        return indices.take(
            _stable_partition_indices(is_plain)
        ), encoded.dictionary.cast(pa.binary())

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word by repeatedly merging its lowest-ranked, leftmost adjacent pair."""
        is_special = pc.is_in(words, pa.array(self.special, words.type))
        in_batch = np.asarray(
            pc.and_not(pc.less(pc.binary_length(words), _LONG_WORD), is_special)
        )
        batch_ids = self._merge_in_step(Texts.of(words.filter(in_batch)))
        others = pa.array(
            map(self._merge_one, words.filter(~in_batch).to_pylist()), batch_ids.type
        )
        return pa.concat_arrays([batch_ids, others]).take(
            _stable_partition_indices(in_batch)
        )

    def _words_of_any(self, chunk: str) -> Iterator[bytes]:
        for index, part in enumerate(self.special_pattern.split(chunk)):
            if index % 2:
                yield part.encode()
            else:
                words = self.pre_tokenizer.pre_tokenize_str(
                    self.normalizer.normalize_str(part)
                )
                for word, _ in words:
                    yield word.translate(_CODE_POINT_TO_BYTE).encode("latin-1")

    def _merge_in_step(self, words: Texts) -> pa.ListArray:
        """Run vectorised BPE, applying one merge per word per iteration until none remain."""
        ends = words.offsets[1:] - 1
        ids = np.array(self.inner_bytes)[words.codes]
        ids[ends - 1], ids[ends] = np.array(self.final_bytes)[words.codes[ends - 1]], -1
        prev_pos = np.arange(-1, len(ids))
        next_pos = np.arange(1, len(ids) + 1) % max(len(ids), 1)
        # Each priority packs (rank, position), so the minimum is the lowest-ranked, leftmost pair.
        no_merge = len(self.pairs) << 32
        priorities = np.empty(len(ids), np.int64)
        changed = np.arange(len(ids))
        while len(changed):
            ranks = pc.index_in(ids[changed] << 32 | ids[next_pos[changed]], self.pairs)
            ranks = ranks.fill_null(len(self.pairs)).to_numpy().astype(np.int64)
            priorities[changed] = ranks << 32 | changed
            best_merges = np.minimum.reduceat(priorities, words.offsets[:-1])
            ranks, left = np.divmod(best_merges[best_merges < no_merge], 2**32)
            right = next_pos[left]
            ids[left], ids[right], priorities[right] = self.results[ranks], -1, no_merge
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([left, prev_pos[left] % len(ids)])
        offsets = arrays.lengths_to_offsets(ids >= 0)[words.offsets]
        return arrays.as_lists(ids[ids >= 0].astype(np.int32), offsets)

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode a single word of any length in O(n log n) time using a heap."""
        if word in self.special:
            return [self.special[word]]
        # The sentinel -1 marks the end of the word and removed positions; it matches no merge.
        ids = [
            *(self.inner_bytes[code] for code in word[:-1]),
            self.final_bytes[word[-1]],
            -1,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = []

        def get_rank(pos: int) -> int | None:
            return self.ranks.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(word) - 1):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right = next_pos[pos]
                ids[pos], ids[right] = int(self.results[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token_id for token_id in ids if token_id >= 0]


@dataclass(frozen=True)
class BpeCodec:
    """A BPE codec holding broadcast vocabulary ``tables`` and the ``lexicon`` file's name."""

    tables: Broadcast
    lexicon: str

    @classmethod
    def compile(
        cls, docs_df: DataFrame, path: str, max_lexicon_words: int = 100_000
    ) -> BpeCodec:
        """Build a codec from the tokenizer at ``path`` and the most frequent words in ``docs_df``.

        ``max_lexicon_words`` limits how many words are collected and compiled. It affects
        performance only, not the token ids.
        """
        spark = docs_df.sparkSession
        vocabulary = Vocabulary.load(path)
        tables = spark.sparkContext.broadcast(vars(vocabulary))
        counts_df = map_blocks(
            docs_df.select(F.col("text").cast("string")),
            lambda block: _count_words(Vocabulary(**tables.value), block["text"]),
            "word binary, count bigint",
            _BLOCK_BYTES,
        )
        short_words_df = counts_df.filter(F.length("word") < _LONG_WORD)
        totals_df = short_words_df.groupBy("word").agg(F.sum("count").alias("count"))
        frequent_df = totals_df.filter(F.col("count") > 1).orderBy(
            F.desc("count"), "word"
        )
        words = frequent_df.limit(max_lexicon_words).toArrow()["word"].combine_chunks()
        lexicon = dict(zip(words.to_pylist(), vocabulary.merge(words).to_pylist()))
        return cls(tables, _distribute_file(spark, compile_transducer(lexicon)))

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace a ``token_ids`` column with the encoding of each row's full ``text``.

        Null or blank text yields no tokens. Special tokens in the text are mapped to their ids, but
        none are added. Rows are encoded independently.
        """
        ids = map_texts(docs_df, self._encode, "array<int>", _BLOCK_BYTES)
        return docs_df.withColumn("token_ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column of space-separated tokens.

        Null and unknown ids are skipped, and a null array decodes to an empty string.
        """

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return self._decode(ids)

        limit_arrow_batch_size(df.sparkSession)
        return df.withColumn("decoded", decode("token_ids"))

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding ``packed_ids`` and ``decoded`` columns.

        The ids are packed into one binary value as little-endian, unsigned 32-bit integers.
        """

        def encode_and_decode(column: pa.Array) -> pa.Array:
            ids = self._encode(column)
            return arrays.as_struct(
                packed_ids=_pack_ids(ids), decoded=self._decode(ids)
            )

        schema = "packed_ids binary, decoded string"
        return with_fields(
            docs_df, map_texts(docs_df, encode_and_decode, schema, _BLOCK_BYTES)
        )

    def _encode(self, column: pa.Array) -> pa.ListArray:
        lexicon = Transducer.mapped(SparkFiles.get(self.lexicon))
        return _encode(Vocabulary(**self.tables.value), lexicon, column)

    def _decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.tables.value["tokens"]
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(tokens))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.flatnonzero(~is_known).searchsorted(offsets)
        return pc.binary_join(
            arrays.as_lists(tokens.take(flat_ids[is_known]), offsets), " "
        )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    buffers = 4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _distribute_file(spark: SparkSession, content: bytes) -> str:
    """Write a file to shared storage and distribute it to all current and future executors."""
    root, _, name = new_scratch_path(spark, "lexicon").rpartition("/")
    folder = Folder(spark, root)
    folder.create_bytes(name, content)
    spark.sparkContext.addFile(folder.uri(name))
    return name


def _stable_partition_indices(mask: np.ndarray) -> np.ndarray:
    """Return each element's index after a stable partition with true ``mask`` entries first."""
    return np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1


def _count_words(vocabulary: Vocabulary, column: pa.ChunkedArray) -> pa.Table:
    chunk_indices, chunks = Texts.of(column).split(WHITE_SPACE).numbered()
    words, distinct_words = vocabulary.words(chunks)
    counts = np.repeat(np.bincount(chunk_indices), words.value_lengths().to_numpy())
    totals = np.bincount(words.values.to_numpy(), counts).astype(np.int64)
    return pa.table({"word": distinct_words, "count": totals})


def _encode(
    vocabulary: Vocabulary, lexicon: Transducer, column: pa.Array
) -> pa.ListArray:
    """Encode each distinct word once, then assemble the ids per distinct chunk and per text."""
    split = Texts.of(column).split(WHITE_SPACE)
    chunk_indices, chunks = split.numbered()
    words, distinct_words = vocabulary.words(chunks)

    in_lexicon, ids, offsets = lexicon.translate(Texts.of(distinct_words))
    lexicon_ids = arrays.as_lists(ids.astype(np.int32), offsets).filter(in_lexicon)
    by_word = pa.concat_arrays(
        [lexicon_ids, vocabulary.merge(distinct_words.filter(~in_lexicon))]
    )
    indices = _stable_partition_indices(in_lexicon)[words.values.to_numpy()]
    return _concat_lists(
        _concat_lists(by_word, indices, words.offsets.to_numpy()),
        chunk_indices,
        split.offsets,
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists at ``indices`` within each group defined by ``offsets``."""
    selected = lists.take(indices)
    return arrays.as_lists(selected.values, selected.offsets.to_numpy()[offsets])
