"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from matchledger.llm import queries
from matchledger.llm.bpe import BpeCodec, Vocabulary
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

EDGE_CASE_BPE_TEXTS = [
    "It's we'RE ''s !'ll x'd 1234 ½ ²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 </w>",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ e\u0301 \u0301x 한 \u1112\u1161\u11ab",
    "a\x1cb\x85c\u00a0d\u200be\ufefff\u3000g\u00adh",
    "".join(map(chr, range(0x250))),
    " ".join(map(chr, range(0x250))),
    "thething" * 20_000,
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())

    def round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return round_trip


@pytest.mark.parametrize("lexicon_words", [0, 60])
def test_encode_and_decode_match_tokenizers_library(make, library, lexicon_words):
    rng = random.Random(8)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = ["".join(map(chr, rng.choices(code_points, k=500))) for _ in range(20)]
    rows = [
        *numbered([*texts, *EDGE_CASE_BPE_TEXTS, *EDGE_CASE_TEXTS, prose(rng, 30_000)]),
        (None, "a"),
        (None, "a"),
    ]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, rows)).coalesce(2)
    codec = BpeCodec.compile(docs, queries.tokenizer_file(), lexicon_words)
    actual = codec.decode(codec.encode(docs)).select("doc_id", "token_ids", "decoded")
    assert_same_rows(actual, [(doc_id, *library(text)) for doc_id, text in rows])


def test_handles_empty_input_and_invalid_token_ids(make):
    codec = BpeCodec.compile(make(DOCS_SCHEMA), queries.tokenizer_file())
    assert codec.encode(make(DOCS_SCHEMA)).isEmpty()
    ids = make("token_ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 256],)])
    assert [row.decoded for row in codec.decode(ids).collect()] == ["", "", "! !</w>"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_on_sample_data(spark, sample, library):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        ids, decoded = library(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(decoded)))
    assert_same_rows(queries.token_digests(spark, str(sample)), expected)
