"""Test task-local data structures against naive implementations on random input."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchledger.llm import arrays, parcels, suffix_arrays
from matchledger.llm.fm_index import FmIndex
from matchledger.llm.ordinal import fit_ordinal, sigmoid
from matchledger.llm.prefix_tree import PrefixTree
from matchledger.llm.texts import WHITE_SPACE, Texts
from matchledger.llm.transducer import Transducer, compile_transducer

quick_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=120
)


@quick_settings
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120), st.integers(1, 12))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats):
    text = bytes(pattern) * repeats
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = suffix_arrays.build_by_induced_sorting(symbols)
    assert (
        suffix_array.tolist()
        == suffix_arrays.build_by_prefix_doubling(symbols).tolist()
        == expected
    )
    suffixes = [text[start:] for start in expected]
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert (
        suffix_arrays.permuted_common_prefixes(symbols, suffix_array)[
            suffix_array
        ].tolist()
        == expected_lcp
    )


def test_induced_sorting_matches_prefix_doubling_on_long_text_with_large_alphabet():
    rng = np.random.default_rng(1)
    symbols = np.concatenate(
        [np.tile(rng.integers(0, 256, 250_000), 2), np.zeros(5000, int)]
    )
    suffix_array = suffix_arrays.build_by_induced_sorting(symbols.astype(np.uint8))
    assert (suffix_array == suffix_arrays.build_by_prefix_doubling(symbols)).all()


@quick_settings
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 3), min_size=1, max_size=5),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    text = [*text, 3]
    index = FmIndex(np.array(text), sample_every=5)
    rows, counts = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(arrays.concat_ranges(rows, counts))) == expected


@quick_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)), min_size=1
    ),
    st.sampled_from([30, 75, 100]),
)
def test_prefix_tree_finds_each_similar_pair_once(records, threshold_percent):
    token_sets = [np.array(sorted(tokens)) * 21 for tokens, _ in records]
    sizes = np.array([len(tokens) + n_unique for tokens, n_unique in records])
    tree = PrefixTree(token_sets, sizes)
    actual_pairs = []
    for left, neighbors, overlaps in tree.similar(threshold_percent):
        actual_pairs += [(min(left, right), max(left, right)) for right in neighbors]
        assert list(overlaps) == [
            len(records[left][0] & records[right][0]) for right in neighbors
        ]

    def is_similar(left, right):
        overlap = len(records[left][0] & records[right][0])
        return 100 * overlap >= threshold_percent * (
            sizes[left] + sizes[right] - overlap
        )

    pairs = combinations(range(len(token_sets)), 2)
    assert sorted(actual_pairs) == [pair for pair in pairs if is_similar(*pair)]


_WORDS = st.text("abé", min_size=1, max_size=5).map(str.encode)


@quick_settings
@given(
    st.dictionaries(_WORDS, st.lists(st.integers(0, 2), max_size=3)), st.lists(_WORDS)
)
def test_transducer_accepts_exactly_its_lexicon(lexicon, extra_words):
    transducer = Transducer(np.frombuffer(compile_transducer(lexicon), "<i8"))
    words = [*lexicon, *extra_words]
    is_known, ids, offsets = transducer.translate(Texts.joining(words))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert arrays.as_lists(ids, offsets).to_pylist() == [
        lexicon.get(word, []) for word in words
    ]


def test_transducer_shares_suffixes():
    stems = [b"jump", b"walk", b"talk"]
    suffixes = [b"ed", b"ing"]
    lexicon = {
        stem + suffix: [stem_id, suffix_id]
        for stem_id, stem in enumerate(stems)
        for suffix_id, suffix in enumerate(suffixes, 10)
    }
    expected_arcs = len("jump") + len("w") + len("talk") + len("ed") + len("ing") + 1
    assert (
        Transducer(np.frombuffer(compile_transducer(lexicon), "<i8")).arcs
        == expected_arcs
    )


@quick_settings
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=60)))
def test_word_splitting_and_hashing(texts):
    words = Texts.of(pa.array(texts, pa.string())).split(WHITE_SPACE)
    expected = [(text or "").encode().split() for text in texts]
    word_ids, vocabulary = words.numbered()
    assert (
        arrays.as_lists(vocabulary.take(word_ids), words.offsets).to_pylist()
        == expected
    )
    assert (
        len(set(zip(word_ids, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


@quick_settings
@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(-(2**63), 2**63 - 1))))
def test_shard_router_round_trips_keys_and_values(pairs):
    keys = np.array([key for key, _ in pairs], np.uint64)
    values = np.array([value for _, value in pairs], np.int64)
    router = parcels.ShardRouter.to(3, columns=1)
    keys, (values,) = router.gather(
        router.deal(parcels.hash_to_shard(keys, 3), keys, [values])
    )
    assert Counter(zip(keys.tolist(), values.tolist())) == Counter(pairs)
    assert keys.tolist() == sorted(keys.tolist())


def test_ordinal_regression_recovers_true_probabilities():
    rng = np.random.default_rng(2)
    columns = rng.integers(0, 3, 9000)
    true_weights = np.array([-2.0, 0.0, 1.5])
    true_thresholds = np.array([-1.5, 0.0, 1.0])
    levels = true_thresholds.searchsorted(
        true_weights[columns] + rng.logistic(size=9000)
    )
    weights, thresholds = fit_ordinal(
        np.arange(9001), columns, np.ones(9000), levels, 1e-5
    )
    assert (np.diff(thresholds) > 0).all()
    expected = sigmoid(true_weights[:, None] - true_thresholds)
    assert np.abs(sigmoid(weights[:, None] - thresholds) - expected).max() < 0.03
