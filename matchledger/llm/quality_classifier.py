"""Document quality classifier: ordinal regression on hashed text features, trained on ratings."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm import arrays
from matchledger.llm.ordinal import fit_ordinal
from matchledger.llm.tasks import map_texts
from matchledger.llm.texts import NON_ALPHANUMERIC, WHITE_SPACE, Texts, hash_spans

FEATURE_BITS = 20
JUNK, TOXIC, CLEAN = range(3)

_FEATURES_SCHEMA = "buckets array<int>, values array<float>"
# A word shape keeps punctuation and maps capitals to "A", digits to "0" and the rest to "a".
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + string.digits.encode() + _LOWERCASE_BYTES,
    b"A" * 26 + b"0" * 10 + b"a" * len(_LOWERCASE_BYTES),
)
# Added to a text's feature count, so that very short texts do not get extreme scores.
_LENGTH_PRIOR = 20


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert ``quality`` and ``toxic`` flags to grades: junk < good quality but toxic < clean.

    The grade is null if a flag that it depends on is null.
    """
    is_good_quality = F.col("quality") == 1
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(is_good_quality & (F.col("toxic") == 1), TOXIC)
        .when(is_good_quality & (F.col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


@dataclass(frozen=True)
class QualityClassifier:
    """The ``grades`` seen in training, the ``thresholds`` between them, and shared ``weights``."""

    grades: list[int]
    thresholds: list[float]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_ratings: int = 10_000,
        penalty: float = 1e-3,
    ) -> QualityClassifier:
        """Train on ``(doc_id, grade)`` ratings, where a higher integer is better.

        At most ``max_ratings`` ratings are sampled by a hash of the id, and only those documents'
        features are collected to the driver. Ratings with nulls or without a matching document
        are dropped, and duplicate ratings count once.
        """
        rated = (
            ratings.select("doc_id", F.col("grade").cast("bigint")).dropna().distinct()
        )
        matched = rated.join(docs.select("doc_id"), "doc_id", "semi")
        sampled = matched.orderBy(F.xxhash64("doc_id"), "grade").limit(max_ratings)
        texts = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.max("text").alias("text"))
        )
        features = map_texts(texts, _feature_lists, _FEATURES_SCHEMA).alias("features")
        rows = texts.select("doc_id", "grade", features).toArrow().flatten()
        rows = rows.sort_by([("doc_id", "ascending"), ("grade", "ascending")])

        grades, levels = np.unique(rows["grade"].to_numpy(), return_inverse=True)
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        thresholds = np.empty(0)
        if len(grades) > 1:
            buckets = rows["features.buckets"].combine_chunks()
            values = rows["features.values"].combine_chunks()
            encoded = buckets.flatten().dictionary_encode()
            offsets = arrays.lengths_to_offsets(buckets.value_lengths().to_numpy())
            columns = encoded.indices.to_numpy()
            weights[encoded.dictionary.to_numpy()], thresholds = fit_ordinal(
                offsets, columns, values.flatten().to_numpy(), levels, penalty
            )
        return cls(grades.tolist(), thresholds.tolist(), weights)

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` to ``docs``.

        The tail probability is ``P(grade >= min_grade)``, and a document is kept if it is at least
        ``min_probability``. Existing columns with these names are replaced. Rows are graded
        independently, and null text is treated as empty. A model trained on no ratings keeps every
        row with a null expected grade; one trained on a single grade always predicts that grade.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        score = map_texts(
            docs, lambda texts: _score_texts(weights.value, texts), "double"
        )
        tails = [
            F.lit(1.0),
            *(_sigmoid(F.col("score") - cutpoint) for cutpoint in self.thresholds),
        ]
        steps = np.diff(self.grades, prepend=0).tolist()
        if steps:
            expected = sum(step * tail for step, tail in zip(steps, tails))
            tail = [*tails, F.lit(0.0)][np.searchsorted(self.grades, min_grade)]
        else:
            expected, tail = F.lit(None).cast("double"), F.lit(1.0)
        return docs.withColumn("score", score).withColumns(
            {
                "expected_grade": expected,
                "tail_probability": tail,
                "kept": tail >= min_probability,
            }
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that :meth:`grade` keeps, leaving the columns unchanged."""
        rows = docs.select("text", F.struct("*").alias("row"))
        return (
            self.grade(rows, min_grade, min_probability).filter("kept").select("row.*")
        )


def _sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and value of each word and word-shape feature.

    The value is the square root of the term frequency. A shape covers a word's last three
    characters, and also encodes whether the word repeats the previous one.
    """
    texts = Texts.of(column)
    words = texts.lower().split(NON_ALPHANUMERIC)
    tokens = texts.split(WHITE_SPACE)
    suffix_starts = np.maximum(tokens.starts, tokens.ends - 3)
    shapes = hash_spans(
        texts.data.translate(_WORD_SHAPE_TABLE), suffix_starts, tokens.ends
    )
    shapes = arrays.mix64(
        shapes + arrays.is_run_start(tokens.hashes(), tokens.owners())
    )
    buckets = (np.concatenate([words.hashes(), shapes]) >> (64 - FEATURE_BITS)).view(
        np.int64
    )
    text_idx = np.concatenate([words.owners(), tokens.owners()])
    keys, counts = np.unique(text_idx << FEATURE_BITS | buckets, return_counts=True)
    text_idx, buckets = np.divmod(keys, 2**FEATURE_BITS)
    return (
        text_idx,
        buckets,
        np.sqrt(counts / (words.counts + tokens.counts + _LENGTH_PRIOR)[text_idx]),
    )


def _feature_lists(column: pa.Array) -> pa.Array:
    text_idx, buckets, values = _extract_features(column)
    offsets = text_idx.searchsorted(np.arange(len(column) + 1))
    return arrays.as_struct(
        buckets=arrays.as_lists(buckets.astype(np.int32), offsets),
        values=arrays.as_lists(values.astype(np.float32), offsets),
    )


def _score_texts(weights: np.ndarray, column: pa.Array) -> pa.Array:
    text_idx, buckets, values = _extract_features(column)
    return pa.array(
        np.bincount(text_idx, weights[buckets] * values, len(column)), pa.float64()
    )
