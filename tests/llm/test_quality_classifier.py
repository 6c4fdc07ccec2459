"""Test the quality classifier on held-out documents."""

import random

import pytest
from pyspark.sql import functions as F

from matchledger.llm.quality_classifier import (
    CLEAN,
    JUNK,
    TOXIC,
    QualityClassifier,
    labels_to_grades,
)
from matchledger.sources.tables import read_tables
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    prose,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def test_classifies_held_out_sample_documents(spark, data_root):
    docs, labels = read_tables(spark, str(data_root / "sf0.1"), "documents", "labels")
    ratings = labels_to_grades(labels)
    is_held_out = F.col("doc_id") % 3 == 0
    graded = QualityClassifier.fit(docs, ratings.filter(~is_held_out)).grade(
        docs, CLEAN
    )
    by_grade = graded.join(ratings.filter(is_held_out), "doc_id").groupBy("grade")
    rows = sorted(
        by_grade.agg(
            F.avg(F.col("kept").cast("int")), F.avg("expected_grade")
        ).collect()
    )
    _, keep_rates, mean_predictions = zip(*rows)
    assert (
        keep_rates[CLEAN] > 0.99 and keep_rates[JUNK] < 0.1 and keep_rates[TOXIC] < 0.25
    )
    assert (
        mean_predictions[JUNK]
        < 0.5
        < mean_predictions[TOXIC]
        < 1.5
        < mean_predictions[CLEAN]
    )


def test_handles_arbitrary_ordinal_grades_and_edge_case_rows(make):
    rng = random.Random(7)
    # Synthetic texts whose grade decreases as the proportion of all-caps spam increases.
    grades = [rng.choice([1, 3, 4, 9]) for _ in range(400)]
    spam_counts = {1: 80, 3: 30, 4: 8, 9: 0}
    texts = [
        prose(rng, 100 - spam_counts[grade]) + " BUY!! NOW!!" * spam_counts[grade]
        for grade in grades
    ]
    ratings = [*numbered(grades[:300]) * 2, (None, 1), (301, None), (5000, 1)]
    rows = [
        *numbered([*texts, *EDGE_CASE_TEXTS, prose(rng, 60_000)]),
        (0, texts[0]),
        (None, "x"),
    ]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, rows))
    classifier = QualityClassifier.fit(
        docs, make(RATINGS_SCHEMA, ratings), max_ratings=200
    )
    assert classifier.grades == [1, 3, 4, 9]
    assert classifier.thresholds == sorted(classifier.thresholds)

    graded = classifier.grade(docs, min_grade=4).collect()
    assert len(graded) == len(rows) and all(
        1 <= row.expected_grade <= 9 for row in graded
    )
    for row in graded[300:400]:
        assert row.kept == (grades[row.doc_id] >= 4)
        assert row.expected_grade == pytest.approx(grades[row.doc_id], abs=0.5)
    selected = classifier.select(docs, min_grade=4).collect()
    assert [row.doc_id for row in selected] == [
        row.doc_id for row in graded if row.kept
    ]
    assert {row.score for row in selected} == {"mine"}


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [([], (None, True)), ([(1, 0)], (0.0, False)), ([(1, 2)], (2.0, True))],
)
def test_handles_fewer_than_two_grades(make, ratings, verdict):
    docs = make(DOCS_SCHEMA, [(1, "a"), (2, None)])
    classifier = QualityClassifier.fit(docs, make(RATINGS_SCHEMA, ratings))
    assert_same_rows(
        classifier.grade(docs, 2).select("expected_grade", "kept"), [verdict] * 2
    )
    assert classifier.grade(make(DOCS_SCHEMA), 2).isEmpty()


def test_grades_are_derived_from_non_null_flags(make):
    flag_pairs = [(0, 0), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *flags) for doc_id, flags in enumerate(flag_pairs)]
    labels = make("doc_id int, quality int, toxic int", rows)
    assert_same_rows(
        labels_to_grades(labels), enumerate([JUNK, JUNK, TOXIC, CLEAN, None, None])
    )
