"""Tests for schema validation and the three generic upsert operators."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from matchledger.operators.conform import conform_schema
from matchledger.operators.upsert import (
    upsert_additive,
    upsert_by_recency,
    upsert_coalesce,
)
from tests.compare import assert_same_rows


def test_conform_schema_reorders_columns_and_puts_extras_last(make):
    df = make("`z.z` int, b string, y int, a bigint", [(1, "b", 2, 3)])
    conformed_df = conform_schema(df, StructType.fromDDL("a bigint not null, b string"))
    assert conformed_df.columns == ["a", "b", "z.z", "y"]
    assert_same_rows(conformed_df, [(3, "b", 1, 2)])


@pytest.mark.parametrize(
    ("columns", "error", "text"),
    [
        ("A bigint, b int, c int", ValueError, "missing columns: a"),
        ("a int, b string, c int", TypeError, "a is int, not bigint"),
        ("a bigint, b string, c int", ValueError, "unexpected columns: c"),
    ],
)
def test_conform_schema_raises_first_validation_error(make, columns, error, text):
    with pytest.raises(error, match=text):
        conform_schema(
            make(columns), StructType.fromDDL("a bigint, b string"), allow_extras=False
        )


def test_upsert_coalesce_prefers_non_null_delta_values_and_never_matches_null_keys(
    make,
):
    base_df = make(
        "v bigint, k bigint, own string", [(1, 1, "a"), (2, 2, "b"), (3, None, "c")]
    )
    delta_df = make(
        "k int, new string, v string",
        [(1, "x", "7"), (2, "y", None), (4, "z"), (None,)],
    )
    merged_df = upsert_coalesce(base_df, delta_df, "k")
    assert (
        merged_df.schema.simpleString()
        == "struct<k:bigint,own:string,v:bigint,new:string>"
    )
    keyed_rows = [(1, "a", 7, "x"), (2, "b", 2, "y"), (4, None, None, "z")]
    assert_same_rows(
        merged_df, [*keyed_rows, (None, "c", 3, None), (None, None, None, None)]
    )


def test_upsert_supports_composite_keys_and_special_characters_in_column_names(make):
    schema = "`a.b` int, `c d` string, `v.w` int"
    base_df = make(schema, [(1, "x", 1), (1, "y", 2)])
    delta_df = make(schema, [(1, "y", 5), (1, None, 6)])
    merged_df = upsert_coalesce(base_df, delta_df, ["a.b", "c d"])
    assert_same_rows(merged_df, [(1, "x", 1), (1, "y", 5), (1, None, 6)])


@pytest.mark.parametrize(
    ("upsert", "rows"),
    [(upsert_coalesce, [(1, 2.0), (2, None)]), (upsert_additive, [(1, 4.0), (2, 0.0)])],
)
def test_reapplying_delta_is_idempotent_for_coalesce_and_doubles_for_additive(
    make, upsert, rows
):
    delta_df = make("k int, v double", [(1, 2.0), (2, None)])
    assert_same_rows(
        upsert(upsert(delta_df.schema, delta_df, "k"), delta_df, "k"), rows
    )


def test_upsert_additive_fills_nulls_with_zero_in_summed_columns(make):
    base_df = make("k int, v double, other double", [(1, 10.0, None), (9, None, None)])
    merged_df = upsert_additive(base_df, make("k int, v int", [(1, 130), (3, 0)]), "k")
    assert_same_rows(merged_df, [(1, 140.0, None), (3, 0.0, None), (9, 0.0, None)])
    base_only_df = upsert_additive(base_df, make("k int, v int"), "k")
    assert_same_rows(base_only_df, [(1, 10.0, None), (9, 0.0, None)])


@pytest.mark.parametrize("upsert", [upsert_coalesce, upsert_additive])
def test_upsert_requires_join_key_in_delta_but_not_in_base(make, upsert):
    keyed_df = make("k string, v int", [("a", 1)])
    unkeyed_df = make("v int", [(2,)])
    assert_same_rows(
        upsert(unkeyed_df, keyed_df, "k").select("k", "v"), [(None, 2), ("a", 1)]
    )
    with pytest.raises(ValueError, match="lacks the key"):
        upsert(keyed_df, unkeyed_df, "k")
    with pytest.raises(TypeError, match="DataFrame or a StructType"):
        upsert([("a", 1)], keyed_df, "k")


def test_upsert_fails_when_delta_value_overflows_base_type(make):
    merged_df = upsert_coalesce(
        make("k int, v tinyint"), make("k int, v int", [(1, 300)]), "k"
    )
    with pytest.raises(PySparkException, match="v is not a tinyint"):
        merged_df.collect()


def test_upsert_by_recency_resolves_each_column_independently(make):
    base_df = make(
        "k int, t string, old int, new int", [(k, "5", 1, 1) for k in (1, 2, 3)]
    )
    rows = [
        (1, "4", 2, 2, 0),
        (1, "3", None, 3, 1),
        (1, "6", 4, 4, 2),
        (1, "7", 5, None, 3),
    ]
    rows += [(2, "5", 2, 2, -1), (3, None, 2, 2, 5), (3, None, 3, 3, 4)]
    rows += [(None, "1", 1, 1, 6), (None, "2", 2, 2, 7)]
    delta_df = make("k int, t string, old int, new int, place bigint", rows)
    merged_df = upsert_by_recency(
        base_df, delta_df, "k", "t", ["old"], ["old"], tiebreak="place"
    )
    assert_same_rows(
        merged_df, [(1, "7", 2, 4), (2, "5", 1, 1), (3, "5", 3, 3), (None, "2", 1, 2)]
    )


def test_upsert_by_recency_fails_only_when_column_is_missing_from_both_sides(make):
    with_time_df = make("k int, v int, t string", [(1, 1, "9")])
    no_time_df = make("k int, v int", [(1, 2)])
    assert_same_rows(
        upsert_by_recency(with_time_df, no_time_df, "k", "t"), [(1, 2, "9")]
    )
    with pytest.raises(ValueError, match="neither side has the columns: t"):
        upsert_by_recency(no_time_df, no_time_df, "k", "t")
