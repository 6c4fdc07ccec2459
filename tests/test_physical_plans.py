"""Check that Spark chooses physical plans that scale to large inputs."""

import re
from pathlib import PurePath

import pytest

from matchledger.catalog import all_queries
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, data_root):
    return lambda name: get_physical_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def get_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_executed_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def get_scanned_tables(plan: str) -> list[str]:
    scan_ids = re.findall(
        r"Scan parquet +\((\d+)\)", plan.partition("== Initial Plan ==")[0]
    )
    paths = (
        re.search(rf"(?ms)^\({scan_id}\) .*?^Location: (.*?)\]", plan)[1]
        for scan_id in scan_ids
    )
    return [PurePath(path).stem for path in paths]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("bets_rollup", "In(Status"),
        ("latest_match", "In(sportId"),
        ("odds_open_close", "EqualTo(betType,5)"),
    ],
)
def test_aggregation_pushes_down_filters_and_preaggregates_before_single_shuffle(
    plan, name, pushed
):
    plan_text = plan(name)
    assert pushed in re.search(r"PushedFilters: .*", plan_text)[0]
    assert get_plan_nodes(plan_text).count("Exchange") == 1 and "partial_" in plan_text
    assert "Remark" not in plan_text


@pytest.mark.parametrize("name", ["upsert_additive", "upsert_match", "upsert_coalesce"])
def test_upsert_uses_single_join(plan, name):
    assert sum(node.endswith("Join") for node in get_plan_nodes(plan(name))) == 1


@pytest.mark.parametrize(
    "name", ["filter_by_prefix", "parse_event_envelope", "batch_report"]
)
def test_message_body_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


def test_window_group_limit_is_applied_to_attempts_before_shuffle(plan):
    assert get_plan_nodes(plan("dead_letter_alerts")).count("WindowGroupLimit") >= 2


@pytest.mark.parametrize(
    "name", ["snapshot_changes", "prior_meetings", "turnover_by_phase", "closing_line"]
)
def test_plan_avoids_cross_joins_nested_loops_and_python_udfs(plan, name):
    node_names = " ".join(get_plan_nodes(plan(name)))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas|InArrow", node_names)


@pytest.mark.parametrize(
    "name", ["odds_jumps", "market_suspensions", "closing_line", "turnover_by_phase"]
)
def test_large_groups_are_split_without_rescanning(
    spark, data_root, short_blocks, name
):
    plan_text = get_executed_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )
    assert (
        get_scanned_tables(plan_text).count("odds") == 1
        and "ReusedExchange" in plan_text
    )


@pytest.mark.parametrize(("name", "scans"), [("queue_depth", 2), ("handler_health", 1)])
def test_running_totals_do_not_rescan_log(spark, data_root, name, scans):
    """The health report's count excludes an earlier log scan that materializes its histogram."""
    plan_text = get_executed_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )
    assert get_scanned_tables(plan_text).count("attempts") == scans
