"""Check physical plans for the optimizations needed to scale to large inputs."""

import re

import pytest

from shockframe.queries import evaluation, macro, news, prices, shocks
from tests.support import get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_price_indicators_share_one_shuffle_after_close_aggregation(spark, odd_dir):
    plan = get_physical_plan(prices.wide_to_long(spark, odd_dir))
    assert count_shuffles(plan) == 2
    assert "partial_max" in plan and "received_at" not in plan
    assert re.search(r"PushedFilters: \[.*GreaterThan\(rate,0.0\)", plan)


def test_unused_indicators_are_pruned(spark, odd_dir):
    plan = get_physical_plan(shocks.shock_rate(spark, odd_dir))
    assert plan.count("var_pop(") == 1 and "greatest(" not in plan


def test_article_search_does_not_shuffle_articles(spark, odd_dir):
    plan = get_physical_plan(news.article_search(spark, odd_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["_slot"]
    assert "GreaterThanOrEqual(seendate,20200101)" in plan


def test_cap_per_chunk_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 250, Partial" in get_physical_plan(
        news.cap_per_chunk(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        shocks.sentiment_shock_rates,
        prices.intraday_indicators,
        macro.macro_as_known,
        evaluation.roc_curve,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, odd_dir, either_scale, query
):
    plan = get_physical_plan(query(spark, odd_dir))
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
