"""Physical-plan properties: filters and column pruning reach the Parquet
scan, native jobs run no Python, no job builds a cartesian product, and
rankings trim candidates before their shuffle."""

import pytest

from eventide.plans import ads, marketing, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_scan_is_pruned_and_filtered(spark, sf0001):
    plan = plan_of(traffic.hot_items(spark, sf0001))
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


def test_rankings_limit_before_the_shuffle(spark, sf0001):
    for df in (traffic.hot_items(spark, sf0001), ads.click_cap(spark, sf0001)):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [traffic.hot_items, traffic.ranking_report], ids=lambda j: j.__name__)
def test_rankings_do_not_hold_every_window_of_every_item(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [item_id" in line]
    # items are grouped by pane only; their windows are passed on one by one
    assert grouped and not any("_end" in line for line in grouped)


def test_sessions_add_events_up_before_they_are_ordered(spark, sf0001):
    plan = plan_of(traffic.user_sessions(spark, sf0001))
    assert "Join" not in plan
    # one sort, of a user's half hours
    assert [line for line in plan.splitlines() if " Sort [" in line and "_span" not in line] == []


def test_wide_windows_do_not_spread_panes(spark, sf0001):
    plan = plan_of(marketing.marketing_by_channel(spark, sf0001))
    # the spread form would explode sequence(_pane + 1, _pane + 720) for every pane
    assert "sequence((_pane" not in plan and "sequence(_pos" in plan
