"""Test the physical plan properties that determine the models' cost on a cluster."""

import re

import pytest

from kerbtime.models.lineage import Lineage
from kerbtime.operators.planning import broadcast_if_small
from kerbtime.reports import queries


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def models(spark, small_dir):
    return Lineage(spark, small_dir)


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_delays_use_one_filtered_scan_and_parse_each_timestamp_once(models, plan_of):
    plan = plan_of(models.delays)
    assert "EqualTo(arrival_proximity_text,at stop)" in plan
    assert plan.count("try_cast(") == 3
    assert not re.search("Exchange|Python|vehicle_location", plan)


def test_report_does_not_hash_unused_ids(spark, small_dir, plan_of):
    assert "md5" not in plan_of(queries.on_time_performance(spark, small_dir))


def test_weather_scans_prune_other_city_columns(models, plan_of):
    scanned_columns = re.findall(
        r"ReadSchema: struct<datetime:string,(.*):\w+>", plan_of(models.weather)
    )
    assert scanned_columns == ["newyork"] * 3


def test_facts_broadcast_small_dimensions_without_shuffle(models, plan_of):
    plan = plan_of(models.facts, "simple")
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan


def test_broadcast_if_small_respects_size_limit(spark, plan_of, no_automatic_broadcast):
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    for max_bytes, expect_broadcast in ((200_000, True), (50_000, False)):
        joined_df = spark.range(1000).join(
            broadcast_if_small(lookup_df, max_bytes), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == expect_broadcast


def test_dashboard_prunes_partitions_and_pushes_down_filters(spark, small_dir, plan_of):
    plan = plan_of(queries.dashboard_selection(spark, small_dir))
    assert re.search(r"PartitionFilters: .*date_month#\d+ = 2017-07-01", plan)
    assert re.search(r"PushedFilters: .*In\(bus_line_name", plan)


@pytest.mark.parametrize("model", ["trips", "hops"])
def test_vehicle_sorts_are_partitioned_by_time_slice(models, plan_of, model):
    sorts = re.findall(
        r"Sort \[(vehicle_ref.*?)\]", plan_of(getattr(models, model), "simple")
    )
    assert sorts
    assert all("time_slice" in keys for keys in sorts)
