"""Test generic operators against brute force, with a third of the rows on one key or location."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, combinations, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, floor

from kerbtime.operators import geomedian, graphs, sequences
from kerbtime.operators.geomedian import geometric_medians
from kerbtime.operators.graphs import connected_components, shortest_path_costs
from kerbtime.operators.proximity import cluster_by_distance, sum_within_radius
from kerbtime.operators.quantiles import exact_percentiles, with_quantile_buckets
from kerbtime.sources.literals import create_local_df
from tests.samples import (
    NOON,
    after,
    great_circle_metres,
    collect_sorted_rows,
    parse_utc,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def moments():
    """Seconds after noon per key: one hot key, sparse keys, and one on time slice boundaries."""
    rng = random.Random(3)
    sparse = {f"key {n}": sorted(rng.sample(range(900_000), 40)) for n in range(20)}
    boundary_offsets = [0, 18_000, 21_599, 21_600, 25_200, 28_801, 43_200, 400_000]
    return {
        "hot": sorted(rng.sample(range(200_000), 400)),
        "cuts": boundary_offsets,
        **sparse,
    }


@pytest.fixture(scope="module")
def events(spark, moments):
    rows = [
        (key, parse_utc(NOON) + timedelta(seconds=s), s)
        for key in moments
        for s in moments[key]
    ]
    return create_local_df(spark, rows, "key string, time timestamp, second bigint")


@pytest.fixture(scope="module")
def places():
    """Points in and around a hotspot, plus duplicates, a pole and both sides of the date line."""
    rng = random.Random(5)

    def sample_points(count, stddev_degrees):
        return [
            (rng.gauss(-74, stddev_degrees), rng.gauss(40.7, stddev_degrees))
            for _ in range(count)
        ]

    edge_cases = [
        (179.9999, 0.0),
        (-179.9999, 0.0),
        (0.0, 90.0),
        (120.0, 89.9999),
        (0.0, 0.0),
        (0.0, 0.0),
    ]
    return sample_points(120, 0.0002) + sample_points(240, 0.003) + edge_cases


def group_by_label(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return sorted(map(sorted, members.values()))


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for a, b in edges:
        old, new = labels[a], labels[b]
        if old != new:
            labels = {
                node: new if label == old else label for node, label in labels.items()
            }
    return group_by_label(labels.items())


def test_previous_rows_are_found_across_slices(events, moments):
    expected = sorted(
        (k, b, a) for k in moments for a, b in pairwise([None, *moments[k]])
    )

    def collect_pairs(df):
        return collect_sorted_rows(
            df.selectExpr("key", "second", "previous.second AS before")
        )

    assert (
        collect_pairs(sequences.with_previous(events, ["key"], ["time"], ["second"]))
        == expected
    )
    assert collect_pairs(
        sequences.with_previous_within(events, ["key"], ["time"], ["second"], 3600)
    ) == [
        (key, b, a if a is not None and b - a <= 3600 else None)
        for key, b, a in expected
    ]


def test_next_events_are_found_across_slices(events, moments):
    flagged_df = events.withColumn("is_event", col("second") % 3 == 0)
    matched_df = sequences.with_next_event(
        flagged_df, ["key"], "time", "is_event", 3600, "next"
    )
    waits_df = matched_df.selectExpr(
        "key", "second", "unix_seconds(next) - unix_seconds(time) AS wait"
    )
    assert collect_sorted_rows(waits_df) == sorted(
        (
            key,
            s,
            min(
                (e - s for e in seconds if e % 3 == 0 and 0 <= e - s <= 3600),
                default=None,
            ),
        )
        for key, seconds in moments.items()
        for s in seconds
    )


def test_running_totals_accumulate_across_slices(events, moments):
    sliced_df = events.withColumn(sequences.SLICE, floor(col("second") / 5000))
    totals_df = sequences.with_running_total(
        sliced_df, ["key"], ["time"], "second", "total"
    )
    expected = sorted(
        (key, total) for key in moments for total in accumulate(moments[key])
    )
    assert collect_sorted_rows(totals_df, "key", "total") == expected


def test_intervals_merge_when_nested_or_within_max_gap(spark):
    spans = [(0, 500), (10, 20), (600, 700), (801, 801)]
    rows = [
        ("a", *(parse_utc(NOON) + timedelta(seconds=s) for s in span), 1)
        for span in spans
    ]
    intervals_df = create_local_df(
        spark, rows, "key string, start timestamp, end timestamp, parts int"
    )
    merged_df = sequences.merge_intervals(intervals_df, ["key"], "start", "end", 100)
    assert collect_sorted_rows(merged_df, "end", "parts") == [
        (after(NOON, 700), 3),
        (after(NOON, 801), 1),
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(2)
    groups = {
        None: [5],
        "pair": [2, 1],
        "ties": [rng.randrange(-3, 4) for _ in range(200)],
        "wide": [rng.randrange(-(10**12), 10**12) for _ in range(301)],
    }
    df = create_local_df(
        spark, [(k, v) for k in groups for v in groups[k]], "k string, v bigint"
    )
    assert collect_sorted_rows(
        exact_percentiles(df, ["k"], "v", {"p50": 50, "p99": 99}, "n")
    ) == [
        (
            key,
            len(group),
            *(sorted(group)[math.ceil(len(group) * p / 100) - 1] for p in (50, 99)),
        )
        for key, group in groups.items()
    ]


def test_quantile_buckets_follow_global_order(spark):
    bucketed_df = with_quantile_buckets(spark.range(103), ["id"], 5, "band")
    assert collect_sorted_rows(bucketed_df) == [(i, 5 * i // 103) for i in range(103)]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(100)
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    nodes = {node for edge in edges for node in edge}
    assert group_by_label(
        collect_sorted_rows(components_df)
    ) == reference_connected_components(nodes, edges)


def test_shortest_path_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(n, n + 1, n % 2) for n in range(20)]
    edges += [(0, 20, 99), (20, 0, 1), (30, 0, 1), (5, 5, 0)]
    costs_df = shortest_path_costs(
        create_local_df(spark, edges, "source int, target int, cost bigint"), 0
    )
    assert collect_sorted_rows(costs_df) == [
        (node, node // 2) for node in range(21)
    ] + [(30, None)]


def test_shortest_path_converges_in_few_iterations_on_long_chain(spark):
    edges = [
        edge for n in range(700) for edge in ((n, n + 1, 2 + n % 3), (n + 1, n, 1))
    ]
    edges_df = create_local_df(spark, edges, "source int, target int, cost bigint")
    with patch.object(
        graphs, "checkpoint_measuring", wraps=graphs.checkpoint_measuring
    ) as checkpoint_spy:
        costs = collect_sorted_values(shortest_path_costs(edges_df, 0), "cost")
    assert costs == list(accumulate((2 + n % 3 for n in range(700)), initial=0))
    assert checkpoint_spy.call_count < 15


def test_sum_within_radius_is_exact_when_grid_cells_are_split(spark, places):
    rows = [("all", *point, i) for i, point in enumerate(places)]
    points_df = create_local_df(
        spark, rows, "scope string, lon double, lat double, amount bigint"
    )
    sums_df = sum_within_radius(points_df, 250, ["amount"], few_sites=4)
    assert collect_sorted_rows(sums_df, "lon", "lat", "amount") == sorted(
        (
            *point,
            sum(
                n
                for n, other in enumerate(places)
                if great_circle_metres(point, other) <= 250
            ),
        )
        for point in set(places)
    )


def test_cluster_by_distance_is_exact_when_grid_cells_are_split(spark, places):
    rows = [(i, *point) for i, point in enumerate(places)]
    clusters_df = cluster_by_distance(
        create_local_df(spark, rows, "id int, lon double, lat double"), 40, 4
    )
    ids = range(len(places))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if great_circle_metres(places[a], places[b]) <= 40
    ]
    assert group_by_label(
        collect_sorted_rows(clusters_df, "id", "group")
    ) == reference_connected_components(ids, edges)


def mean_distance(origin, points):
    total = sum(
        weight * great_circle_metres(origin, (lon, lat)) for lon, lat, weight in points
    )
    return total / sum(weight for *_, weight in points)


def find_min_mean_distance(points):
    """Find the minimum mean distance by pattern search, starting from the best input point."""
    best = min((mean_distance(point[:2], points), point[:2]) for point in points)
    step = 1.0
    while step > 1e-8:
        lon, lat = best[1]
        candidates = [
            (lon + step * math.cos(a / 5), lat + step * math.sin(a / 5))
            for a in range(32)
        ]
        best_candidate = min(
            (mean_distance(candidate, points), candidate) for candidate in candidates
        )
        best, step = (
            (best_candidate, step)
            if best_candidate[0] < best[0] - 1e-6
            else (best, step / 2)
        )
    return best[0]


def test_geometric_medians_are_within_tolerance(spark, places):
    groups = {
        "alone": [(10.0, 10.0, 3)],
        "pair": [(10.0, 10.0, 1), (10.01, 10.0, 1)],
        "on a position": [(-74.0, 40.7, 5), (-74.01, 40.7, 2), (-74.0, 40.71, 2)],
        "nearly tied": [(-74.0, 40.7, 1000), (-73.9, 40.7, 998), (-73.95, 40.7, 1)],
        "two far crowds": [
            (lon + n % 2, lat, 1) for n, (lon, lat) in enumerate(places[120:160])
        ],
        "date line": [(179.999, 0.0, 1), (-179.999, 0.001, 1), (-179.998, -0.001, 1)],
        "strays": [(*point, 1) for point in places[:30]] + [(0.0, 0.0, 4)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    points_df = create_local_df(
        spark, rows, "name string, lon double, lat double, weight bigint"
    )
    medians = collect_sorted_rows(geometric_medians(points_df, "name"))
    assert [name for name, *_ in medians] == sorted(groups)
    for name, weight, lon, lat, distance in medians:
        min_distance = find_min_mean_distance(groups[name])
        assert weight == sum(point[2] for point in groups[name])
        assert distance == pytest.approx(
            mean_distance((lon, lat), groups[name]), abs=1e-4
        )
        assert distance <= min_distance + max(0.5, 0.001 * min_distance)


def test_geometric_median_of_large_group_converges_or_raises(spark):
    # A square lattice with a heavily weighted outlier on each side has its median at the centre.
    lattice = [
        (-74 + x / 1e5, y / 1e5, 1) for x in range(-150, 151) for y in range(-150, 151)
    ]
    weighted_points = [*lattice, (-74.01, 0.0, 9000), (-70.0, 0.0, 9000)]
    schema = "name string, lon double, lat double, weight bigint"
    points_df = create_local_df(
        spark, [("hub", *point) for point in weighted_points], schema
    )
    (distance,) = collect_sorted_values(
        geometric_medians(points_df, "name"), "mean_distance"
    )
    assert distance == pytest.approx(
        mean_distance((-74, 0), weighted_points), rel=0.001
    )
    with patch.object(geomedian, "_MOST_PASSES", 1), pytest.raises(ArithmeticError):
        geometric_medians(points_df, "name")
