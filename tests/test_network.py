"""Tests that compare spatial and graph operators with brute-force implementations."""

import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random
from statistics import fmean

import numpy as np
import pytest

from gustline.operators import components
from gustline.operators.grid import get_station_locations
from gustline.operators.levelling import solve_network_levels
from gustline.operators.neighbours import find_nearest_stations
from gustline.operators.pressure_network import estimate_pressure_corrections
from gustline.operators.rain_areas import key_by_cell_pair, find_rain_systems
from gustline.operators.rain_map import interpolate_daily_rainfall
from tests.comparing import assert_same_rows
from tests.rows import (
    time_at,
    create_input_df,
    make_hourly_record,
    create_hourly_df,
    make_station,
    values,
)


def haversine_metres(a: dict, b: dict) -> int:
    delta_lat, delta_lon = (
        math.radians(a[name] - b[name]) for name in ("latitude", "longitude")
    )
    cos_lat_product = math.cos(math.radians(a["latitude"])) * math.cos(
        math.radians(b["latitude"])
    )
    return round(
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                math.sin(delta_lat / 2) ** 2
                + cos_lat_product * math.sin(delta_lon / 2) ** 2
            )
        )
    )


def make_random_stations(rng: Random, cluster_size: int) -> list[dict]:
    """Generate sparse, dense, co-located, antimeridian and polar clusters, plus one isolated station."""
    clusters = [
        (50, 8, 0.7, 1.2),
        (50.1, 8.1, 0.0005, 0.0005),
        (50.2, 8, 0, 0),
        (-17, 180, 0.4, 0.4),
        (89.8, 0, 0.2, 180),
    ]
    return [
        make_station(
            f"{rng.randrange(10**6)}-{latitude}-{i}",
            round(latitude + rng.uniform(-lat_spread, lat_spread), 4),
            round(
                (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180, 4
            ),
        )
        for latitude, longitude, lat_spread, lon_spread in clusters
        for i in range(cluster_size)
    ] + [make_station("alone", 0.0, 0.0)]


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


@pytest.mark.parametrize(("count", "radius_m"), [(5, 50_000), (2, 9_000)])
def test_nearest_stations_match_brute_force(spark, count, radius_m):
    stations = make_random_stations(Random(count), 60)
    expected = []
    for station in stations:
        ranked = sorted(
            (haversine_metres(station, other), other["device_id"])
            for other in stations
            if other is not station
        )
        neighbours = [
            (device, distance)
            for distance, device in ranked[:count]
            if distance <= radius_m
        ]
        expected += [
            (station["device_id"], rank, *neighbour)
            for rank, neighbour in enumerate(neighbours, 1)
        ]
    stations_df = create_input_df(
        spark, "stations", [*stations, make_station("nowhere", None, 8.0)]
    )
    assert values(find_nearest_stations(stations_df, count, radius_m)) == sorted(
        expected
    )


def test_connected_components_handles_chain_and_star_graphs_over_multiple_passes(
    spark, monkeypatch
):
    rng = Random(5)
    chain = [(node, node + 1) for node in range(-700, 0)]
    star = [(5000, node) for node in range(5001, 5400)]
    sparse = [
        (rng.randrange(2**40, 2**40 + 900), rng.randrange(2**40, 2**40 + 900))
        for _ in range(450)
    ]
    edges = rng.sample(chain + star + sparse, len(chain + star + sparse))
    monkeypatch.setattr(components, "MAX_EDGES_IN_MEMORY", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        edges_df = spark.createDataFrame(edges, "a bigint, b bigint")
        labelled = values(
            components.connected_components(edges_df), "component", "node"
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    nodes_by_component = defaultdict(list)
    for component, node in labelled:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(
            sorted,
            find_connected_components(
                {endpoint for edge in edges for endpoint in edge}, edges
            ),
        )
    )


@pytest.mark.parametrize("radius_m", [25_000, 12_000])
def test_rain_systems_match_brute_force(spark, radius_m):
    rng = Random(radius_m)
    stations = {row["device_id"]: row for row in make_random_stations(rng, 50)}
    rainfall_by_node = {
        (hour, device): rng.choice(["0.3", "2.1"])
        for hour in [*range(8), 10, 12, 14]
        for device in stations
        if rng.random() < (0.15 if hour < 8 else 0.7)
    }
    edges = [
        (a, b)
        for a, b in combinations(rainfall_by_node, 2)
        if abs(a[0] - b[0]) <= 1
        and haversine_metres(stations[a[1]], stations[b[1]]) <= radius_m
    ]
    expected = []
    for nodes in find_connected_components(rainfall_by_node, edges):
        amounts = [Decimal(rainfall_by_node[node]) for node in nodes]
        span = time_at(hours=min(nodes)[0]), min(nodes)[1], time_at(hours=max(nodes)[0])
        expected.append(
            (
                *span,
                len(nodes),
                len({device for _, device in nodes}),
                sum(amounts),
                max(amounts),
            )
        )
    ignored_rows = [
        make_hourly_record(rain, device_id="alone", enq_utctime=time_at(hours=9))
        for rain in ("5.0", None)
    ] + [make_hourly_record("1.0")]
    hourly_rows = [
        make_hourly_record(rain, device_id=device, enq_utctime=time_at(hours=hour))
        for (hour, device), rain in rainfall_by_node.items()
    ]
    stations_df = create_input_df(spark, "stations", list(stations.values()))
    actual = find_rain_systems(
        create_hourly_df(spark, ignored_rows + hourly_rows), stations_df, radius_m
    )
    assert values(actual) == sorted(expected)


def solve_least_squares(edges: dict[tuple, float], shrinkage: float = 0.1) -> dict:
    nodes = sorted({endpoint for edge in edges for endpoint in edge})
    incidence = np.array(
        [[(node == a) - (node == b) for node in nodes] for a, b in edges], dtype=float
    )
    normal_matrix = incidence.T @ incidence + shrinkage * np.eye(len(nodes))
    levels = np.linalg.solve(
        normal_matrix, incidence.T @ np.array(list(edges.values()))
    )
    return {
        node: (np.count_nonzero(incidence[:, column]), float(levels[column]))
        for column, node in enumerate(nodes)
    }


def test_pressure_corrections_solve_normal_equations(spark):
    rng = Random(8)
    stations = make_random_stations(rng, 14)
    series = {
        row["device_id"]: {
            hour: rng.randrange(9900, 10200) / 10
            for hour in range(36)
            if rng.random() < 0.85
        }
        for row in stations
    }
    edges = {}
    for a, b in combinations(stations, 2):
        pressures_a, pressures_b = series[a["device_id"]], series[b["device_id"]]
        if (
            haversine_metres(a, b) <= 25_000
            and len(common_hours := pressures_a.keys() & pressures_b.keys()) >= 24
        ):
            edges[a["device_id"], b["device_id"]] = fmean(
                pressures_a[hour] - pressures_b[hour] for hour in common_hours
            )
    hourly_rows = [
        make_hourly_record(device_id=device, enq_utctime=time_at(hours=hour))
        | {
            "air_pressure_min": pressures.get(hour),
            "air_pressure_max": pressures.get(hour, 1.0),
        }
        for device, pressures in series.items()
        for hour in range(36)
    ]
    means = {device: fmean(pressures.values()) for device, pressures in series.items()}
    biases = solve_least_squares(edges).items()
    expected = [
        (device, degree, means[device], means[device] - bias, -bias)
        for device, (degree, bias) in biases
    ]
    stations_df = create_input_df(spark, "stations", stations)
    actual = estimate_pressure_corrections(
        create_hourly_df(spark, hourly_rows),
        stations_df,
        tile_stations=5,
        block_hours=10,
    )
    assert_same_rows(values(actual), expected, tolerance=1e-7)


def test_distributed_solver_handles_component_too_large_for_one_task(spark):
    edges = {(1, 2): 1.0, (2, 3): -2.0, (3, 1): 0.5, (4, 3): 7.0, (8, 9): 3.0}
    edges_df = spark.createDataFrame(
        [(*edge, difference) for edge, difference in edges.items()],
        "a bigint, b bigint, difference double",
    )
    expected = [
        (node, *solution) for node, solution in solve_least_squares(edges).items()
    ]
    assert_same_rows(
        values(solve_network_levels(edges_df, 0.1, max_local_links=2)),
        expected,
        tolerance=1e-8,
    )


@pytest.mark.parametrize("max_local_links", [1, 1000])
def test_both_solvers_handle_ill_conditioned_network_and_raise_on_nan(
    spark, max_local_links
):
    def run_solver(edges: dict):
        rows = [(*edge, difference) for edge, difference in edges.items()]
        edges_df = spark.createDataFrame(rows, "a bigint, b bigint, difference double")
        return values(solve_network_levels(edges_df, 1e-4, max_local_links))

    rng = Random(3)
    clique_with_tail = [
        *combinations(range(20), 2),
        *((node, node + 1) for node in range(19, 28)),
    ]
    edges = {edge: rng.uniform(-1e5, 1e5) for edge in clique_with_tail}
    expected = [
        (node, *solution)
        for node, solution in solve_least_squares(edges, shrinkage=1e-4).items()
    ]
    assert_same_rows(run_solver(edges), expected, tolerance=1e-3)
    with pytest.raises(Exception, match="do not converge"):
        run_solver({(1, 2): math.nan})


def test_join_keys_avoid_skew_for_dense_clusters_just_out_of_range(spark):
    def create_cluster_df(latitude: float):
        stations = [
            make_station(f"{x} {y}", latitude + y / 10_000, x / 2000)
            for x in range(200)
            for y in range(3)
        ]
        return get_station_locations(
            create_input_df(spark, "stations", stations)
        ).selectExpr("1 AS a", "2 AS b", "place")

    left_counts, right_counts = (
        side.groupBy("meeting").count()
        for side in key_by_cell_pair(
            create_cluster_df(50), create_cluster_df(50.22504), 25_000
        )
    )
    comparisons = [
        row[1] * row[2] for row in left_counts.join(right_counts, "meeting").collect()
    ]
    assert len(comparisons) >= 5 and max(comparisons) < 600 * 600 / 50


def test_rejects_grid_spacing_that_does_not_evenly_divide_globe(spark):
    with pytest.raises(ValueError, match="spacing"):
        interpolate_daily_rainfall(
            create_hourly_df(spark, []),
            create_input_df(spark, "stations", []),
            spacing=Decimal("0.7"),
        )
