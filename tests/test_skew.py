"""Tests that operators for skewed keys and large tables match their naive equivalents."""

import math
import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerowake.operators import airfields, explorer, ordering, proximity
from aerowake.operators.components import connected_components
from aerowake.operators.joins import lookup_join
from aerowake.session import session_defaults
from aerowake.streaming.thinning import deduplicate_locally
from aerowake.workspace import SMALL_TABLE_BYTES_KEY, materialize_with_size
from tests.comparison import assert_same_rows, get_executed_plan
from tests.rows import flight, frame, make_states_df, values


@pytest.fixture(scope="module")
def events(spark):
    rng = Random(3)
    keys = ["hot"] * 4 + [None, *"abcdefg"]
    rows = [
        {"id": event_id, "key": rng.choice(keys), "time": 5 * rng.randrange(-200, 200)}
        for event_id in range(600)
    ]
    return frame(spark, rows, "id bigint, key string, time bigint")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_regular_join(spark, events, any_size, how):
    labels = [{"key": key, "label": 1} for key in ("hot", "a", "unused", None)]
    lookup_df = frame(spark, labels, "key string, label int")
    assert_same_rows(
        lookup_join(events, lookup_df, ["key"], how), events.join(lookup_df, "key", how)
    )


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, events):
    lookup_df = materialize_with_size(frame(spark, [{"key": "x" * 1000}], "key string"))
    for threshold, is_broadcast in (("2000", True), ("999", False)):
        with session_defaults(spark, {SMALL_TABLE_BYTES_KEY: threshold}):
            assert (
                "Broadcast"
                in get_executed_plan(lookup_join(events, lookup_df, ["key"]))
            ) == is_broadcast


def test_lookup_join_spreads_hot_key_across_partitions(spark, events, nothing_is_small):
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(
            events, frame(spark, [{"key": "hot"}], "key string"), ["key"], "semi"
        )
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_bucketed_running_sum_and_lag_match_window_functions(events):
    order_cols = ["time", "id"]
    bucket = F.floor(F.col("time") / 70)
    result_df = ordering.with_running_aggregates(
        events, ["key"], order_cols, bucket, {"total": (F.sum, F.col("id"))}
    )
    result_df = ordering.with_previous_row(result_df, ["key"], order_cols, bucket)
    window = Window.partitionBy("key").orderBy(*order_cols)
    running_total = F.sum("id").over(window)
    previous_id = F.lag("id").over(window)
    assert_same_rows(
        result_df.select("id", "total", F.col("previous.id").alias("before")),
        events.select("id", running_total.alias("total"), previous_id.alias("before")),
    )


def test_sessions_split_only_when_gap_is_exceeded(events):
    expected = []
    for key, time in values(events, "key", "time"):
        if (
            not expected
            or expected[-1]["key"] != key
            or time - expected[-1]["end_time"] > 20
        ):
            expected.append({"key": key, "start_time": time, "rows": 0})
        expected[-1] |= {"end_time": time, "rows": expected[-1]["rows"] + 1}
    sessions_df = ordering.sessionize(
        events, ["key"], "time", 20, {"rows": (F.sum, F.lit(1))}
    )
    assert sessions_df.orderBy("key", "start_time").toArrow().to_pylist() == expected


def test_local_deduplication_keeps_first_row_per_key_in_each_partition(events):
    deduplicated_df = deduplicate_locally(events.repartition(3), ["key"], first_by="id")
    assert deduplicated_df.filter("key = 'hot'").count() == 3
    assert_same_rows(
        deduplicated_df.groupBy("key").min("id"), events.groupBy("key").min("id")
    )


def test_connected_components_of_path_star_and_pair(spark, any_size):
    edges = [
        *pairwise(range(60)),
        *((100, n) for n in range(101, 160)),
        (201, 200),
        (300, 300),
    ]
    result_df = connected_components(
        frame(spark, [{"a": a, "b": b} for a, b in edges], "a int, b int")
    )
    components_df = result_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == [
        list(range(60)),
        list(range(100, 160)),
        [200, 201],
    ]


def test_stuck_transponder_is_not_paired_with_itself(spark):
    """A naive self-join of its 200,000 position reports at one location would produce 4e10 pairs."""
    stuck_df = make_states_df(spark, [flight(icao24="m")])
    stuck_df = stuck_df.withColumn(
        "jitter", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    stuck_df = stuck_df.withColumn("latitude", F.expr("latitude + jitter * 1e-9")).drop(
        "jitter"
    )
    nearby_df = make_states_df(
        spark, [flight(icao24="a"), flight(5, icao24="z"), flight(-6, icao24="y")]
    )
    pairs_df = proximity.close_approaches(stuck_df.union(nearby_df))
    assert values(pairs_df, "icao24_a", "icao24_b", "close_pairs") == [
        ("a", "m", 200_000),
        ("a", "z", 1),
        ("m", "z", 200_000),
    ]


def test_dense_grid_cell_is_split_without_losing_pairs(spark, monkeypatch, any_size):
    monkeypatch.setattr(proximity, "FIXES_PER_BLOCK", 50)
    positions = [(f"{max(n % 60, 20)}", n % 13, 47.25 + n * 1e-6) for n in range(600)]
    states_df = make_states_df(
        spark,
        [
            flight(second, icao24=icao24, latitude=lat)
            for icao24, second, lat in positions
        ],
    )
    pairs = combinations(sorted(positions), 2)
    expected = Counter(
        (a[0], b[0]) for a, b in pairs if a[0] != b[0] and abs(a[1] - b[1]) <= 5
    )
    result_df = proximity.close_approaches(states_df)
    assert re.search(
        r"hashpartitioning\(cell#\w+, low#\w+, high#", get_executed_plan(result_df)
    )
    assert {(a, b): count for a, b, count, *_ in result_df.collect()} == expected


def test_nearest_airfield_matches_brute_force_worldwide(spark, any_size):
    rng = Random(5)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(330)]
    points += [(47 + rng.random(), 179 + rng.random()) for _ in range(110)]
    airfield_points = [*points[::11], (47.5, -179.99)]
    flight_points = [*points, (90.0, 180.0)]
    ground_reports = [
        flight(on_ground=True, latitude=lat, longitude=lon)
        for lat, lon in airfield_points
    ]
    ground_reports += [report | {"icao24": "other"} for report in ground_reports]
    result_df = airfields.with_nearest_airfield(
        make_states_df(
            spark, [flight(latitude=lat, longitude=lon) for lat, lon in flight_points]
        ),
        airfields.find_airfields(make_states_df(spark, ground_reports)).repartition(3),
    )

    def to_cartesian(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    nearest = (
        min(
            airfield_points,
            key=lambda f: math.dist(to_cartesian(f), to_cartesian(point)),
        )
        for point in flight_points
    )
    expected = [
        (n, math.floor(16 * lat), math.floor(16 * lon))
        for n, (lat, lon) in enumerate(nearest)
    ]
    assert values(result_df, "state_id", "field_y", "field_x") == expected


def test_close_approaches_are_detected_across_antimeridian_and_pole(spark):
    positions = {
        "a": (0.0, 179.995),
        "b": (0.0, -179.995),
        "c": (89.995, 0.0),
        "d": (89.995, 180.0),
    }
    reports = [
        flight(icao24=icao24, latitude=lat, longitude=lon)
        for icao24, (lat, lon) in positions.items()
    ]
    pairs_df = proximity.close_approaches(make_states_df(spark, reports))
    expected_distance = pytest.approx(1111.95, abs=0.01)
    actual = values(pairs_df, "icao24_a", "icao24_b", "min_distance_m")
    assert actual == [("a", "b", expected_distance), ("c", "d", expected_distance)]


def test_search_results_are_independent_of_block_size(spark, monkeypatch):
    flights_df = make_states_df(
        spark, [flight(origin_country=f"Land {n % 9}") for n in range(40)]
    )
    patterns = ["", "land [1-3]", "8$", "(", "."]
    searches_df = frame(
        spark, [{"search_text": pattern} for pattern in patterns], "search_text string"
    )
    expected_df = explorer.search_flights_batch(
        flights_df, searches_df, ["state_id"], limit=3
    )
    monkeypatch.setattr(explorer, "TEXTS_PER_BLOCK", 2)
    assert_same_rows(
        explorer.search_flights_batch(flights_df, searches_df, ["state_id"], limit=3),
        expected_df,
    )

    literal_df = explorer.search_flights_batch(
        flights_df, searches_df, ["state_id"], limit=1, literal=True
    )
    assert values(literal_df, "search_text", "state_id") == [("", 39)]


def test_regex_timeout_error_includes_search_pattern(spark):
    flights_df = make_states_df(spark, [flight(origin_country="A" * 147)])
    with pytest.raises(
        PythonException, match=re.escape("the search '(.*)*#' takes over")
    ):
        explorer.search_flights(flights_df, "(.*)*#", ["state_id"]).collect()
