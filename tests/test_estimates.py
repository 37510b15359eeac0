"""Tests that estimates, samples and clusters are within their error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowake.anomaly.clipping import fit_clipped_scaler
from aerowake.anomaly.regimes import flight_regimes
from aerowake.operators.traffic import estimate_aircraft_by_country
from aerowake.plans import dashboard, models, streams, traffic
from aerowake.schemas import FEATURES
from tests.comparison import query_shared_table
from tests.plain_forest import extract_features
from tests.rows import flight, make_states_df, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_is_near(population, estimate, percentile, error):
    target_rank = len(population) * percentile / 100
    tolerance = error * len(population) + 1
    assert np.sum(np.less(population, estimate - 1e-9)) <= target_rank + tolerance
    assert np.sum(np.less_equal(population, estimate + 1e-9)) >= target_rank - tolerance


def test_approx_active_aircraft_per_period_is_within_tolerance(spark, data_dir):
    aircraft_by_period = defaultdict(list)
    states = query_shared_table(
        data_dir, "clean_states", rest="WHERE position_time IS NOT NULL"
    )
    for row in states.to_pylist():
        aircraft_by_period["all", None].append(row["icao24"])
        for period, seconds in (("window", 120), ("hour", 3600), ("day", 86_400)):
            aircraft_by_period[
                period, row["position_time"] // seconds * seconds
            ].append(row["icao24"])

    result = traffic.approx_active_aircraft(spark, data_dir)
    result = result.withColumn("period_start", F.unix_seconds("period_start")).collect()
    assert len(result) == len(aircraft_by_period)
    for period, start, record_count, estimate in result:
        assert record_count == len(aircraft_by_period[period, start])
        assert estimate == pytest.approx(
            len(set(aircraft_by_period[period, start])), rel=0.05
        )


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    aircraft_df = spark.range(300_000).selectExpr(
        "hex(id) AS icao24", "'Norland' AS origin_country"
    )
    estimate, estimate_with_duplicates = (
        estimate_aircraft_by_country(df).first().aircraft_estimate
        for df in (aircraft_df, aircraft_df.union(aircraft_df).repartition(5))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(300_000, rel=0.03)


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    observed = defaultdict(list)
    for row in query_shared_table(
        data_dir, "clean_states", rest="WHERE NOT on_ground"
    ).to_pylist():
        for feature in ("baro_altitude", "velocity", "vertical_rate"):
            if row[feature] is not None and not np.isnan(row[feature]):
                observed[row["origin_country"], feature].append(row[feature])

    quantiles = traffic.approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(observed)
    for country, feature, percentile, count, estimate in quantiles:
        assert (
            count == len(observed[country, feature])
            and estimate in observed[country, feature]
        )
        assert_rank_is_near(
            observed[country, feature], estimate, percentile, error=0.005
        )


def test_map_sample_is_uniform_and_weights_sum_to_stratum_sizes(spark, data_dir):
    strata = defaultdict(list)
    for row in query_shared_table(
        data_dir, "clean_states", rest="WHERE on_globe ORDER BY 1"
    ).to_pylist():
        cell = (row["latitude"] // 10, row["longitude"] // 10)
        strata[*cell, row["rule_based_anomaly"]].append(row["state_id"])

    sample_counts, ranks = Counter(), []
    for state_id, *stratum, weight in dashboard.sample_map_points(
        spark, data_dir
    ).collect():
        members = strata[*stratum]
        sample_counts[*stratum] += 1
        ranks.append((members.index(state_id) + 0.5) / len(members))
        assert weight * min(len(members), 20) == pytest.approx(len(members))
    assert sample_counts == {
        stratum: min(len(members), 20) for stratum, members in strata.items()
    }
    assert abs(np.mean(ranks) - 0.5) < 1.5 / len(ranks) ** 0.5


def best_k_means_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids, sq_distances = [], np.ones((len(points), 1))
        for _ in range(5):
            centroids.append(
                rng.choice(points, p=sq_distances.min(1) / sq_distances.min(1).sum())
            )
            sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
        for _ in range(30):
            centroids = [
                points[sq_distances.argmin(1) == cluster].mean(0)
                for cluster in range(5)
            ]
            sq_distances = ((points[:, None] - centroids) ** 2).sum(2)
        costs.append(sq_distances.min(1).sum())
    return min(costs)


def test_regime_clustering_cost_is_close_to_best_k_means_run(spark, data_dir):
    points = extract_features(
        query_shared_table(data_dir, "trainable_states", rest="ORDER BY 1")
    )[:, :3]
    result = (
        models.cluster_flight_regimes(spark, data_dir).orderBy("state_id").toPandas()
    )
    centroids = (
        result.sort_values("regime").filter(like="centre").drop_duplicates().to_numpy()
    )
    assert len(centroids) == 5 and (np.diff(centroids[:, 0]) >= 0).all()

    distances = np.linalg.norm((points[:, None] - centroids) / points.std(0), axis=2)
    assert (result.regime == distances.argmin(1)).all()
    assert np.allclose(result.distance, distances.min(1))
    assert (result.distance**2).sum() <= 1.1 * best_k_means_cost(points / points.std(0))


@pytest.mark.parametrize(
    "altitudes", [[5.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.0, 4.0, 90_000.0]]
)
def test_small_input_gets_one_regime_per_distinct_record(spark, altitudes):
    flights_df = make_states_df(
        spark, [flight(baro_altitude=altitude) for altitude in altitudes] * 2
    )
    regimes_df = flight_regimes(flights_df, "state_id").filter(
        F.col("state_id") < len(altitudes)
    )
    assert values(regimes_df, "state_id", "regime") == [
        (n, n) for n in range(len(altitudes))
    ]


def test_sigma_clipping_is_exact_when_bounds_fall_inside_a_bin(spark):
    rng = np.random.default_rng(0)
    columns = [
        10_000 + rng.standard_cauchy(3000),
        rng.pareto(0.5, 3000),
        np.full(3000, 0.1),
    ]
    columns += [rng.normal(size=3000), rng.standard_t(2, 3000).round(), np.eye(3000)[0]]
    flights_df = make_states_df(
        spark, (dict(zip(FEATURES, row)) for row in np.transpose(columns))
    )

    for actual, inliers in zip(
        fit_clipped_scaler(flights_df).collect(), columns, strict=True
    ):
        iterations = 0
        while (
            iterations < 10
            and (is_outlier := abs(inliers - inliers.mean()) > 4 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        scale = inliers.std() if np.ptp(inliers) else 1
        assert actual[1:] == pytest.approx(
            (iterations, len(inliers), 3000 - len(inliers), inliers.mean(), scale)
        )
