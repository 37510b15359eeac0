"""Tests for isolation forest training, persistence and scoring."""

from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from aerowake import schemas
from aerowake.anomaly import diagnostics, scoring, training
from aerowake.anomaly.cutoffs import compute_exact_cutoffs
from aerowake.anomaly.families import backtest_hourly, score_by_country
from aerowake.anomaly.forest import Forest
from aerowake.anomaly.store import ModelBlocks, ModelStore
from aerowake.jobs.scoring import score_history
from aerowake.jobs.trainer import train_on_archive
from aerowake.plans import models, streams
from aerowake.plans.inputs import archive
from aerowake.sources.tables import create_empty_df, read_table
from aerowake.workspace import materialize_with_size
from tests.comparison import assert_same_rows, query_shared_table
from tests.plain_forest import (
    correlation_with_reference,
    extract_features,
    score_by_traversal,
)
from tests.rows import MIDNIGHT, flight, frame, timestamp_at, make_states_df, values

LATEST_TRAINING_VECTORS_SQL = """
    WHERE NOT on_ground AND baro_altitude > 0 AND velocity >= 0
      AND vertical_rate + heading + longitude + latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY icao24
      ORDER BY position_time DESC NULLS LAST, snapshot_id DESC, state_no DESC) = 1
"""


def make_training_samples(spark, num_aircraft):
    """Return one training sample per aircraft, with uniformly distributed features."""
    features = (
        (F.hash("id", F.lit(name)) / 1e6).alias(name) for name in schemas.FEATURES
    )
    return spark.range(num_aircraft).select(
        "id", F.hex("id").alias("icao24"), *features
    )


def test_leaf_mask_scores_match_tree_traversal(model):
    """Half of the feature values lie exactly on a split threshold."""
    unscaled_model = replace(model, feature_means=[0.0] * 6, feature_scales=[1.0] * 6)
    nodes = model.trees.flatten()
    rng = np.random.default_rng(0)
    split_features, thresholds = (
        nodes.field(name).to_numpy(False) for name in ("feature_no", "threshold")
    )
    boundary_points = np.column_stack(
        [rng.choice(thresholds[split_features == n], 1500) for n in range(6)]
    )
    points = np.vstack([boundary_points, rng.standard_cauchy((1500, 6))])
    forest = Forest(unscaled_model)
    scores = forest.anomaly_score(forest.mean_path(points))
    np.testing.assert_allclose(
        scores, score_by_traversal(unscaled_model, points), atol=1e-12
    )


def test_every_node_splits_its_own_samples(spark, sample_dir):
    samples = query_shared_table(sample_dir, "training_rows")
    points = dict(zip(samples["state_id"].to_pylist(), extract_features(samples)))
    forest = models.fit_isolation_forest(spark, sample_dir).collect()
    nodes = {(node.tree_no, node.node_no): node for node in forest}
    feature_counts, split_fractions = Counter(), []

    def validate_subtree(tree_no, node_no):
        node = nodes.pop((tree_no, node_no))
        children = (2 * node_no, 2 * node_no + 1)
        id_groups = (
            [node.state_ids]
            if node.state_ids
            else [validate_subtree(tree_no, child) for child in children]
        )
        sample_ids = [state_id for group in id_groups for state_id in group]
        is_leaf = (
            node_no >= 256
            or not np.ptp([points[state_id] for state_id in sample_ids], axis=0).any()
        )
        assert node.n_samples == len(sample_ids) and (node.feature is None) == is_leaf
        if is_leaf:
            assert sample_ids == sorted(sample_ids) and node.threshold is None
            return sample_ids
        feature_index = schemas.FEATURES.index(node.feature)
        left, right = (
            [points[state_id][feature_index] for state_id in group]
            for group in id_groups
        )
        assert max(left) <= node.threshold < min(right)
        feature_counts[feature_index] += 1
        split_fractions.append((node.threshold - min(left)) / (max(right) - min(left)))
        return sample_ids

    subsamples = {frozenset(validate_subtree(tree_no, 1)) for tree_no in range(100)}
    assert (
        not nodes
        and len(subsamples) == 100
        and {len(sample) for sample in subsamples} == {256}
    )
    assert min(feature_counts.values()) > 0.8 * max(feature_counts.values())
    assert np.quantile(split_fractions, [0.25, 0.5, 0.75]) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.03
    )


def test_trees_sample_large_input_uniformly_and_independently(spark):
    size = 100_000
    nodes_df = training.build_forest_nodes(make_training_samples(spark, size), "id")
    sampled_ids = values(nodes_df.select(F.explode("members").alias("id")), "id")
    assert len(sampled_ids) == 100 * 256
    assert np.mean(sampled_ids) == pytest.approx(size / 2, rel=0.02)
    assert len(set(sampled_ids)) == pytest.approx(
        size * (1 - (1 - 256 / size) ** 100), rel=0.01
    )


def test_forest_is_independent_of_row_order_and_partitioning(spark):
    samples_df = make_training_samples(spark, 400)
    shuffled_df = samples_df.repartition(7).sortWithinPartitions(F.desc("id"))
    assert_same_rows(
        training.build_forest_nodes(samples_df, "id"),
        training.build_forest_nodes(shuffled_df, "id"),
    )


def test_cutoffs_are_exact_percentiles(spark, any_size):
    rng = np.random.default_rng(0)
    score_sets = [[-0.5], [-0.5] * 30, -rng.random(21), -rng.random(500).round(1)]
    score_sets.append(rng.normal(-0.5, 1e-5, 333))
    rows = [
        {"model_id": n, "anomaly_score": x}
        for n, scores in enumerate(score_sets)
        for x in scores
    ]
    result_df = compute_exact_cutoffs(
        materialize_with_size(
            frame(spark, rows, "model_id bigint, anomaly_score double")
        )
    )
    cutoffs = [np.quantile(scores, 0.05) for scores in score_sets]
    assert values(result_df, "model_id", "samples", "cutoff", "flagged") == [
        (
            model_id,
            len(scores),
            pytest.approx(cutoff, abs=1e-15),
            np.less(scores, cutoff).sum(),
        )
        for model_id, (scores, cutoff) in enumerate(zip(score_sets, cutoffs))
    ]


def test_training_summary_matches_sample_statistics(spark, sample_dir):
    points = extract_features(
        query_shared_table(
            sample_dir, "state_vectors", rest=LATEST_TRAINING_VECTORS_SQL
        )
    )
    summary = models.train_anomaly_model(spark, sample_dir).toPandas()
    assert tuple(summary.feature) == schemas.FEATURES and set(summary.samples) == {
        len(points)
    }
    assert np.allclose(summary.feature_mean, points.mean(0))
    assert np.allclose(summary.feature_scale, points.std(0))
    assert (
        abs(summary.flagged[0] - 0.05 * len(points)) <= 1
        and -1 < summary.score_offset[0] < 0
    )


def test_training_on_constant_features_flags_no_anomalies(spark):
    flights_df = make_states_df(spark, [flight(icao24=str(n)) for n in range(50)])
    result = training.train(training.select_training_samples(flights_df, ["state_id"]))
    assert result.model.feature_scales == [1.0] * 6 and result.flagged == 0


def test_training_with_too_few_aircraft_raises_and_saves_no_model(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(training.TooFewSamples):
        train_on_archive(
            make_states_df(spark, [flight(icao24=str(n % 49)) for n in range(99)]),
            store,
        )
    assert store.is_empty()


def test_store_returns_latest_complete_model(spark, small_dir, model, tmp_path, caplog):
    store = ModelStore(spark, str(tmp_path))
    assert store.current() is None and "no complete model" in caplog.text
    assert list(store) == []

    store.save(replace(model, model_id=11, saved_at=timestamp_at(2)))
    store.save(replace(model, model_id=12, saved_at=timestamp_at(1)))
    # Simulate two incomplete saves: metadata without trees, then trees without metadata.
    metadata_df = read_table(spark, small_dir, "stored_models").filter("model_id = 3")
    store.save_all(metadata_df, create_empty_df(spark, schemas.TREES_SCHEMA))
    trees_df = read_table(spark, small_dir, "stored_trees").filter("model_id = 2")
    store.save_all(create_empty_df(spark, schemas.MODELS_SCHEMA), trees_df)

    assert [stored.model_id for stored in store] == [12, 11]
    loaded = store.required()
    assert loaded.model_id == 11 and loaded.trees.to_pylist() == model.trees.to_pylist()
    assert (loaded.score_offset, loaded.feature_means) == (
        model.score_offset,
        model.feature_means,
    )


@pytest.fixture(scope="module")
def forty_models(spark, small_dir, tmp_path_factory):
    """Return a store of 40 model variants, saved in pairs every ten hours and spanning several blocks."""
    variant_no = F.col("number")
    forests_df = ModelStore(spark, small_dir).forests()
    model_ids = F.lit(sorted(set(values(forests_df, "model_id"))))
    variants_df = forests_df.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(39)))
    )
    variants_df = variants_df.filter(
        F.col("model_id") == model_ids[variant_no % F.size(model_ids)]
    ).withColumns(
        {
            "model_id": (100 - variant_no).cast("bigint"),
            "saved_at": F.timestamp_seconds(
                MIDNIGHT + F.floor(variant_no / 2) * 36_000
            ),
            "score_offset": F.col("score_offset") + variant_no / 500,
            "feature_scales": F.transform(
                "feature_scales", lambda x: x * (1 + variant_no / 50)
            ),
        }
    )
    store = ModelStore(spark, str(tmp_path_factory.mktemp("models")))
    trees_df = variants_df.select("tree_id", "model_id", "nodes")
    store.save_all(variants_df.drop("tree_id", "nodes").distinct(), trees_df)
    return store


def test_comparison_recalibration_and_point_in_time_scoring_with_many_models(
    spark, forty_models
):
    arrival_time = F.timestamp_seconds(MIDNIGHT + (F.col("id") - 10) * 12_000)
    flights_df = make_training_samples(spark, 90).withColumn(
        "received_at", arrival_time
    )
    blocks = ModelBlocks(forty_models.forests())
    stored_models = list(forty_models)
    assert len(blocks) > 1 and len(stored_models) == 40
    points = extract_features(flights_df.orderBy("id").toArrow())
    scores = {
        model.model_id: score_by_traversal(model, points) for model in stored_models
    }

    def build_expected_row(id_a, id_b):
        flag_counts = np.bincount(
            (scores[id_a] < 0) + 2 * (scores[id_b] < 0), minlength=4
        )
        mean_abs_diff = np.abs(scores[id_a] - scores[id_b]).mean()
        return id_a, id_b, 90, *flag_counts[[3, 1, 2]], pytest.approx(mean_abs_diff)

    comparison_df = diagnostics.compare_models(flights_df, blocks)
    pairs = sorted(combinations(scores, 2))
    assert values(comparison_df, *comparison_df.columns) == [
        build_expected_row(*pair) for pair in pairs
    ]
    offsets = dict(
        values(diagnostics.recalibrate(flights_df, blocks), "model_id", "new_offset")
    )
    cutoffs = {
        m.model_id: np.quantile(scores[m.model_id], 0.05) + m.score_offset
        for m in stored_models
    }
    assert offsets == pytest.approx(cutoffs)

    assigned_df = forty_models.with_model_in_force(flights_df, "received_at")
    scored_df = scoring.score_by_model(assigned_df, forty_models.forests())
    for n, received_at, model_id, score in values(
        scored_df, "id", "received_at", "model_id", "anomaly_score"
    ):
        candidates = [
            (model.saved_at, model.model_id)
            for model in stored_models
            if model.saved_at <= received_at
        ]
        assert model_id == (max(candidates)[1] if candidates else None)
        assert score == (pytest.approx(scores[model_id][n]) if candidates else None)


def test_no_rows_are_scored_without_a_model(spark, tmp_path):
    assert score_history(
        make_states_df(spark, [flight()]), None, str(tmp_path)
    ).isEmpty()


def test_scoring_is_sharded_for_model_with_many_records(
    spark, small_dir, model, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(scoring, "RECORDS_PER_SHARD", 300)
    flights_df = archive(spark, small_dir).withColumn(
        "model_id", F.lit(model.model_id).cast("bigint")
    )
    scored = scoring.score_by_model(
        flights_df, ModelStore(spark, small_dir).forests()
    ).toArrow()
    assert scored.num_rows == flights_df.count()
    assert np.allclose(
        scored["anomaly_score"], score_by_traversal(model, extract_features(scored))
    )


def test_retrained_model_correlates_with_reference_forest(spark, sample_dir):
    samples = query_shared_table(sample_dir, "training_rows")
    flights = query_shared_table(sample_dir, "clean_states", rest="ORDER BY state_id")
    scored = models.retrain_and_rescore(spark, sample_dir).orderBy("state_id").toArrow()
    assert scored["state_id"] == flights["state_id"]
    assert correlation_with_reference(scored["anomaly_score"], samples, flights) > 0.9

    training_rows = scored.filter(scored["in_training"])
    samples_with_icao24 = samples.filter(samples["icao24"].is_valid())
    assert_same_rows(
        training_rows.select(["state_id"]), samples_with_icao24.select(["state_id"])
    )
    assert abs(pc.sum(training_rows["is_anomaly"]).as_py() - 0.05 * len(samples)) <= 2


def test_cold_start_scores_every_clean_state_vector(spark, sample_dir):
    id_cols = ["snapshot_id", "state_no"]
    samples = query_shared_table(
        sample_dir, "state_vectors", rest=LATEST_TRAINING_VECTORS_SQL
    )
    cleaning_sql = """WHERE icao24 IS NOT NULL AND latitude + longitude + baro_altitude IS NOT NULL
        AND (baro_altitude > 0 OR velocity >= 0) ORDER BY snapshot_id, state_no"""
    flights = query_shared_table(sample_dir, "state_vectors", rest=cleaning_sql)
    scored = streams.snapshots_to_alerts(spark, sample_dir).orderBy(*id_cols).toArrow()
    assert_same_rows(
        scored.select([*id_cols, "icao24"]), flights.select([*id_cols, "icao24"])
    )
    assert correlation_with_reference(scored["anomaly_score"], samples, flights) > 0.9

    training_rows = scored.filter(scored["in_training"])
    assert_same_rows(
        training_rows.select(id_cols),
        samples.filter(samples["icao24"].is_valid()).select(id_cols),
    )
    assert abs(pc.sum(training_rows["is_anomaly"]).as_py() - 0.05 * len(samples)) <= 2


def test_countries_with_enough_aircraft_get_dedicated_models(
    spark, sample_dir, any_size, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    scored = (
        score_by_country(archive(spark, sample_dir), store)
        .orderBy("state_id")
        .toArrow()
    )
    samples = query_shared_table(sample_dir, "training_rows", rest="ORDER BY state_id")
    countries = [
        name and name.strip(" ") for name in samples["origin_country"].to_pylist()
    ]
    eligible_countries = {
        name for name, count in Counter(countries).items() if name and count >= 50
    }
    assert eligible_countries and scored["state_id"] == samples["state_id"]
    assert scored["model_country"].to_pylist() == [
        c if c in eligible_countries else None for c in countries
    ]

    for country in eligible_countries:
        country_mask = [name == country for name in countries]
        scores = scored.filter(country_mask)
        aircraft = samples.filter(country_mask)
        assert (
            correlation_with_reference(scores["anomaly_score"], aircraft, aircraft)
            > 0.85
        )
        assert abs(pc.sum(scores["is_anomaly"]).as_py() - 0.05 * sum(country_mask)) <= 1
        [country_model] = ModelStore(spark, str(tmp_path), country)
        assert np.allclose(
            scores["anomaly_score"],
            score_by_traversal(country_model, extract_features(aircraft)),
        )

    fallback_mask = scored["model_country"].is_null()
    scores, [fallback_model] = scored.filter(fallback_mask)["anomaly_score"], store
    assert (
        correlation_with_reference(scores, samples, samples.filter(fallback_mask))
        > 0.85
    )
    assert np.allclose(
        scores,
        score_by_traversal(
            fallback_model, extract_features(samples.filter(fallback_mask))
        ),
    )


def test_hourly_backtest_trains_only_on_previous_hour(spark, sample_dir):
    latest_per_hour_sql = """QUALIFY row_number() OVER (PARTITION BY hour, icao24
        ORDER BY position_time DESC NULLS LAST, state_id DESC) = 1 ORDER BY state_id"""
    columns = "*, floor(epoch(received_at) / 3600) AS hour"
    samples = query_shared_table(
        sample_dir, "trainable_states", columns, latest_per_hour_sql
    )
    backtest_df = models.hourly_retrain_backtest(spark, sample_dir)
    scored = backtest_df.orderBy("state_id").toArrow()
    hours = samples["hour"].to_numpy()
    assert scored["state_id"] == samples["state_id"]

    for hour in set(hours):
        test_rows = scored.filter(hours == hour)
        training_rows = samples.filter(hours == hour - 1)
        assert set(test_rows["trained_on"].to_pylist()) == {len(training_rows)}
        assert test_rows["anomaly_score"].null_count == (
            len(test_rows) if len(training_rows) < 50 else 0
        )
        if min(len(training_rows), len(test_rows)) >= 50:
            assert (
                correlation_with_reference(
                    test_rows["anomaly_score"],
                    training_rows,
                    samples.filter(hours == hour),
                )
                > 0.85
            )

    before_midnight_df = archive(spark, sample_dir).filter(
        F.col("received_at") < timestamp_at(0)
    )
    expected_df = backtest_df.filter(F.col("hour_start") < timestamp_at(0))
    assert_same_rows(backtest_hourly(before_midnight_df), expected_df)
