"""Flight regimes: k-means over standardized altitude, speed and vertical rate.

Standard k-means scans all records in every iteration of every restart. Here one scan aggregates
them into a grid of bounded size, and the restarts run on the grid cells. Only the best run is
refined on the full dataset, which rarely takes more than one additional scan.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowake.anomaly.growing import SEED
from aerowake.anomaly.scaler import fit_scalers, scaled_features

# Maps the first three features to the output columns holding the centroid in original units.
_CENTROID_COLUMNS = {
    "baro_altitude": "centre_altitude",
    "velocity": "centre_velocity",
    "vertical_rate": "centre_vertical_rate",
}

# Cells are 0.25 standard deviations wide at the mean and wider in the tails; at most 33^3 cells.
_CELLS_PER_UNIT, _OUTERMOST_CELL = 4, 16

_RESTARTS, _MAX_STEPS = 10, 50

# Refinement stops once an iteration reduces the sum of squared distances by less than this fraction.
_MIN_GAIN = 0.01


def flight_regimes(
    flights: DataFrame, id_column: str, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each record's nearest ``regime`` (numbered by ascending altitude) and ``distance``."""
    count, means, scales = fit_scalers(flights).first()
    if not count:
        means, scales = [0.0] * len(means), [1.0] * len(scales)
    points = flights.withColumns(scaled_features(means, scales)).select(
        id_column, *_CENTROID_COLUMNS
    )

    centroids = np.zeros((1, len(_CENTROID_COLUMNS)))
    if count:
        centroids = _refine_centroids(
            points, _init_centroids_from_grid(points, num_clusters, seed), num_clusters
        )
    centroids = centroids[np.lexsort(centroids.T[::-1])]

    regime = F.col("regime")
    return _with_nearest_centroid(points, centroids).select(
        id_column,
        regime,
        F.sqrt("squared").alias("distance"),
        *(
            F.lit((centroids[:, axis] * scales[axis] + means[axis]).tolist())[
                regime
            ].alias(name)
            for axis, name in enumerate(_CENTROID_COLUMNS.values())
        ),
    )


def _with_nearest_centroid(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(_CENTROID_COLUMNS, centroid)
        )

    return (
        points.withColumn(
            "all_squared", F.array(*map(squared_distance, centroids.tolist()))
        )
        .withColumn("squared", F.array_min("all_squared"))
        .withColumn(
            "regime",
            (F.array_position("all_squared", F.col("squared")) - 1).cast("int"),
        )
    )


def _centroid() -> Column:
    return F.array(*(F.avg(name) for name in _CENTROID_COLUMNS)).alias("centroid")


def _init_centroids_from_grid(
    points: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means++ runs on the grid cells."""
    bound = F.lit(_OUTERMOST_CELL)
    cell_key = F.struct(
        *(
            F.greatest(-bound, F.least(bound, F.floor(F.asinh(c) * _CELLS_PER_UNIT)))
            for c in _CENTROID_COLUMNS
        )
    )
    cells = sorted(
        points.groupBy(cell_key)
        .agg(F.count("*").alias("records"), _centroid())
        .collect()
    )
    weights = np.array([cell.records for cell in cells], float)
    cell_centroids = np.array([cell.centroid for cell in cells])
    rng = np.random.default_rng(seed)
    k = min(num_clusters, len(cells))
    runs = (_fit_k_means(cell_centroids, weights, k, rng) for _ in range(_RESTARTS))
    return min(runs, key=lambda run: run[0])[1]


def _fit_k_means(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = cells[:0], weights
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_MAX_STEPS):
        membership = (
            np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)].T
            * weights
        )
        membership = membership[membership.any(axis=1)]
        centroids, previous = (
            membership @ cells / membership.sum(axis=1, keepdims=True),
            centroids,
        )
        if np.array_equal(centroids, previous):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all records, reseeding missing centroids at the farthest point."""
    for _ in range(_MAX_STEPS):
        clusters = (
            _with_nearest_centroid(points, centroids)
            .groupBy("regime")
            .agg(
                F.count("*").alias("records"),
                F.sum("squared").alias("cost"),
                _centroid(),
            )
            .collect()
        )
        clusters.sort()
        gain = sum(
            c.records * ((centroids[c.regime] - c.centroid) ** 2).sum()
            for c in clusters
        )
        cost = sum(cluster.cost for cluster in clusters)
        if len(clusters) == num_clusters and gain <= _MIN_GAIN * cost:
            break
        centroids = np.array([cluster.centroid for cluster in clusters])
        if len(clusters) < num_clusters:
            farthest_expr = F.max(F.struct("squared", *_CENTROID_COLUMNS))
            farthest_point = (
                _with_nearest_centroid(points, centroids).agg(farthest_expr).first()[0]
            )
            if np.isclose(farthest_point.squared, 0, atol=1e-24):
                break
            centroids = np.vstack([centroids, farthest_point[1:]])
    return centroids
