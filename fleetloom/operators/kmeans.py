"""Per-group 2D k-means that stays exact even for very large groups.

Each group's centres are initialized in one task from a bounded summary, built the same way for all group sizes.
Lloyd iterations over all points, implemented as joins and aggregations, then refine them until convergence.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, count, expr, inline

from fleetloom.sources.scratch import materialize

SUMMARY_GRID_SIZE = 128
_NUM_RESTARTS = 6


def assign_centres(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    tolerance: float,
    grid_size: int = SUMMARY_GRID_SIZE,
) -> DataFrame:
    """Add a `centre` column holding the nearest centre in each point's group, as a struct of `lat` and `lng`.

    Each group gets `k` distinct centres, or one per distinct point if that is fewer. No cluster is empty,
    and each centre lies within `tolerance` of its cluster's mean. `points` is read twice.
    """
    keys = list(keys)
    weighted_points = materialize(
        points.groupBy(*keys, "lat", "lng").agg(count("*").alias("weight"))
    )
    schema = f"{weighted_points.select(*keys).schema.toDDL()}, centres array<struct<lat: double, lng: double>>"
    summaries = _summarize(weighted_points, keys, grid_size).groupBy(*keys)
    unconverged = summaries.applyInPandas(
        lambda key, summary: _init_centres(key, summary, k), schema
    )

    converged = []
    while True:
        updated = materialize(
            _lloyd_step(weighted_points, unconverged, keys, k, tolerance)
        )
        converged.append(updated.where("at_rest").drop("at_rest"))
        unconverged = updated.where("NOT at_rest").drop("at_rest")
        if unconverged.isEmpty():
            centres = reduce(DataFrame.union, converged)
            return points.join(centres, keys).select(
                *points.columns, _nearest_centre()["centre"].alias("centre")
            )


def _nearest_centre() -> Column:
    distance = "hypot(lat - centre.lat, lng - centre.lng)"
    return expr(
        f"array_min(transform(centres, centre -> named_struct('distance', {distance}, 'centre', centre)))"
    )


def _stable_mean_sql(column: str) -> str:
    """Build SQL for a weighted mean, rounded to remove summation-order noise and clamped to the value range."""
    return f"least(greatest(round(sum({column} * weight) / sum(weight), 9), min({column})), max({column}))"


def _summarize(
    weighted_points: DataFrame, keys: list[str], grid_size: int
) -> DataFrame:
    """Aggregate each group's weighted points into grid cells covering its bounding box."""
    cell_size_sql = f"nullif(greatest(max(lat) - min(lat), max(lng) - min(lng)) / {grid_size}, 0) AS side"
    cell_sizes = weighted_points.groupBy(*keys).agg(expr(cell_size_sql))
    cell = [expr(f"coalesce(rint({axis} / side), {axis})") for axis in ("lat", "lng")]
    return (
        weighted_points.join(materialize(cell_sizes), keys)
        .groupBy(*keys, *cell)
        .agg(
            *(
                expr(f"{_stable_mean_sql(axis)} AS mean_{axis}")
                for axis in ("lat", "lng")
            ),
            F.sum("weight").alias("mass"),
        )
        .select(*keys, "mean_lat", "mean_lng", "mass")
    )


def _lloyd_step(
    weighted_points: DataFrame,
    centres: DataFrame,
    keys: list[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Update centres to their cluster means, or add a centre instead if the group has too few."""
    clusters = (
        weighted_points.join(centres, keys)
        .select(*weighted_points.columns, inline(array(_nearest_centre())))
        .groupBy(*keys, "centre")
        .agg(
            expr(
                f"named_struct('lat', {_stable_mean_sql('lat')}, 'lng', {_stable_mean_sql('lng')}) AS mean"
            ),
            expr(
                "if(count(*) > 1, max(struct(distance, struct(lat, lng) AS spot)), NULL) AS outlier"
            ),
        )
    )
    groups = clusters.groupBy(*keys).agg(
        collect_list("centre").alias("centres"),
        collect_list("mean").alias("means"),
        expr(
            f"max(hypot(mean.lat - centre.lat, mean.lng - centre.lng)) <= {tolerance}d AS is_steady"
        ),
        expr(f"if(count(*) < {k}, max(outlier).spot, NULL) AS addition"),
    )
    return groups.selectExpr(
        *keys,
        "CASE WHEN addition IS NOT NULL THEN array_append(centres, addition)"
        " WHEN is_steady THEN centres ELSE means END AS centres",
        "addition IS NULL AND is_steady AS at_rest",
    )


def _init_centres(key: tuple, summary: pd.DataFrame, k: int) -> pd.DataFrame:
    """Pick the best centres from several k-means++ runs, using a fixed seed and points as complex numbers."""
    summary = summary.sort_values(["mean_lat", "mean_lng"])
    points = summary.mean_lat.to_numpy() + 1j * summary.mean_lng.to_numpy()
    weights = summary.mass.to_numpy(float)
    centres = points
    if len(points) > k:
        rng = np.random.default_rng(0)
        runs = [
            _run_lloyd(points, weights, _kmeans_plus_plus(points, weights, k, rng))
            for _ in range(_NUM_RESTARTS)
        ]
        centres = min(
            runs,
            key=lambda run: weights @ _pairwise_distances(points, run).min(axis=1) ** 2,
        )
    return pd.DataFrame(
        [(*key, [{"lat": centre.real, "lng": centre.imag} for centre in centres])]
    )


def _pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.abs(points[:, None] - centres)


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centres, sampling_weights = [], weights
    while len(centres) < k and sampling_weights.any():
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = (
            weights * _pairwise_distances(points, np.array(centres)).min(axis=1) ** 2
        )
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd iterations until the weighted sum of squared distances stops decreasing."""
    cost = np.inf
    while True:
        distances = _pairwise_distances(points, centres)
        cost, previous_cost = weights @ distances.min(axis=1) ** 2, cost
        if cost >= previous_cost:
            return centres
        _, labels = np.unique(distances.argmin(axis=1), return_inverse=True)
        weighted_sums = np.bincount(labels, weights * points.real) + 1j * np.bincount(
            labels, weights * points.imag
        )
        centres = weighted_sums / np.bincount(labels, weights)
