"""Gaussian mixture model of request positions, giving overlapping elliptical catchments.

There is one component per POI, plus a uniform background over the globe that absorbs outliers which
would otherwise stretch the ellipses. The model is fitted by expectation-maximisation (EM). In each
pass, tasks reduce their positions to six sufficient statistics per component, so only model-sized
data is collected to the driver. Positions are processed in spatially compact blocks, and each block
is evaluated only against the components within range of it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.geo import POSITION_COLUMNS, has_valid_coordinates
from waypost.models.recentring import aggregate_weighted_positions
from waypost.operators.labelling import label_nearest
from waypost.operators.nearest import index_sites
from waypost.operators.nearest.kdtree import to_numpy_arrays, group_values_by_point
from waypost.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The model is serialised with every task, at about 100 bytes per component.
MAX_COMPONENTS = 500_000
# Truncate a component where its log density is this far below the background's, which is beyond double precision.
_NEGLIGIBLE_LOG_RATIO = 40
_INITIAL_BACKGROUND_WEIGHT = 0.01
_GLOBE_AREA = 180.0 * 360.0
# Variance floor: keeps a catchment at least about 100 metres wide, even if all its requests share one position.
_MIN_VARIANCE = 1e-6
# Limits the block size so that the membership matrix fits in the CPU cache.
_MEMBERSHIPS_PER_BLOCK = 100_000
_SUFFICIENT_STATS = ("n", "y", "x", "yy", "yx", "xx")


@dataclass(frozen=True)
class DemandMixture:
    """Mixture with a ``weight``, ``mean`` and ``covariance`` per POI. The background weight is ``1 - weight.sum()``.

    ``history`` holds the points' mean log density before each EM iteration.
    """

    poi_ids: list[str]
    weight: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray
    history: tuple[float, ...] = ()
    has_converged: bool = False

    @cached_property
    def coefficients(self) -> np.ndarray:
        """Coefficients of each component's weighted log density, which is linear in ``_quadratic_features``."""
        precision = np.linalg.inv(self.covariance)
        linear_coeffs = np.einsum("kij,kj->ki", precision, self.mean)
        log_peak_density = np.log(
            self.weight / (2 * math.pi * np.sqrt(np.linalg.det(self.covariance)))
        )
        quadratic_coeffs = precision[:, [0, 0, 1], [0, 1, 1]] * [-0.5, -1, -0.5]
        background = [math.log((1 - self.weight.sum()) / _GLOBE_AREA), 0, 0, 0, 0, 0]
        return np.vstack(
            [
                np.c_[
                    log_peak_density - (linear_coeffs * self.mean).sum(axis=1) / 2,
                    linear_coeffs,
                    quadratic_coeffs,
                ],
                background,
            ]
        ).T

    @cached_property
    def reach(self) -> np.ndarray:
        """Per-axis distance from each component's mean beyond which its density is negligible."""
        peak_density = self.weight / (
            2 * math.pi * np.sqrt(np.linalg.det(self.covariance))
        )
        log_margin = np.maximum(
            np.log(peak_density) - self.coefficients[0, -1] + _NEGLIGIBLE_LOG_RATIO, 0
        )
        return np.sqrt(2 * log_margin[:, None] * self.covariance[:, [0, 1], [0, 1]])

    def _blocks(self, positions: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Bisect the positions into cache-sized blocks, yielding row indices and in-range components (background last)."""
        stack = [(np.arange(len(positions)), np.arange(len(self.poi_ids)))]
        while stack:
            rows, components = stack.pop()
            low = positions[rows].min(axis=0)
            high = positions[rows].max(axis=0)
            components = components[
                (
                    np.abs(
                        self.mean[components].clip(low, high) - self.mean[components]
                    )
                    <= self.reach[components]
                ).all(axis=1)
            ]
            if len(rows) == 1 or len(rows) * len(components) <= _MEMBERSHIPS_PER_BLOCK:
                yield rows, np.r_[components, len(self.poi_ids)]
            else:
                sorted_rows = rows[positions[rows, (high - low).argmax()].argsort()]
                stack += ((half, components) for half in np.array_split(sorted_rows, 2))

    def posterior(
        self, y: np.ndarray, x: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row indices, component indices, memberships and log densities of each block of positions."""
        for rows, components in self._blocks(np.c_[y, x]) if len(y) else ():
            scores = (
                _quadratic_features(y[rows], x[rows]) @ self.coefficients[:, components]
            )
            max_score = scores.max(axis=1, keepdims=True)
            scores -= max_score
            scores = np.exp(
                scores, where=scores > -_NEGLIGIBLE_LOG_RATIO, out=np.zeros_like(scores)
            )
            total = scores.sum(axis=1, keepdims=True)
            yield rows, components, scores / total, (max_score + np.log(total))[:, 0]


def build_fit_report(spark: SparkSession, model: DemandMixture) -> DataFrame:
    """Return one row with the convergence flag, the iteration count and the mean log density before each iteration."""
    report = [(model.has_converged, len(model.history), list(model.history))]
    return spark.createDataFrame(
        report,
        "has_converged BOOLEAN, n_iterations INT, mean_log_densities ARRAY<DOUBLE>",
    )


def describe_catchments(spark: SparkSession, model: DemandMixture) -> DataFrame:
    """Return one row per POI with its demand share, centre, ellipse axes in degrees and bearing from north."""
    variances, eigenvectors = np.linalg.eigh(model.covariance)
    columns = {
        "poi_id": pa.array(model.poi_ids, pa.string()),
        "demand_share": model.weight,
        **dict(zip(POSITION_COLUMNS, model.mean.T)),
        "major_stddev": np.sqrt(variances[:, 1]),
        "minor_stddev": np.sqrt(variances[:, 0]),
        "bearing": np.degrees(np.arctan2(eigenvectors[:, 1, 1], eigenvectors[:, 0, 1]))
        % 180,
    }
    return spark.createDataFrame(pa.table(columns))


def predict_memberships(
    points: DataFrame, model: DemandMixture, min_membership: float = 0.01
) -> DataFrame:
    """Explode each point with valid coordinates into rows with its ``log_density`` and a ``membership`` summing to 1.

    ``part`` is ``poi`` for each POI with a membership of at least ``min_membership``, ``other_pois`` for the
    sum of the smaller memberships, and ``background`` for the share not attributed to any POI.
    """
    poi_ids = pa.array([*model.poi_ids, None, None], pa.string())
    parts = pa.array(["poi"] * len(model.poi_ids) + ["background", "other_pois"])

    @F.arrow_udf(
        "array<struct<part: string, poi_id: string, membership: double, log_density: double>>"
    )
    def compute_memberships(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        block_results = []
        for rows, components, memberships, log_density in model.posterior(
            *to_numpy_arrays([latitude, longitude])
        ):
            below_threshold = np.where(
                memberships[:, :-1] < min_membership, memberships[:, :-1], 0
            )
            memberships = np.c_[
                memberships[:, :-1] - below_threshold,
                memberships[:, -1],
                below_threshold.sum(axis=1),
            ]
            row, column = np.nonzero(memberships)
            block_results.append(
                (
                    rows[row],
                    np.r_[components, len(parts) - 1][column],
                    memberships[row, column],
                    log_density[row],
                )
            )
        rows, part_indices, memberships, log_density = map(
            np.concatenate, zip(*block_results)
        )
        fields = {
            "part": parts.take(part_indices),
            "poi_id": poi_ids.take(part_indices),
        }
        fields |= {"membership": memberships, "log_density": log_density}
        order = rows.argsort(kind="stable")
        return group_values_by_point(
            rows[order],
            pa.record_batch(fields).to_struct_array().take(order),
            len(latitude),
        )

    return points.filter(has_valid_coordinates()).select(
        "*", F.inline_outer(compute_memberships(*POSITION_COLUMNS))
    )


def _quadratic_features(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones_like(y), y, x, y * y, y * x, x * x])


def fit_mixture(
    points: DataFrame, sites: DataFrame, iterations: int = 100, tolerance: float = 0.01
) -> DemandMixture:
    """Fit a mixture with one component for each site that is nearest to at least one point.

    Stops early, as converged, once an iteration improves the mean log density by less than ``tolerance``.
    """
    positions = aggregate_weighted_positions(points)
    prior = model = _init_from_nearest_sites(positions, sites)
    history, has_converged = [], not model.poi_ids
    while len(history) < iterations and not has_converged:
        stats, mean_log_density = _expectation_step(positions, model)
        model = _maximization_step(stats, prior)
        has_converged = bool(history) and mean_log_density - history[-1] < tolerance
        history.append(mean_log_density)
    return replace(model, history=tuple(history), has_converged=has_converged)


def _init_from_nearest_sites(positions: DataFrame, sites: DataFrame) -> DemandMixture:
    """Initialise an isotropic component per site, using the geometric mean distance of its points as the stddev."""
    mean_log_distance = F.sum(
        F.col("weight") * F.log(F.col("distance") + math.sqrt(_MIN_VARIANCE))
    ) / F.sum("weight")
    clusters = label_nearest(positions, index_sites(sites)).groupBy("poi_id")
    clusters = clusters.agg(
        F.sum("weight").alias("size"), F.exp(mean_log_distance).alias("width")
    ).join(sites, "poi_id")
    components = clusters.orderBy("poi_id").limit(MAX_COMPONENTS + 1).toArrow()
    if components.num_rows > MAX_COMPONENTS:
        raise ValueError(
            f"a mixture of more than {MAX_COMPONENTS} POIs is too large to send to the tasks"
        )
    size, stddev, *position = to_numpy_arrays(
        components.select(["size", "width", *POSITION_COLUMNS]).columns
    )
    covariance = stddev[:, None, None] ** 2 * np.eye(2)
    weight = (1 - _INITIAL_BACKGROUND_WEIGHT) * size / size.sum()
    return DemandMixture(
        components["poi_id"].to_pylist(), weight, np.column_stack(position), covariance
    )


def _expectation_step(
    positions: DataFrame, model: DemandMixture
) -> tuple[np.ndarray, float]:
    """Return each component's ``_SUFFICIENT_STATS`` (background last) and the mean log density of the points."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros((len(model.poi_ids) + 1, len(_SUFFICIENT_STATS) + 1))
        for batch in batches:
            y, x, weight = to_numpy_arrays(batch.columns)
            for rows, components, memberships, log_density in model.posterior(y, x):
                stats[components] += memberships.T @ (
                    np.c_[_quadratic_features(y[rows], x[rows]), log_density]
                    * weight[rows, None]
                )
        active_components = np.flatnonzero(stats[:, 0])
        yield pa.record_batch(
            [active_components, *stats[active_components].T],
            names=["component", *_SUFFICIENT_STATS, "fit"],
        )

    schema = ", ".join(
        [
            "component BIGINT",
            *(f"{name} DOUBLE" for name in (*_SUFFICIENT_STATS, "fit")),
        ]
    )
    partial_stats = positions.select(*POSITION_COLUMNS, "weight").mapInArrow(
        aggregate_partition, schema
    )
    active_components, *totals, log_likelihood = to_numpy_arrays(
        partial_stats.groupBy("component")
        .sum(*_SUFFICIENT_STATS, "fit")
        .toArrow()
        .columns
    )
    stats = np.zeros((len(model.poi_ids) + 1, len(_SUFFICIENT_STATS)))
    stats[active_components] = np.column_stack(totals)
    return stats, float(log_likelihood.sum() / totals[0].sum())


def _maximization_step(stats: np.ndarray, prior: DemandMixture) -> DemandMixture:
    """Re-estimate the model from ``stats``. One pseudo-observation from ``prior`` keeps each component well defined."""
    size = stats[:, 0] + 1
    mean = (stats[:-1, 1:3] + prior.mean) / size[:-1, None]
    outer_product_sums = (
        stats[:-1, [[3, 4], [4, 5]]]
        + prior.covariance
        + prior.mean[:, :, None] * prior.mean[:, None, :]
    )
    covariance = (
        outer_product_sums / size[:-1, None, None]
        - mean[:, :, None] * mean[:, None, :]
        + _MIN_VARIANCE * np.eye(2)
    )
    return replace(
        prior, weight=size[:-1] / size.sum(), mean=mean, covariance=covariance
    )
