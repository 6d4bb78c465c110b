"""k-means clustering from caller-supplied initial assignments."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    struct,
)

from plumbline.session import run_concurrently

# Sum coordinates as decimals so that the result does not depend on row order.
EXACT_DECIMAL_TYPE = "decimal(24,12)"


class Clustering(NamedTuple):
    """An assignment of points to clusters, with summary statistics.

    Attributes:
        part: The expression that gives a point's cluster label.
        means: The centroid of each cluster, keyed by label.
        explained: The sum of squares explained by the centroids; higher means tighter clusters.
        moved: The fraction of points reassigned since the previous iteration.
    """

    part: Column
    means: dict[int, tuple[float, ...]]
    explained: float
    moved: float


def refine_segments(
    points: DataFrame,
    features: Sequence[str],
    initial_assignments: Sequence[Column],
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `segment` from the best run of Lloyd's algorithm, numbered from 1 by ascending centroid.

    Each initial assignment is refined until at most a `tolerance` fraction of the points would
    change cluster. Unlike MLlib's random initialization, the result is independent of partitioning
    and never worse than an initial assignment. Materialize `points` first; each iteration scans it.
    """
    if points.isEmpty():
        return points.withColumn("segment", lit(None).cast("int"))
    runs = [
        partial(_run_lloyd, points, features, start, tolerance)
        for start in initial_assignments
    ]
    best = max(
        run_concurrently(points.sparkSession, runs),
        key=lambda clustering: clustering.explained,
    )
    sorted_labels = lit(sorted(best.means, key=best.means.get))
    return points.withColumn(
        "segment", array_position(sorted_labels, best.part).cast("int")
    )


def _run_lloyd(
    points: DataFrame, features: Sequence[str], start: Column, tolerance: float
) -> Clustering:
    def run_iteration(clustering: Clustering) -> Clustering:
        return _compute_cluster_stats(
            points,
            features,
            _nearest_centroid(features, clustering.means),
            clustering.part,
        )

    # Iterate at least once: the initial assignment may put identical points in different clusters.
    current = run_iteration(_compute_cluster_stats(points, features, start, start))
    while (candidate := run_iteration(current)).moved > tolerance:
        current = candidate
    return current


def _compute_cluster_stats(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    previous_assignment: Column,
) -> Clustering:
    stats = sorted(
        points.select(
            *features, assignment.alias("label"), previous_assignment.alias("_earlier")
        )
        .groupBy("label")
        .agg(
            count("*").alias("size"),
            count_if(col("label") != col("_earlier")).alias("moved"),
            array(
                *[F.sum(col(name).cast(EXACT_DECIMAL_TYPE)) for name in features]
            ).alias("sums"),
        )
        .collect()
    )
    centroids = {
        row.label: tuple(float(value) / row.size for value in row.sums) for row in stats
    }
    explained = sum(
        row.size * mean**2 for row in stats for mean in centroids[row.label]
    )
    return Clustering(
        assignment,
        centroids,
        explained,
        sum(row.moved for row in stats) / sum(row.size for row in stats),
    )


def _nearest_centroid(
    features: Sequence[str], centroids: dict[int, tuple[float, ...]]
) -> Column:
    """Return the label of the nearest centroid, breaking ties by the smallest label."""
    distances = [
        struct(
            sum(
                (col(name) - coord) ** 2
                for name, coord in zip(features, centroid, strict=True)
            ),
            lit(label).alias("label"),
        )
        for label, centroid in centroids.items()
    ]
    return array_min(array(*distances))["label"]
