"""A coarse quantizer with product quantization of the residuals (IVF-PQ).

See Jegou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011).
"""

from dataclasses import dataclass

import numpy as np

CODEWORDS = 256
LLOYD_STEPS = 8
# Maximum number of k-means training points per centroid.
POINTS_PER_CENTRE = 64
MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ProductQuantizer:
    """Inverted list `centroids`, and `codebooks` indexed by subspace, code and dimension."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lists: int,
        subspace_width: int,
        merge_threshold: float = np.inf,
    ) -> "ProductQuantizer":
        """Train on shuffled unit vectors whose dimension is a multiple of `subspace_width`.

        Lists are merged if the mean cosine between their vectors is at least `merge_threshold`.
        """
        centroids = _deduplicate_centroids(_k_means(sample, lists), merge_threshold)
        sample = sample[: CODEWORDS * POINTS_PER_CENTRE]
        residuals = sample - centroids[_nearest_centres(sample, centroids)]
        subvectors = np.split(residuals, sample.shape[1] // subspace_width, axis=1)
        return cls(
            centroids,
            np.stack([_k_means(subvector, CODEWORDS) for subvector in subvectors]),
        )

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.centroids.shape[1]

    def probes(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to `num_probes` nearest lists per point, starting with its assigned list."""
        list_ids = []
        for block in _blocks(points, len(self.centroids)):
            distances = _partial_squared_distances(block, self.centroids)
            list_ids.append(
                distances.argpartition(range(min(num_probes, len(self.centroids))))[
                    :, :num_probes
                ]
            )
        return np.concatenate(list_ids)

    def probes_needed(self, points: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many lists to probe to reach `recall` for pairs with similarity `cosine`.

        `points` must be shuffled, held-out unit vectors. Each is paired with a copy rotated towards
        another point, so that the perturbations follow the data distribution.
        """
        if not len(points):
            return 1
        targets = np.roll(points, 1, axis=0)
        orthogonal = targets - points * (targets * points).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(np.float32).eps
        )
        rotated = cosine * points + max(1 - cosine**2, 0) ** 0.5 * orthogonal
        probe_counts = []
        for pairs in _blocks(
            np.stack([points, rotated], axis=1), 2 * len(self.centroids)
        ):
            distances = _partial_squared_distances(pairs.swapaxes(0, 1), self.centroids)
            neighbor_list_ids = distances.argmin(axis=2, keepdims=True)[::-1]
            must_probe = distances <= np.take_along_axis(
                distances, neighbor_list_ids, axis=2
            )
            probe_counts.append(must_probe.sum(axis=2).min(axis=0))
        return int(np.quantile(np.concatenate(probe_counts), recall, method="higher"))

    def encode(
        self, points: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the PQ codes of the points' residuals and each point's L2 reconstruction error."""
        subvectors = np.split(
            points - self.centroids[lists], len(self.codebooks), axis=1
        )
        codes = np.column_stack(list(map(_nearest_centres, subvectors, self.codebooks)))
        decoded = self.codebooks[np.arange(len(subvectors)), codes].reshape(
            points.shape
        )
        return codes.astype(np.uint8), np.linalg.norm(
            np.hstack(subvectors) - decoded, axis=1
        )

    def asymmetric_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from one list's codes to exact queries using lookup tables."""
        subvectors = np.split(
            queries - self.centroids[list_id], len(self.codebooks), axis=1
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            table = (
                _partial_squared_distances(codebook, subvector)
                + (codebook**2).sum(axis=1)[:, None]
            )
            distances += table[code]
        return distances


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's squared norm."""
    return points @ (-2 * centres.T) + (centres**2).sum(axis=1)


def _blocks(points: np.ndarray, centres: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * centres // MAX_MATRIX_CELLS + 1)


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = _blocks(points, len(centres))
    return np.concatenate(
        [_partial_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _deduplicate_centroids(centroids: np.ndarray, merge_threshold: float) -> np.ndarray:
    """Keep the first centroid in each cluster of near-duplicates.

    k-means allocates lists in proportion to cluster size, so a dense cluster may span far more
    lists than a query probes. The dot product of two centroids is the mean cosine similarity
    between the vectors in their lists.
    """
    keep_mask = np.ones(len(centroids), bool)
    for index, centroid in enumerate(centroids):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= (
                centroids[index + 1 :] @ centroid < merge_threshold
            )
    return centroids[keep_mask]


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    points = points[: num_clusters * POINTS_PER_CENTRE]
    centres = points[:num_clusters].copy()
    for _ in range(LLOYD_STEPS):
        assignments = _nearest_centres(points, centres)
        sizes = np.bincount(assignments, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centres)) for coords in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
