"""Pivot-based Voronoi partitioning for the Jaccard similarity join.

Jaccard distance (1 - similarity) is a metric. By the triangle inequality, a document within join
distance r of a document in a pivot's cell is at most 2r farther from that pivot than from its own
nearest pivot. Only documents in that window need to be replicated to the cell (Jacox and Samet,
"Metric space similarity joins", 2008; Das Sarma et al., "ClusterJoin", 2014).

A region is a join subproblem between a set of `left` documents and a set of `right` documents.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from plumbline.llm.arrays import Ragged, label_components

# Unrelated texts are all at distance 1 and would fall in every window, so cells are capped at this
# radius. Documents farther than this from every pivot form a single outer cell.
CELL_RADIUS = 0.5
SAMPLES = 24
MAX_PIVOTS = 8
# Accept a split only if it leaves at most this fraction of the candidate pairs.
MAX_SPLIT_WORK_RATIO = 0.7
BRUTE_FORCE_PAIRS = 256
# Widens windows to absorb floating-point error. Matches are decided with exact integer arithmetic.
FLOAT_TOLERANCE = 1e-9
MAX_MATRIX_CELLS = 1 << 22

Edges = tuple[np.ndarray, np.ndarray]


class Region(NamedTuple):
    """Row indices for the two sides of a join. A row may appear on both sides."""

    left: np.ndarray
    right: np.ndarray

    @property
    def pairs(self) -> int:
        """The number of pairs a brute-force join would compare."""
        return len(self.left) * len(self.right)


class JaccardSpace:
    """A bounded collection of non-empty sets. Two sets match if their similarity >= `threshold`."""

    def __init__(self, sets: Ragged, threshold: Fraction):
        self.sizes = sets.lengths
        self.threshold = threshold
        _, element_ids, frequencies = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        shared_indices = np.flatnonzero(frequencies[element_ids] > 1)
        self._shared = Ragged(
            element_ids[shared_indices], np.searchsorted(shared_indices, sets.offsets)
        )
        self._elements = len(frequencies)

    def compare(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise Jaccard distance matrix and match mask for `rows` and `columns`."""
        intersection = self._intersections(
            self._shared.take(rows), self._shared.take(columns)
        )
        intersection = np.where(
            rows[:, None] == columns, self.sizes[columns], intersection
        )
        union = self.sizes[rows, None] + self.sizes[columns] - intersection
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return 1 - intersection / union, is_match

    def split(
        self, region: Region, samples: np.ndarray, all_edges: bool
    ) -> tuple[list[Region], Edges]:
        """Return subregions that cover the region's matches, plus edges found while splitting.

        The pivots, and therefore the number and meaning of the subregions, depend only on
        `samples`. This lets different tasks split parts of a large region independently.

        Unless `all_edges` is set, documents connected to a pivot through the samples get a direct
        edge to that pivot and are not compared with each other. This makes the cost of a group of
        near-duplicates linear without changing the connected components.
        """
        sample_distances, is_match = self.compare(samples, samples)
        components = label_components(len(samples), *np.nonzero(is_match))
        # Prefer the most central samples as pivots, since they give the tightest cells.
        pivots = []
        for sample in np.argsort(sample_distances.sum(axis=1), kind="stable"):
            if (
                len(pivots) < MAX_PIVOTS
                and (sample_distances[sample, pivots] > CELL_RADIUS).all()
            ):
                pivots.append(sample)

        members = np.union1d(*region)
        is_left, is_right = (np.isin(members, side) for side in region)
        distances, is_match = self.compare(members, samples)
        min_distances = distances[:, pivots].min(axis=1)
        cell_ids = np.where(
            min_distances <= CELL_RADIUS, distances[:, pivots].argmin(axis=1), -1
        )
        join_radius = 1 - float(self.threshold) + FLOAT_TOLERANCE
        window_radius = np.minimum(
            min_distances + 2 * join_radius, CELL_RADIUS + join_radius
        )

        in_outer_window = is_right & (min_distances >= CELL_RADIUS - join_radius)
        subregions = [
            Region(members[is_left & (cell_ids < 0)], members[in_outer_window])
        ]
        core_members = []
        for cell_id, pivot in enumerate(pivots):
            in_cell = is_left & (cell_ids == cell_id)
            in_window = is_right & (distances[:, pivot] <= window_radius)
            is_core = is_match[:, components == components[pivot]].any(axis=1) & (
                not all_edges
            )
            # Most of a cell lies within the radius of its samples and can use a narrower window.
            excess_distance = (
                distances[:, pivot]
                - sample_distances[pivot, components == components[pivot]].max()
            )
            side_masks = [
                (in_cell & ~is_core, in_window),
                (
                    in_cell & is_core & (excess_distance <= 0),
                    in_window & ~is_core & (excess_distance <= join_radius),
                ),
                (in_cell & is_core & (excess_distance > 0), in_window & ~is_core),
            ]
            subregions += [
                Region(members[left], members[right]) for left, right in side_masks
            ]
            core_members.append(members[is_core])
        return subregions, (
            np.concatenate(core_members),
            np.repeat(samples[pivots], list(map(len, core_members))),
        )

    def join(self, region: Region, all_edges: bool) -> Iterator[Edges]:
        """Yield the region's edges: split while that prunes enough pairs, then use brute force."""
        if region.pairs > BRUTE_FORCE_PAIRS:
            samples = region.left[:: len(region.left) // SAMPLES + 1]
            subregions, pivot_edges = self.split(region, samples, all_edges)
            if (
                sum(subregion.pairs for subregion in subregions)
                <= MAX_SPLIT_WORK_RATIO * region.pairs
            ):
                yield pivot_edges
                for subregion in subregions:
                    yield from self.join(subregion, all_edges)
                return
        if region.pairs:
            rows, columns = np.nonzero(self.compare(*region)[1])
            yield region.left[rows], region.right[columns]

    def _intersections(self, left: Ragged, right: Ragged) -> np.ndarray:
        """Compute intersection sizes by multiplying incidence matrices in bounded column blocks."""
        present = np.zeros((2, self._elements), bool)
        present[0, left.values] = present[1, right.values] = True
        in_both = present.all(axis=0)
        element_to_col = np.where(in_both, np.cumsum(in_both) - 1, -1)
        n_cols = int(in_both.sum())
        shape = len(left.lengths), len(right.lengths)
        coords = [
            (side.row_of_values(), element_to_col[side.values])
            for side in (left, right)
        ]
        counts = np.zeros(shape, np.int64)
        block_width = max(MAX_MATRIX_CELLS // sum(shape), 1)
        for start in range(0, n_cols, block_width):
            blocks = [
                np.zeros((n_rows, min(block_width, n_cols - start)), np.float32)
                for n_rows in shape
            ]
            for block, (rows, columns) in zip(blocks, coords, strict=True):
                in_block = (columns >= start) & (columns < start + block_width)
                block[rows[in_block], columns[in_block] - start] = 1
            counts += (blocks[0] @ blocks[1].T).astype(np.int64)
        return counts
