"""Near-duplicate detection for embeddings, using an IVF-PQ index.

Each distinct vector is encoded in the inverted list of its nearest centroid, and probes that list
and the next nearest ones. Distances to the encoded vectors come from lookup tables. They differ
from the true distances by at most the stored quantization error, so quantization never drops a
match; only an unprobed list can cause a miss. Candidates are reranked by exact cosine similarity.

Two things keep recall high at any scale. A dense cluster of near-duplicates gets a single list,
which is tiled across many tasks, and the number of probes is calibrated on held-out vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from plumbline.functions.columns import total
from plumbline.llm.arrays import Ragged, label_components, concat_ranges
from plumbline.llm.learning import bounded_sample
from plumbline.llm.quantizer import ProductQuantizer
from plumbline.llm.tasks import (
    Batches,
    map_batches,
    store,
    rebatch_by_group,
    with_computed,
)
from plumbline.llm.tiles import partition_into_tiles
from plumbline.operators.clusters import connected_components
from plumbline.operators.skew import lookup_join

# Added to the squared-distance bound so that float32 rounding cannot drop a match.
FLOAT_TOLERANCE = 1e-4
# 10% of the sample, up to this many vectors, is held out to calibrate the number of probes.
MAX_HELD_OUT = 2_000


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and settings for building and querying the index.

    Attributes:
        threshold: Minimum cosine similarity for two vectors to be linked.
        lists: Maximum number of inverted lists. Defaults to the square root of the number of
            distinct vectors.
        probes: Minimum number of lists probed per vector. A link is found if either vector probes
            the other's list.
        recall: Target recall for links at the threshold. More lists are probed if needed.
        subspace_width: Number of dimensions encoded by each byte of a PQ code.
        sample_size: Maximum number of training vectors, which also caps the number of lists.
        tile_size: Approximate maximum number of vectors on each side of a task's comparison.
    """

    threshold: float = 0.95
    lists: int | None = None
    probes: int = 8
    recall: float = 0.98
    subspace_width: int = 8
    sample_size: int = 100_000
    tile_size: int = 1024


def group_near_vectors(
    vectors: DataFrame, config: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    `n_links` counts links to other rows. `component_id` is the smallest id in the connected
    component, and the row with that id is kept. Two embeddings are linked if they have the same
    dimension and their double-precision cosine similarity is at least the threshold. A row has no
    links if its id is null, or its `embedding` is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows are linked to each other and each get an output row, and rows
    with the same id share a component. Other columns are ignored. Empty input gives empty output.
    """
    rows = _rows(vectors)
    distinct = _deduplicate_vectors(rows)
    matches = store(_search_neighbours(distinct, config))
    link_counts = matches.groupBy("first_id", "digest").agg(
        F.sum("links").alias("links")
    )
    digest_stats = lookup_join(
        distinct.drop("embedding"), link_counts, ["first_id", "digest"]
    )
    members = store(lookup_join(rows.drop("embedding"), digest_stats, ["digest"]))

    edges = matches.select("first_id", "partner").union(
        members.select("first_id", "vec_id")
    )
    components = connected_components(edges).toDF("vec_id", "component_id")
    component = coalesce("component_id", "vec_id")
    return lookup_join(members, components, ["vec_id"]).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    groups: DataFrame,
    config: CosineSearch = CosineSearch(),
    modulus: int = 20,
) -> float:
    """Return the link recall of `groups` for the vectors whose id is divisible by `modulus`.

    Ground truth comes from a tiled brute-force comparison of that sample against all vectors.
    Recall is 1 if there are no true links.
    """
    is_query = col("vec_id") % modulus == 0
    rows = _rows(vectors).filter(isnotnull("digest"))
    n_rows, n_queries = rows.agg(count("*"), count_if(is_query)).first()
    layout = {
        "region": size("embedding"),
        "is_left": is_query,
        "is_right": lit(True),
        "left_tiles": lit(math.ceil(n_queries / config.tile_size)).cast("bigint"),
        "right_tiles": lit(math.ceil(n_rows / config.tile_size)).cast("bigint"),
    }

    def count_links(batches: Batches) -> Batches:
        for tile, left, right in _iter_tiles(batches):
            exact = _to_matrix(tile["embedding"])
            links = np.sum(
                _cosine_similarities(exact[left], exact[right]) >= config.threshold
            )
            yield pa.record_batch({"links": [links]})

    tiles = partition_into_tiles(
        rows.withColumns(layout), xxhash64("vec_id"), "embedding"
    )
    n_true = (
        map_batches(tiles, count_links, "links bigint").agg(total("links")).first()[0]
        - n_queries
    )
    return (
        groups.filter(is_query).agg(total("n_links")).first()[0] / n_true
        if n_true
        else 1.0
    )


def _rows(vectors: DataFrame) -> DataFrame:
    """Select id, embedding and a 128-bit `digest`, which is null for rows that cannot be linked."""

    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    hashes = struct(*(xxhash64(lit(seed), "embedding") for seed in range(2)))
    digest = when(isnotnull("vec_id") & is_valid, hashes).alias("digest")
    return vectors.select(col("vec_id").cast("bigint"), "embedding", digest)


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    grouped = rows.filter(isnotnull("digest")).groupBy("digest", "embedding")
    return store(
        grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )


def _search_neighbours(distinct: DataFrame, config: CosineSearch) -> DataFrame:
    """Return partial `links` counts per vector, with `partner` ids that preserve connectivity."""
    fitted, n_probes = _fit_index(distinct, config)
    quantizer = distinct.sparkSession.sparkContext.broadcast(fitted)

    def encode(embeddings: pa.Array) -> dict[str, pa.Array]:
        points = _to_unit_vectors(embeddings, quantizer.value.width)
        probes = quantizer.value.probes(points, n_probes)
        codes, errors = quantizer.value.encode(points, probes[:, 0])
        offsets = np.arange(len(points) + 1)
        return {
            "probes": Ragged(
                probes.astype(np.int32).ravel(), offsets * probes.shape[1]
            ).to_lists(),
            "code": Ragged(codes.ravel(), offsets * codes.shape[1]).to_binary(),
            "error": errors,
        }

    def search_tiles(batches: Batches) -> Batches:
        for tile, left, right in _iter_tiles(batches):
            a, b = _find_tile_links(
                tile, left, right, quantizer.value, config.threshold
            )
            if len(a):
                links = np.bincount(
                    np.append(a, b), tile["copies"].to_numpy()[np.append(b, a)]
                )
                linked = np.flatnonzero(links)
                partners = tile["first_id"].take(
                    label_components(len(tile), a, b)[linked]
                )
                matches = tile.select(["first_id", "digest"]).take(linked)
                matches = matches.append_column(
                    "links", pa.array(links[linked].astype(np.int64))
                )
                yield matches.append_column("partner", partners)

    encoded_schema = {"probes": "array<int>", "code": "binary", "error": "float"}
    encoded = store(with_computed(distinct, col("embedding"), encode, encoded_schema))
    members = encoded.select(
        "*", posexplode("probes").alias("place", "list")
    ).withColumns(
        {
            "region": xxhash64("list", size("embedding")),
            "is_left": lit(True),
            "is_right": col("place") == 0,
        }
    )
    tile_counts = members.groupBy("region").agg(
        ceil(count("*") / config.tile_size).alias("left_tiles"),
        ceil(count_if("is_right") / config.tile_size).alias("right_tiles"),
    )
    with_tile_counts = lookup_join(members, store(tile_counts), ["region"])
    tiles = partition_into_tiles(
        with_tile_counts, xxhash64("digest"), "list", *encoded.columns
    )
    digest_type = distinct.schema["digest"].dataType.simpleString()
    schema = f"first_id bigint, digest {digest_type}, links bigint, partner bigint"
    return map_batches(tiles, search_tiles, schema)


def _fit_index(
    distinct: DataFrame, config: CosineSearch
) -> tuple[ProductQuantizer, int]:
    """Fit the quantizer on a sample and return it with the number of lists to probe per vector."""
    sample = bounded_sample(distinct, config.sample_size, "digest")
    table = (
        sample.select(xxhash64("digest").alias("lot"), "embedding")
        .toArrow()
        .sort_by("lot")
    )
    embeddings = (
        table["embedding"].combine_chunks() if len(table) else pa.array([[1.0]])
    )
    n_subspaces = math.ceil(
        np.median(pc.list_value_length(embeddings)) / config.subspace_width
    )
    points = _to_unit_vectors(embeddings, n_subspaces * config.subspace_width)
    n_lists = config.lists or math.isqrt(distinct.count()) + 1
    held_out, train = np.split(points, [min(len(points) // 10, MAX_HELD_OUT)])
    # In a dense cluster, the mean squared distance is at most twice that at the threshold.
    cluster_cosine = 2 * config.threshold - 1
    quantizer = ProductQuantizer.fit(
        train, n_lists, config.subspace_width, cluster_cosine
    )
    required_probes = quantizer.probes_needed(held_out, config.threshold, config.recall)
    return quantizer, max(config.probes, required_probes)


def _iter_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each tile with its left and right row indices, skipping tiles with an empty side."""
    for batch, group_offsets in rebatch_by_group(batches, "task"):
        masks = [
            batch[side].to_numpy(zero_copy_only=False)
            for side in ("is_left", "is_right")
        ]
        for start, stop in pairwise(group_offsets):
            left, right = (np.flatnonzero(mask[start:stop]) for mask in masks)
            if len(left) and len(right):
                yield batch[start:stop], left, right


def _find_tile_links(
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    quantizer: ProductQuantizer,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the links between queries (`left`) and indexed vectors (`right`) as row indices.

    If both vectors probe each other's list, two tiles find the link. It is only emitted where the
    query has the smaller digest.
    """
    codes = Ragged.of_bytes(tile["code"]).values.reshape(len(tile), -1)
    queries = _to_unit_vectors(tile["embedding"], quantizer.width)[left]
    distances = quantizer.asymmetric_distances(
        queries, tile["list"][0].as_py(), codes[right]
    )
    radius = math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy()[right, None]
    candidates = (distances <= radius**2 + FLOAT_TOLERANCE) & (right[:, None] != left)

    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    exact = _to_matrix(tile["embedding"])
    right = right[rows]
    left = left[columns]
    reranked = candidates[np.ix_(rows, columns)] & (
        _cosine_similarities(exact[right], exact[left]) >= threshold
    )
    rows, columns = np.nonzero(reranked)
    a, b = left[columns], right[rows]

    rank = np.lexsort([half.to_numpy() for half in tile["digest"].flatten()]).argsort()
    should_emit = (rank[a] < rank[b]) | ~_probes_owner_list(
        _to_matrix(tile["probes"]), b, a
    )
    return a[should_emit], b[should_emit]


def _probes_owner_list(
    probes: np.ndarray, queries: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Check whether each query probes its target's list, without a pairs-by-probes allocation."""
    list_ids, list_index = np.unique(probes[:, 0], return_inverse=True)
    rows, columns = np.nonzero(np.isin(probes, list_ids))
    is_probed = np.zeros((len(probes), len(list_ids)), bool)
    is_probed[rows, list_ids.searchsorted(probes[rows, columns])] = True
    return is_probed[queries, list_index[targets]]


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize, then zero-pad or truncate to `width`. Resizing never increases a distance."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(0, lengths)
    values = embeddings.flatten().to_numpy().astype(np.float64)
    values /= np.sqrt(np.bincount(rows, values**2))[rows]
    points = np.zeros((len(lengths), width), np.float32)
    in_bounds = columns < width
    points[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return points


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return left @ right.T / norms
