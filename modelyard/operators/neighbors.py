"""A k-nearest-neighbour join that avoids an all-pairs comparison.

The index is partitioned into Voronoi cells around pivots. A query first probes its primary cell
(that of its nearest pivot), which gives an upper bound on the distance to its k-th neighbour. It
then probes only the cells whose boundary and bounding ball lie within that bound (Lu et al.,
"Efficient Processing of k Nearest Neighbor Joins using MapReduce", 2012). Cells are searched in
tiles of bounded size, and a tile returns at most k rows per query and cell. Adjacent small cells
are grouped into a region that shares tiles, so a query is shuffled once for all of them. An index
is built once and can be stored and searched any number of times.
"""

import functools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.arrays import list_array_to_matrix
from modelyard.functions.expressions import literal_array
from modelyard.operators.joins import apply_to_tiles, join_lookup
from modelyard.operators.partials import sum_over_partitions
from modelyard.operators.ranking import first_per_key, top_k
from modelyard.runtime import create_local_df, materialize, materialize_with_metrics

DECIMALS = 6
TILE_ROWS = 8192
BROADCAST_DIGESTS = 1 << 16

# In high dimensions a neighbour rarely lies perpendicular to a cell boundary, so a cell whose
# boundary is beyond this fraction of the distance bound seldom contains a closer neighbour.
APPROXIMATE_REACH = 0.3

_PIVOT_REFINEMENTS = 3
_CHUNK_ROWS = 512
_CHUNK_VALUES = 1 << 18
_DIGEST = ("_high", "_low")
_NEIGHBORS = "query_id bigint, neighbor_id bigint, distance double"


class CellIndex(NamedTuple):
    """Materialized ``(neighbor_id, features, cell)`` rows, with each cell's pivot and radius.

    The cell count is the square root of the row count, e.g. a million cells for a trillion rows.
    """

    rows: DataFrame
    pivots: np.ndarray
    radii: np.ndarray


def _chunk_slices(n: int, width: int) -> Iterator[slice]:
    """Split ``n`` rows into slices sized to limit memory use at ``width`` values per row."""
    chunk_size = min(_CHUNK_ROWS, math.ceil(_CHUNK_VALUES / max(1, width)))
    return (slice(start, start + chunk_size) for start in range(0, n, chunk_size))


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_norms = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)


def _distance_tolerance(*matrices: np.ndarray) -> float:
    """Return a tolerance covering rounding ties and floating-point error in the matrix product."""
    return 2 * 10.0**-DECIMALS + 1e-6 * max(
        np.linalg.norm(matrix, axis=1).max() for matrix in matrices
    )


def _assign_cells(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    cells = np.empty(len(vectors), np.int32)
    for chunk in _chunk_slices(len(vectors), len(pivots)):
        cells[chunk] = _squared_distances(vectors[chunk], pivots).argmin(axis=1)
    return cells


def _find_candidate_cells(
    vectors: np.ndarray,
    primary_cells: np.ndarray,
    bounds: np.ndarray,
    reach: float,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> list[np.ndarray]:
    """Return the cells to probe for each vector, excluding its primary cell.

    A cell qualifies if its bounding ball is within the vector's distance bound and its boundary is
    within ``reach`` times that bound.
    """
    cells = []
    for chunk in _chunk_slices(len(vectors), len(pivots)):
        primary_idx = (np.arange(len(primary_cells[chunk])), primary_cells[chunk])
        sq_distances = _squared_distances(vectors[chunk], pivots)
        tolerance = _distance_tolerance(vectors[chunk], pivots)
        pivot_distances = (
            np.sqrt(_squared_distances(pivots[primary_cells[chunk]], pivots))
            + tolerance
        )
        bound = bounds[chunk, None]
        boundary_limit = (
            np.where(np.isinf(bound), bound, np.nan_to_num(bound) * reach) + tolerance
        )
        is_candidate = (
            sq_distances - sq_distances[primary_idx][:, None]
            <= 2 * pivot_distances * boundary_limit
        )
        is_candidate &= np.sqrt(sq_distances) - radii <= bound + tolerance
        is_candidate[primary_idx] = False
        cells.extend(np.flatnonzero(row).astype(np.int32) for row in is_candidate)
    return cells


def _search_tile(
    queries: pa.Table, members: pa.Table, k: int, bounds: np.ndarray | None = None
) -> pa.Table:
    """Find candidates with a matrix product, rerank them by exact distance and keep the top ``k``.

    If ``bounds`` gives a maximum distance for each query, rows beyond it are dropped.
    """
    query_vectors = list_array_to_matrix(queries["features"])
    member_vectors = list_array_to_matrix(members["features"])
    query_ids = np.asarray(queries["query_id"])
    member_ids = np.asarray(members["neighbor_id"])
    results = [(query_ids[:0], member_ids[:0], np.empty(0))]
    kth = min(k, len(member_vectors)) - 1
    for chunk in _chunk_slices(
        len(query_vectors) if len(member_vectors) else 0, len(member_vectors)
    ):
        approx_distances = np.sqrt(
            _squared_distances(query_vectors[chunk], member_vectors)
        )
        cutoff = np.partition(approx_distances, kth, axis=1)[
            :, [kth]
        ] + _distance_tolerance(query_vectors[chunk], member_vectors)
        query_idx, member_idx = np.nonzero(approx_distances <= cutoff)
        distances = np.empty(len(query_idx))
        for pairs in _chunk_slices(len(query_idx), query_vectors.shape[1]):
            diffs = (
                query_vectors[chunk][query_idx[pairs]]
                - member_vectors[member_idx[pairs]]
            )
            distances[pairs] = np.linalg.norm(diffs, axis=1).round(DECIMALS)
        order = np.lexsort((member_ids[member_idx], distances, query_idx))
        top_idx = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        if bounds is not None:
            top_idx = top_idx[~(distances[top_idx] > bounds[chunk][query_idx[top_idx]])]
        results.append(
            (
                query_ids[chunk][query_idx[top_idx]],
                member_ids[member_idx[top_idx]],
                distances[top_idx],
            )
        )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "neighbor_id", "distance"])


def _search_region(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Search the ``cells`` listed for each query, keeping neighbours within its ``bound``."""
    query_idx = np.asarray(pc.list_parent_indices(queries["cells"].combine_chunks()))
    probed_cells = np.asarray(pc.list_flatten(queries["cells"]))
    member_cells = np.asarray(members["cell"])
    results = [_search_tile(queries[:0], members[:0], k)]
    for cell in np.intersect1d(probed_cells, member_cells):
        cell_queries = queries.take(query_idx[probed_cells == cell])
        results.append(
            _search_tile(
                cell_queries,
                members.filter(member_cells == cell),
                k,
                np.asarray(cell_queries["bound"]),
            )
        )
    return pa.concat_tables(results).combine_chunks()


def _assign_regions(pivots: np.ndarray) -> np.ndarray:
    """Return each cell's region id, grouping adjacent cells to fill half a tile on average.

    The other half is headroom for skewed cells. The average cell size equals the number of cells.
    """
    region_size = TILE_ROWS // (2 * len(pivots))
    regions = np.arange(len(pivots))
    unassigned = np.arange(len(pivots))
    while region_size > 1 and len(unassigned):
        by_distance = unassigned[
            np.argsort(
                np.linalg.norm(pivots[unassigned] - pivots[unassigned[-1]], axis=1)
            )
        ]
        region_cells = by_distance[:region_size]
        unassigned = by_distance[region_size:]
        regions[region_cells] = region_cells[0]
    return regions


def _refine_pivots(df: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """Run one k-means iteration over all rows and return the centroids of the non-empty cells."""
    pivots_bc = df.sparkSession.sparkContext.broadcast(pivots)

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        totals = np.zeros((len(pivots_bc.value), 1 + pivots_bc.value.shape[1]))
        for vectors in (list_array_to_matrix(batch["features"]) for batch in batches):
            np.add.at(
                totals,
                _assign_cells(vectors, pivots_bc.value),
                np.insert(vectors, 0, 1, axis=1),
            )
        return {0: totals.ravel()}

    totals = sum_over_partitions(df.select("features"), sum_by_cell)[0].reshape(
        len(pivots), -1
    )
    pivots_bc.destroy()
    totals = totals[totals[:, 0] > 0]
    # Round to float32 to mask differences in summation order, so reruns produce the same cells.
    return (totals[:, 1:] / totals[:, :1]).astype(np.float32).astype(np.float64)


def _with_cell_assignment(df: DataFrame, cells: Broadcast) -> DataFrame:
    """Add each row's ``cell`` and distance to its pivot (``from_pivot``), then materialize."""

    @F.arrow_udf("cell int, from_pivot double")
    def assign_cell(features: pa.Array) -> pa.Array:
        vectors = list_array_to_matrix(features)
        pivots = cells.value[0]
        cell_ids = _assign_cells(vectors, pivots)
        distances = np.linalg.norm(vectors - pivots[cell_ids], axis=1)
        return pa.StructArray.from_arrays([cell_ids, distances], ["cell", "from_pivot"])

    return materialize(
        df.withColumn("_home", assign_cell("features")).select(*df.columns, "_home.*")
    )


def build_index(df: DataFrame) -> CellIndex:
    """Partition ``(neighbor_id, features)`` rows into cells, preserving any other columns.

    Pivots only affect how the work is partitioned, not the results of an exact search.
    """
    df, metrics = materialize_with_metrics(df, size=F.count("*"))
    if not metrics["size"]:
        return CellIndex(df.withColumn("cell", F.lit(0)), np.empty((0, 0)), np.empty(0))
    n_cells = math.isqrt(metrics["size"])
    sample_key = F.xxhash64("neighbor_id") / 2.0**64 + 0.5
    sample = df.where(sample_key <= (2 * n_cells + 64) / metrics["size"]).orderBy(
        sample_key, "neighbor_id"
    )
    pivots = list_array_to_matrix(
        sample.limit(n_cells).select("features").toArrow()["features"]
    )
    for _ in range(_PIVOT_REFINEMENTS):
        pivots = _refine_pivots(df, pivots)
    assigned = _with_cell_assignment(
        df, df.sparkSession.sparkContext.broadcast((pivots,))
    )
    cells, max_distances = (
        assigned.groupBy("cell").agg(F.max("from_pivot")).toArrow().columns
    )
    radii = np.zeros(len(pivots))
    radii[np.asarray(cells)] = max_distances
    return CellIndex(assigned.drop("from_pivot"), pivots, radii)


def _plan_extra_probes(
    queries: DataFrame,
    primary_neighbors: DataFrame,
    cells: Broadcast,
    k: int,
    reach: float,
) -> DataFrame:
    """Return ``(query_id, features, bound, cells)``, listing cells that may hold closer rows."""

    @F.arrow_udf("array<int>")
    def find_probe_cells(
        features: pa.Array, primary_cells: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        query_arrays = (
            list_array_to_matrix(features),
            np.asarray(primary_cells),
            np.asarray(bounds),
        )
        return pa.array(
            _find_candidate_cells(*query_arrays, reach, *cells.value),
            pa.list_(pa.int32()),
        )

    bounds = primary_neighbors.where(F.col("place") == k).select("query_id", "distance")
    bound = F.coalesce("distance", F.lit(math.inf))
    probes = queries.join(bounds, "query_id", "left").select(
        "query_id",
        "features",
        bound.alias("bound"),
        find_probe_cells("features", "cell", bound).alias("cells"),
    )
    return materialize(probes)


def _split_probes_by_region(probes: DataFrame, regions: Column) -> DataFrame:
    """Explode to one row per query and ``region``, keeping only that region's ``cells``."""
    probed_regions = F.array_distinct(F.transform("cells", lambda cell: regions[cell]))
    region_cells = F.filter("cells", lambda cell: regions[cell] == F.col("region"))
    return probes.withColumn("region", F.explode(probed_regions)).withColumn(
        "cells", region_cells
    )


def _search_index(
    queries: DataFrame, index_rows: DataFrame, cells: Broadcast, k: int, reach: float
) -> DataFrame:
    """Search each query's primary cell, then the other cells within the resulting bound."""

    def run_probes(
        probes: DataFrame, members: DataFrame, key: str, search_fn: Callable
    ) -> DataFrame:
        ids = ("query_id", "neighbor_id")
        search_tile = functools.partial(search_fn, k=k)
        return apply_to_tiles(
            probes, members, key, ids, TILE_ROWS, search_tile, _NEIGHBORS
        )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["query_id"], ["distance", "neighbor_id"], k)

    primary_neighbors = materialize(
        select_nearest(run_probes(queries, index_rows, "cell", _search_tile))
    )
    regions = literal_array(_assign_regions(cells.value[0]).tolist(), "int")
    probes = _split_probes_by_region(
        _plan_extra_probes(queries, primary_neighbors, cells, k, reach), regions
    )
    members = index_rows.withColumn("region", regions[F.col("cell")])
    extra_neighbors = run_probes(probes, members, "region", _search_region)
    return select_nearest(primary_neighbors.drop("place").unionByName(extra_neighbors))


def _with_digest(vectors: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and ``features``, plus a 128-bit hash that identifies duplicate vectors."""
    hash_cols = (F.xxhash64(F.lit(name), "features").alias(name) for name in _DIGEST)
    return vectors.select(*columns, "features", *hash_cols)


def _split_frequent_duplicates(
    vectors: DataFrame, max_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose vector is known to occur at most ``max_count`` times, and the rest.

    Duplicates are counted by digest to avoid shuffling vectors. If there are too many frequent
    digests to broadcast, all rows are returned in the second DataFrame.
    """
    counts = vectors.groupBy(*_DIGEST).count().where(F.col("count") > max_count)
    frequent_digests, metrics = materialize_with_metrics(
        counts.select(*_DIGEST), size=F.count("*")
    )
    if metrics["size"] > BROADCAST_DIGESTS:
        return vectors.limit(0), vectors
    frequent_digests = F.broadcast(frequent_digests)
    join_keys = list(_DIGEST)
    return vectors.join(frequent_digests, join_keys, "anti"), vectors.join(
        frequent_digests, join_keys, "semi"
    )


def search(
    queries: DataFrame, index: CellIndex, k: int, reach: float = 1.0
) -> DataFrame:
    """Return ``(query_id, neighbor_id, distance, place)`` for each query's ``k`` nearest rows.

    ``queries`` has columns ``(query_id, features)`` and is read several times. Distances are
    Euclidean and rounded to ``DECIMALS``; ties are broken by the lower id. The search is exact at
    the default ``reach``. A lower value probes fewer cells and may miss some true neighbours, but
    still returns ``k`` rows per query.
    """
    spark = queries.sparkSession
    if not len(index.pivots):
        return create_local_df(spark, [], f"{_NEIGHBORS}, place int")
    cells = spark.sparkContext.broadcast((index.pivots, index.radii))
    # Among duplicate index vectors, only the k lowest ids can appear in a result.
    infrequent_rows, frequent_rows = _split_frequent_duplicates(
        _with_digest(index.rows, "neighbor_id", "cell"), k
    )
    pruned_rows = infrequent_rows.unionByName(
        top_k(frequent_rows, _DIGEST, ["neighbor_id"], k).drop("place")
    )
    members = materialize(pruned_rows.select("neighbor_id", "features", "cell"))

    # Search once per distinct query vector, then join the results back to all queries.
    queries = _with_digest(queries, "query_id")
    unique_queries, duplicate_queries = _split_frequent_duplicates(queries, 1)
    deduplicated = _with_cell_assignment(
        unique_queries.unionByName(
            first_per_key(duplicate_queries, _DIGEST, ["query_id"])
        ),
        cells,
    )
    neighbors = _search_index(deduplicated.drop(*_DIGEST), members, cells, k, reach)
    neighbors_by_digest = (
        neighbors.groupBy("query_id")
        .agg(
            F.collect_list(F.struct("neighbor_id", "distance", "place")).alias(
                "nearest"
            )
        )
        .join(deduplicated, "query_id")
        .select(*_DIGEST, "nearest")
    )
    joined = join_lookup(
        queries.drop("features"), neighbors_by_digest, _DIGEST, "inner"
    )
    return joined.select("query_id", F.inline("nearest"))


def nearest_neighbors(
    queries: DataFrame, index_rows: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    """Build a single-use index from ``index_rows`` and :func:`search` it."""
    return search(queries, build_index(index_rows), k, reach)


def select_exemplars(neighbors: DataFrame) -> DataFrame:
    """Return each query's ``nearest_id`` and the ``exemplar_id`` chosen by a k-NN majority vote.

    Each neighbour is its own class, so the vote always ties and resolves to the lowest id.
    """
    return neighbors.groupBy("query_id").agg(
        F.min_by("neighbor_id", "place").alias("nearest_id"),
        F.min("neighbor_id").alias("exemplar_id"),
    )
