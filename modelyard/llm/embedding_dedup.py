"""Exact near-duplicate detection for embeddings, using int8 dot products with error bounds.

A unit vector ``u`` is stored as ``scale * codes + e`` with int8 codes and a known ``|e|``. By the
Cauchy-Schwarz inequality the dot product of two quantised vectors is within ``|e| + |f| + |e||f|``
of their cosine similarity. Only pairs that could reach the threshold within that margin are
recomputed in double precision, so there are no false negatives or false positives.

Identical vectors are deduplicated first, and each label is then hash-partitioned into tiles. A task
compares a tile with itself or with one other tile, so a label of any size is distributed across the
cluster. Only int8 codes are replicated for each tile pair; full vectors are shuffled to a pair only
if they are candidates for a match. Exact search is still quadratic in the number of distinct
vectors per label, so labels (such as cluster ids) act as blocking keys that limit the cost.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.arrays import list_array_to_matrix
from modelyard.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAccumulator,
    aggregate_edge_summaries,
)
from modelyard.llm.frames import deduplicate_by_id, stored
from modelyard.operators.joins import join_lookup
from modelyard.runtime import arrow_schema

TILE_ROWS = 8192
TILE_VALUES = 1 << 21
_MATMUL_BLOCK_ROWS = 256
_RECOMPUTE_BATCH_VALUES = 1 << 21
# Well above the combined rounding error of the scaled product, error norms and exact cosine.
_ROUNDING_TOLERANCE = 1e-5

# ``family`` identifies the vectors that share a label and dimension, using their minimum id.
_QUANTISED_TILE_SCHEMA = """family long, n_tiles long, tile long,
    ids binary, codes binary, scales binary, errors binary"""
_CANDIDATES_SCHEMA = "family long, low long, high long, tile long, id long"


class QuantisedVectors(NamedTuple):
    """Unit vectors as int8 codes, with per-vector scales and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def _rescale_embeddings(table: pa.Table) -> np.ndarray:
    """Scale each embedding by a power of two, preserving cosines and avoiding overflow."""
    vectors = list_array_to_matrix(table["embedding"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise non-zero vectors to unit length and quantise them to int8."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return QuantisedVectors(
        codes, scales[:, 0], np.linalg.norm(unit_vectors - scales * codes, axis=1)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs that include every pair whose cosine reaches ``threshold``."""
    # BLAS has no integer matmul, but floats represent these integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right.codes.T.astype(dtype)
    scales = right.scales.astype(dtype)
    error_factors = 1 + right.errors
    cutoff = threshold - _ROUNDING_TOLERANCE
    for start in range(0, len(left.codes), _MATMUL_BLOCK_ROWS):
        block = slice(start, start + _MATMUL_BLOCK_ROWS)
        products = left.codes[block].astype(dtype) @ right_codes
        products *= scales
        products *= left.scales[block, None].astype(dtype)
        # Prune most pairs with the block's maximum error margin, then apply per-pair margins.
        max_margin = (1 + left.errors[block].max()) * error_factors.max() - 1
        i, j = np.divmod(
            np.flatnonzero(products >= dtype(cutoff - max_margin)), len(error_factors)
        )
        is_candidate = (
            products[i, j] + (1 + left.errors[i + start]) * error_factors[j] - 1
            >= cutoff
        )
        yield i[is_candidate] + start, j[is_candidate]


def _compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """Return the edge summary for matches within one tile or between two tiles."""
    table = table.sort_by("tile")
    tile_ids = table["tile"].to_numpy()
    vectors = _rescale_embeddings(table)
    squared_norms = (vectors * vectors).sum(axis=1)
    quantised = quantise(vectors)
    right_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
    left = QuantisedVectors(*(array[: right_start or None] for array in quantised))
    right = QuantisedVectors(*(array[right_start:] for array in quantised))

    edges = EdgeAccumulator(table["id"].to_numpy(), table["copies"].to_numpy())
    batch_size = max(1, _RECOMPUTE_BATCH_VALUES // vectors.shape[1])
    for left_idx, right_idx in find_candidate_pairs(left, right, threshold):
        pairs = np.stack([left_idx, right_idx + right_start])[
            :, left_idx < right_idx + right_start
        ]
        for i, j in np.split(
            pairs, range(batch_size, pairs.shape[1], batch_size), axis=1
        ):
            cosines = (vectors[i] * vectors[j]).sum(axis=1) / np.sqrt(
                squared_norms[i] * squared_norms[j]
            )
            edges.add(i[cosines >= threshold], j[cosines >= threshold])
    return pa.Table.from_batches([edges.summary()])


def _assign_tiles(distinct_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each vector a ``family``, that family's ``n_tiles`` and a hash-based ``tile``."""
    capacity = F.least(
        F.lit(tile_rows), F.greatest(F.lit(1), TILE_VALUES / F.col("length"))
    )
    with_length_df = distinct_df.withColumn("length", F.size("embedding"))
    tile_counts_df = with_length_df.groupBy("label", "length").agg(
        F.min("id").alias("family"), F.ceil(F.count("*") / capacity).alias("n_tiles")
    )
    tile = F.pmod(F.xxhash64("id"), F.col("n_tiles")).alias("tile")
    joined_df = join_lookup(with_length_df, tile_counts_df, ["label", "length"])
    return joined_df.select("family", "n_tiles", tile, "id", "copies", "embedding")


def _decode_tile(tile: dict) -> tuple[np.ndarray, QuantisedVectors]:
    """Deserialise the ids and quantised vectors of a ``_QUANTISED_TILE_SCHEMA`` row."""
    ids = np.frombuffer(tile["ids"], np.int64)
    codes = np.frombuffer(tile["codes"], np.int8).reshape(len(ids), -1)
    return ids, QuantisedVectors(
        codes, np.frombuffer(tile["scales"]), np.frombuffer(tile["errors"])
    )


def _find_cross_tile_candidates(tiled_df: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair in a family, find the vectors that may have a match in the other tile.

    Returns vectors rather than pairs, so a tile pair never produces more rows than it contains.
    """
    tile_schema = arrow_schema(_QUANTISED_TILE_SCHEMA)
    candidate_schema = arrow_schema(_CANDIDATES_SCHEMA)

    def encode_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        arrays = (table["id"].to_numpy(), *quantise(_rescale_embeddings(table)))
        values = [
            *(scalar.as_py() for scalar in key),
            *(array.tobytes() for array in arrays),
        ]
        return pa.table([[value] for value in values], schema=tile_schema)

    def select_candidates(key: tuple[pa.Scalar, ...], tiles: pa.Table) -> pa.Table:
        if len(tiles) < 2:
            return candidate_schema.empty_table()
        (left_ids, left), (right_ids, right) = map(_decode_tile, tiles.to_pylist())
        is_candidate = np.zeros(len(left_ids) + len(right_ids), bool)
        for i, j in find_candidate_pairs(left, right, threshold):
            is_candidate[i] = is_candidate[j + len(left_ids)] = True
        ids = np.append(left_ids, right_ids)[is_candidate]
        tile_ids = np.repeat(tiles["tile"].to_numpy(), [len(left_ids), len(right_ids)])[
            is_candidate
        ]
        key_columns = (pa.repeat(scalar, len(ids)) for scalar in key)
        return pa.table([*key_columns, tile_ids, ids], schema=candidate_schema)

    return (
        tiled_df.where("n_tiles > 1")
        .groupBy("family", "n_tiles", "tile")
        .applyInArrow(encode_tile, _QUANTISED_TILE_SCHEMA)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        .where("other != tile")
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(select_candidates, _CANDIDATES_SCHEMA)
    )


def _compute_edge_summaries(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Summarise the edges within each tile and between the candidates of each tile pair."""
    tiled_df = _assign_tiles(distinct_df, tile_rows)
    same_tile_df = tiled_df.withColumns(
        {"low": F.col("tile"), "high": F.col("tile")}
    ).drop("n_tiles")
    cross_tile_df = _find_cross_tile_candidates(tiled_df, threshold).join(
        distinct_df.select("id", "copies", "embedding"), "id"
    )
    tile_pairs = same_tile_df.unionByName(cross_tile_df).groupBy(
        "family", "low", "high"
    )
    return tile_pairs.applyInArrow(
        lambda table: _compare_tiles(table, threshold), EDGE_SUMMARY_SCHEMA
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.93, *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows within each label by cosine similarity.

    Returns ``vec_id``, ``n_links`` (the number of other vectors it matches directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the vector
    has that id).

    Two vectors match if their cosine is at least ``threshold``. Identical vectors always match, and
    vectors of different dimensions never do. A row has no matches if its label is null, or if its
    vector is null, empty, all zeros, or contains a null, NaN or infinite value. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the greatest vector. Empty input
    gives empty output; other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    selected_df = vectors_df.select(F.col("vec_id").cast("long"), "embedding", "label")
    deduplicated_df = deduplicate_by_id(selected_df, "vec_id", "embedding", "label")
    is_valid = (
        F.col("label").isNotNull()
        & F.forall(
            "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
        )
        & F.exists("embedding", lambda value: value != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(seed), "label", "embedding") for seed in (1, 2))
    )
    hashed_df = deduplicated_df.withColumn("digest", F.when(is_valid, digest))
    distinct_df = stored(
        hashed_df.where(is_valid)
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    )
    edge_totals_df = aggregate_edge_summaries(
        stored(_compute_edge_summaries(distinct_df, threshold, tile_rows))
    )
    components_df = distinct_df.join(edge_totals_df, "id", "left").select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    component_id = F.coalesce("component_id", "vec_id")
    # Replace null digests with unique, non-matching join keys to avoid skewing one partition.
    join_key = F.coalesce("digest", F.struct(F.col("vec_id") + 0, F.col("vec_id") + 0))
    members_df = hashed_df.select("vec_id", join_key.alias("digest"))
    return join_lookup(
        members_df, components_df.where("n_links > 0"), ["digest"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
