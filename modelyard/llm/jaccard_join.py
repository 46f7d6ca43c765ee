"""Near-duplicate clustering by exact Jaccard similarity of word shingles.

1. Count shingles across the corpus and sort each set by ascending frequency (``shingles``). Most
   documents are pruned here because none of their prefix shingles occurs in another document.
2. Collapse documents with the same set size and shared shingles (a *profile*) into one
   representative, since they are equally similar to every other document. This covers exact
   duplicates and pages generated from the same template.
3. Batch the representatives into size-bounded *packs*, co-locating likely near-duplicates, and
   self-join the packs on their prefix shingles. A thousand near-duplicates then produce a few pack
   pairs instead of half a million document pairs, and hot shingles are salted across several tasks.
   Pack assignment affects only performance, never the result.
4. Filter and verify each pack pair in a single task (``prefix_filter``). Each document pair belongs
   to exactly one pack pair, so it is verified only once.
5. Compute the connected components of the resulting edges (``components``).
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import quoted
from modelyard.llm.components import (
    EDGE_SUMMARY_SCHEMA,
    EdgeAccumulator,
    aggregate_edge_summaries,
)
from modelyard.llm.frames import deduplicate_by_id, stored, temp_column_name
from modelyard.llm.prefix_filter import TokenSets, find_similar_pairs
from modelyard.llm.shingles import BLOCK_BYTES, build_frequency_ordered_sets
from modelyard.operators.joins import join_lookup
from modelyard.runtime import materialize

PACK_DOCUMENTS = 256
# A document with more shared shingles than this uses proportionally more slots in its pack.
_TOKENS_PER_PLACE = 256
# A prefix shingle found in more packs than this is joined in tiles of about this many per side.
PACKS_PER_TILE = 256


def _build_packs(profiles: DataFrame, pack_documents: int) -> DataFrame:
    """Group profiles into one row per pack, hash-partitioning oversized families into several."""
    slots = F.greatest(F.lit(1), F.col("n_shared") / _TOKENS_PER_PLACE)
    splits = profiles.groupBy("family").agg(
        F.ceil(F.sum(slots) / pack_documents).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return (
        join_lookup(profiles, splits.where("parts > 1"), ["family"])
        .groupBy("family", bucket)
        .agg(
            F.min("id").alias("pack"),
            F.collect_list(F.struct("id", "copies", "size", "tokens")).alias("members"),
        )
        .select("pack", "members")
    )


def _tile_self_join(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a salted self-join of stored postings on ``(token, row, column)``.

    Each pair of packs sharing a token lands in exactly one of that token's tiles. Tile size does
    not grow with token frequency, which prevents skew.
    """
    splits = postings.groupBy("token").agg(
        F.ceil(F.count("*") / PACKS_PER_TILE).alias("parts")
    )
    with_splits = join_lookup(postings, splits.where("parts > 1"), ["token"]).fillna(
        {"parts": 1}
    )
    salt = F.pmod(F.xxhash64("pack"), "parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (
        with_splits.withColumns({"row": salt, "column": all_salts}),
        with_splits.withColumns({"row": all_salts, "column": salt}),
    )


def _find_candidate_pack_pairs(packs: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pack pairs that share a prefix shingle and pass the length and positional filters.

    Two sets can overlap only from their first common shingle onwards. That shingle's position
    therefore gives an upper bound, ``reach``, on the size of the other set.
    """
    num, denom = threshold.as_integer_ratio()
    prefix_len = f"size * {denom - num} div {denom} + 1 - (size - size(tokens))"
    postings = (
        packs.select("pack", F.inline("members"))
        .selectExpr(
            "pack",
            "size",
            "size(tokens) AS shared",
            f"posexplode(slice(tokens, 1, int({prefix_len})))",
        )
        .groupBy(F.col("col").alias("token"), "pack")
        .agg(
            F.min("size").alias("smallest"),
            F.expr(f"max((shared - pos) * {num + denom}L div {num} - size)").alias(
                "reach"
            ),
        )
    )
    left, right = _tile_self_join(stored(postings))
    return (
        left.alias("a")
        .join(right.alias("b").hint("merge"), ["token", "row", "column"])
        .where("a.pack < b.pack AND a.smallest <= b.reach AND b.smallest <= a.reach")
        .selectExpr("a.pack AS pack", "b.pack AS other")
        .distinct()
    )


def _compute_edge_summaries(packs: DataFrame, threshold: Fraction) -> DataFrame:
    def compare_packs(left: pa.ListScalar, right: pa.ListScalar) -> pa.RecordBatch:
        members = (
            pa.concat_arrays([left.values, right.values])
            if right.is_valid
            else left.values
        )
        ids, copies, sizes, tokens = members.flatten()
        lengths = tokens.value_lengths().to_numpy()
        token_sets = TokenSets(sizes.to_numpy(), lengths, tokens.flatten().to_numpy())
        edges = EdgeAccumulator(ids.to_numpy(), copies.to_numpy())
        edges.add(
            *find_similar_pairs(
                token_sets, len(left) if right.is_valid else 0, threshold
            )
        )
        return edges.summary()

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.concat_batches(
                [compare_packs(*pair) for pair in zip(*batch.columns)]
            )

    inter_pack = (
        _find_candidate_pack_pairs(packs, threshold)
        .join(packs, "pack")
        .join(packs.toDF("other", "others"), "other")
        .select("members", "others")
    )
    intra_pack = packs.where(F.size("members") > 1).select("members")
    return inter_pack.unionByName(intra_pack, allowMissingColumns=True).mapInArrow(
        verify_pairs, EDGE_SUMMARY_SCHEMA
    )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    pack_documents: int = PACK_DOCUMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows, linking pairs with Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and only A-Z are lowercased. A document's shingle set is the
    distinct ``width``-word n-grams of its full text, compared by hash. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``n_links``
    (the number of directly linked documents, including exact duplicates).

    A text shorter than ``width`` words is a single shingle. Null, empty and blank texts have no
    shingles and never match. Rows with a null id are dropped, and duplicate ids are resolved by
    keeping the greatest text. Empty input gives empty output; other columns are ignored.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    shingle_sets = stored(
        build_frequency_ordered_sets(texts, width, min_jaccard, block_bytes)
    )
    candidates = shingle_sets.where("profile IS NOT NULL")
    profiles = stored(
        candidates.groupBy("profile", "family", F.col("n_shingles").alias("size"))
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.any_value("tokens").alias("tokens"),
        )
        .withColumn("n_shared", F.size("tokens").cast("long"))
    )
    packs = materialize(_build_packs(profiles, pack_documents))
    components = aggregate_edge_summaries(
        stored(_compute_edge_summaries(packs, min_jaccard))
    )

    # For two documents with the same profile, the intersection is exactly its shared shingles.
    union_size = 2 * F.col("size") - F.col("n_shared")
    similar = (
        F.col("n_shared") * min_jaccard.denominator
        >= union_size * min_jaccard.numerator
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.when(
        similar, F.col("copies") - 1
    ).otherwise(0)
    clusters = profiles.join(components, "id", "left").select(
        "profile",
        F.coalesce("component_id", "id").alias("component_id"),
        n_links.alias("n_links"),
    )
    return (
        join_lookup(candidates, clusters.where("n_links > 0"), ["profile"])
        .unionByName(shingle_sets.where("profile IS NULL"), allowMissingColumns=True)
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_jaccard` cluster.

    All columns are preserved and rows with a null id pass through. Duplicate ids are resolved by
    keeping the greatest text.
    """
    deduped = deduplicate_by_id(docs, "doc_id", "text")
    flag_col = temp_column_name()
    clusters = cluster_by_jaccard(deduped, threshold, width)
    to_drop = clusters.where("doc_id != component_id").select(
        "doc_id", F.lit(True).alias(flag_col)
    )
    retained = join_lookup(deduped, to_drop, ["doc_id"]).where(F.col(flag_col).isNull())
    return retained.select(*map(quoted, docs.columns)).union(
        docs.where("doc_id IS NULL")
    )
