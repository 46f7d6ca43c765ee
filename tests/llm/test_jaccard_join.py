"""Tests that the prefix-filtered Jaccard join matches a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import jaccard_join
from modelyard.llm.components import connected_components
from modelyard.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from modelyard.llm.prefix_filter import TokenSets, find_similar_pairs
from tests.llm import brute_force
from tests.llm.samples import edge_case_texts, documents, words
from tests.support import values


def _collect_groups(groups_df):
    return {
        row.doc_id: (row.n_shingles, row.n_links, row.component_id)
        for row in groups_df.collect()
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=8),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
    st.booleans(),
)
def test_similar_pairs_match_brute_force(sets, threshold, cross_pack):
    sizes = np.array([len(token_set) for token_set in sets])
    split_index = len(sets) // 2 * cross_pack
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    assert sorted(
        zip(
            *find_similar_pairs(TokenSets(sizes, sizes, tokens), split_index, threshold)
        )
    ) == [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if (not split_index or a < split_index <= b)
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def _make_near_duplicate_corpus():
    rng = random.Random(2)
    base_words = words(rng, 90)
    sliding_words = words(rng, 200)
    texts = []
    for _ in range(60):
        variant = base_words.copy()
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(len(variant))] = rng.choice(
                ["x", "y", *words(rng, 1)]
            )
        texts.append(variant)
    texts += [sliding_words[start : start + 50] for start in range(0, 150, 4)]
    texts += [
        base_words[:44] + [f"only{n}"] * n_extra
        for n, n_extra in enumerate([1, 1, 5, 5, 5])
    ]
    texts += [words(rng, 30) + base_words[:30] for _ in range(20)]
    texts += [list("abcdefgh"), list("abcdefghi")]
    texts += [["Few", "words"], ["few", "\tWORDS\n"], ["É"], ["é"]]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("threshold", "width", "layout"),
    [
        ("0.8", 5, {}),
        ("0.8", 5, {"pack_documents": 4, "block_bytes": 9000}),
        ("0.5", 2, {}),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, threshold, width, layout):
    texts = _make_near_duplicate_corpus()
    groups_df = cluster_by_jaccard(
        documents(spark, texts), float(threshold), width, **layout
    )
    assert _collect_groups(groups_df) == brute_force.jaccard_groups(
        texts, Fraction(threshold), width
    )


def test_skewed_shingle_is_joined_in_bounded_tiles_without_losing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "PACKS_PER_TILE", 2)
    postings_df = spark.range(60).selectExpr(
        "if(id < 40, 0, id) AS token", "id AS pack"
    )
    join_keys = ["token", "row", "column"]
    left_df, right_df = jaccard_join._tile_self_join(postings_df)
    pair_counts = [
        row["count"]
        for row in left_df.join(right_df, join_keys)
        .groupBy(join_keys)
        .count()
        .collect()
    ]
    assert sum(pair_counts) == 40 * 40 + 20
    assert max(pair_counts) <= 8 * 8

    texts = _make_near_duplicate_corpus()
    groups_df = cluster_by_jaccard(documents(spark, texts), pack_documents=2)
    assert _collect_groups(groups_df) == brute_force.jaccard_groups(texts)


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in itertools.pairwise(chain)]
    edges += [(2000, leaf) for leaf in range(1000, 1500)]
    components_df = connected_components(
        spark.createDataFrame(edges, "id long, leader long")
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 1000) for n in [*range(1001, 1500), 2000]
    ]
    assert values(components_df, "id", "leader") == expected


def test_handles_edge_case_rows(awkward):
    assert _collect_groups(cluster_by_jaccard(awkward)) == brute_force.jaccard_groups(
        edge_case_texts()
    )
    deduped_df = drop_near_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    assert values(deduped_df.selectExpr("nvl(doc_id, 0) AS id"), "id") == [
        0,
        0,
        1,
        3,
        4,
        5,
        6,
        7,
    ]
    assert drop_near_duplicates(awkward.limit(0)).isEmpty()
