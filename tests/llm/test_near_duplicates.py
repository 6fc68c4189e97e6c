"""Tests for similarity sketches, connected components and near-duplicate groups against brute-force comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from modelmill.llm.components import connected_components
from modelmill.llm.crowded_buckets import find_cross_component_edges
from modelmill.llm.near_duplicates import find_near_duplicate_groups
from modelmill.llm.sketches import (
    EMPTY_BIN,
    compute_lsh_band_keys,
    compute_similarity_sketches,
)
from modelmill.scratch import ScratchSpace
from modelmill.session import create_local_df
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    to_sorted_tuples,
    words_of,
)


def extract_shingles(text):
    words = words_of(ascii_lower(text))
    return set(zip(*(words[offset:] for offset in range(min(5, len(words))))))


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _find_similar_pairs(shingle_sets):
    for (left, left_shingles), (right, right_shingles) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        intersection_size = len(left_shingles & right_shingles)
        if intersection_size and 100 * intersection_size >= 75 * (
            len(left_shingles) + len(right_shingles) - intersection_size
        ):
            yield left, right


def brute_force_duplicate_groups(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [extract_shingles(text) for _, text in rows]
    roots = find_connected_components(
        range(len(rows)), _find_similar_pairs(shingle_sets)
    )
    component_ids = [rows[roots[i]][0] for i in range(len(rows))]
    return [
        (doc_id, len(shingles), component_id, component_id == doc_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_across_set_sizes(union):
    trials = 300
    elements = np.random.default_rng(union).integers(
        1 << 63, size=(300, union), dtype=np.uint64
    )
    superset_sketches, subset_sketches = (
        compute_similarity_sketches(
            elements[:, :size].ravel(), size * np.arange(trials + 1), 128
        )
        for size in (union, union * 3 // 4)
    )
    jaccard_estimates = (superset_sketches == subset_sketches).mean(axis=1)
    assert (
        EMPTY_BIN not in subset_sketches
        and (
            compute_lsh_band_keys(superset_sketches, 32)
            == compute_lsh_band_keys(subset_sketches, 32)
        )
        .any(axis=1)
        .all()
    )
    assert jaccard_estimates.mean() == pytest.approx(
        0.75, abs=0.01
    ) and jaccard_estimates.std() < 1.15 * np.sqrt(0.75 * 0.25 / 128)


def test_singleton_set_fills_all_bins_and_empty_set_fills_none():
    empty_sketch, singleton_sketch = compute_similarity_sketches(
        np.array([7], np.uint64), np.array([0, 0, 1]), 128
    )
    assert set(empty_sketch) == {EMPTY_BIN} and EMPTY_BIN not in singleton_sketch


@pytest.mark.usefixtures("every_group_is_hot")
def test_connected_components_label_chains_cycles_and_hubs_with_min_node(spark):
    chain = random.Random(0).sample(range(12), 12)
    hub_edges = [(500, leaf) for leaf in range(100, 400)]
    edges = [
        *itertools.pairwise(chain),
        (20, 21),
        (21, 22),
        (22, 20),
        (21, 20),
        *hub_edges,
    ]
    with ScratchSpace(spark, "test") as scratch:
        components_df = connected_components(
            create_local_df(spark, [*edges, (30, 30), (31, None)], "a long, b long"),
            scratch,
        )
        assert dict(components_df.collect()) == find_connected_components(
            itertools.chain(*edges), edges
        )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(1)
    article = generate_text("article", 120)
    passage = generate_text("passage", 70)
    sliding_window_words = generate_text("walk", 99).split()
    texts = [
        replace_words(article, *rng.sample(range(120), rng.randrange(5)))
        for _ in range(120)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randrange(8, 40))}" for seed in range(120)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 60]) for start in range(0, 36, 6)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    texts += ["Two words", "two\nWORDS", "words two", "É", "é"]
    rows = [*zip(rng.sample(range(1000), len(texts)), texts), *make_edge_case_rows()]
    actual = (
        find_near_duplicate_groups(documents(spark, rows)).drop("version").collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_duplicate_groups(rows)
    )
    component_by_text = {
        text: row.component_id
        for doc_id, text in rows
        for row in actual
        if row.doc_id == doc_id
    }
    assert (
        component_by_text["a b c d e f g"] == component_by_text["a b c d e f g h"]
        and component_by_text["É"] != component_by_text["é"]
    )


def test_splitting_bucket_into_many_tiles_preserves_components(spark):
    rng = random.Random(2)
    shingle_sets = [set(rng.sample(range(28), 21)) for _ in range(40)]
    expected = find_connected_components(range(40), _find_similar_pairs(shingle_sets))
    assert 5 < len(set(expected.values())) < 35
    shingles_df = create_local_df(
        spark, enumerate(map(sorted, shingle_sets)), "node long, shingles array<long>"
    )
    members_df = shingles_df.selectExpr(
        "0L AS bucket", "node", "21L AS size", "node AS component"
    )
    with ScratchSpace(spark, "test") as scratch:
        edges = find_cross_component_edges(
            members_df, shingles_df, Fraction(3, 4), scratch, slice_weight=2000
        ).collect()
    assert find_connected_components(range(40), edges) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
