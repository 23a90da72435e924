"""Tests that the Jaccard join finds the same links and components as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from feeline.llm import jaccard, jobs, signature_tree
from feeline.llm.components import connected_components
from feeline.llm.jaccard import drop_near_duplicates, jaccard_join
from feeline.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from feeline.llm.signature_tree import TreeLevel, find_similar_pairs
from tests.compare import assert_matches_sql
from tests.faults import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted,
    generate_text,
)


def make_edge_case_corpus():
    """Build a shuffled corpus of deduplication edge cases.

    It includes a large near-duplicate cluster, a chain of successive edits, texts of increasing
    length, shared boilerplate and exact duplicates.
    """
    edit_chain = [generate_text(2, 80)]
    for step in range(20):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(generate_text(1, 120), seed, seed % 5)
            for seed in range(90)
        ),
        *edit_chain,
        *(generate_text(3, n_words) for n_words in range(1, 60)),
        *(
            f"{generate_text(4, 60)} {generate_text(seed, seed % 25, 'bb')}"
            for seed in range(60)
        ),
        *[generate_text(5, 30), generate_text(5, 30).upper().replace(" ", "\t\n")] * 20,
    ]
    random.Random(0).shuffle(texts)
    return texts


def cluster_by_brute_force(texts, shingle_size, threshold):
    """Return each text's shingle count, component id and link count by comparing all pairs."""
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap):
            n_links[i] += 1
            n_links[j] += 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids, n_links))


@pytest.mark.parametrize(("size", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_matches_brute_force_with_small_blocks_and_hot_keys(
    spark, as_if_large, size, threshold
):
    texts = make_edge_case_corpus()
    options = {
        "shingle_words": size,
        "threshold": float(threshold),
        "block_shingles": 10_000,
    }
    joined_df = jaccard_join(make_documents_df(spark, texts), **options)
    simulate_executor_loss(spark)
    actual = [
        (row["n_shingles"], row["component_id"], row["n_links"])
        for row in collect_sorted(joined_df)
    ]
    assert actual == cluster_by_brute_force(texts, size, Fraction(threshold))


def test_job_matches_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, input_dir), NEAR_DUPLICATE_GROUPS, input_dir
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            replace_random_words(generate_text(1, 200), seed, 8 if seed < 5 else 1)
            for seed in range(400)
        ],
        [
            f"{generate_text(1, 100)} {generate_text(seed, 70 if seed > 5 else 9, 'bb')}"
            for seed in range(400)
        ],
    ],
    ids=["close copies", "shared passage"],
)
def test_large_candidate_group_avoids_pairwise_block_comparison(
    spark, monkeypatch, texts
):
    visit_counts = []
    original_visits = jaccard._visits

    def spy_on_visits(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard, "_visits", spy_on_visits)
    joined_df = jaccard_join(
        make_documents_df(spark, texts), threshold=0.7, block_shingles=10_000
    )
    actual = [
        (row["n_shingles"], row["component_id"], row["n_links"])
        for row in collect_sorted(joined_df)
    ]
    assert actual == cluster_by_brute_force(texts, 5, Fraction("0.7"))
    assert visit_counts[0] < 2 * len(texts)


def test_signature_tree_prunes_most_pairs(monkeypatch):
    shingle_sets = [np.arange(100) + 1000 * (i // 2) + i % 2 for i in range(512)]
    comparison_counts = []
    original_filter = signature_tree._promising

    def spy_on_filter(left_level, left_indices, *args):
        comparison_counts.append(len(left_indices))
        return original_filter(left_level, left_indices, *args)

    monkeypatch.setattr(signature_tree, "_promising", spy_on_filter)
    batches = find_similar_pairs(TreeLevel.leaves(shingle_sets), None, Fraction(9, 10))
    assert sorted(pair for a, b in batches for pair in zip(a, b)) == [
        (i, i + 1) for i in range(0, 512, 2)
    ]
    assert sum(comparison_counts) < 0.02 * 512 * 511 / 2


def test_connected_components_on_long_paths(spark):
    nodes = random.Random(0).sample(range(40), 40)
    paths = [nodes[:25], nodes[25:]]
    edges_df = spark.createDataFrame(
        [e for path in paths for e in pairwise(path)], "a int, b int"
    )
    expected = {node: min(path) for path in paths for node in path if node != min(path)}
    assert dict(connected_components(edges_df, "a", "b").collect()) == expected


def test_drop_near_duplicates_keeps_one_document_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    texts = [
        replace_random_words(text, 0, 1),
        text,
        text,
        other_text,
        other_text,
        None,
        "",
        text,
        text,
    ]
    docs_df = make_documents_df(spark, texts, [7, 3, 9, 4, 4, 5, 6, None, None])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_sorted(deduplicated_df)] == [
        3,
        4,
        5,
        6,
        None,
        None,
    ]
