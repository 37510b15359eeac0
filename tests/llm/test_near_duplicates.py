"""Tests for MinHash near-deduplication against exact all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from aerowake.llm.minhash import MinHash
from aerowake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from aerowake.llm.stars import star_components
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    normalize_rows,
    random_text,
    table,
    tokenize,
)


def shingles(text):
    words = tokenize(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_near_duplicates(rows):
    doc_shingles = [(row[0], shingles(row[1])) for row in rows]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in doc_shingles
            if shingle_set and doc_id is not None
        ],
        2,
    )
    roots = find_component_roots(
        [
            (id_a, id_b)
            for (id_a, a), (id_b, b) in pairs
            if 4 * len(a & b) >= 3 * len(a | b)
        ]
    )
    return normalize_rows(
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    )


def assign_shuffled_ids(texts):
    return list(zip(random.Random(0).sample(range(len(texts)), len(texts)), texts))


def mutate_text(text, seed, num_edits):
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_reference_for_edge_cases_chains_and_threshold_pairs(spark):
    words = random_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    threshold_pairs = [
        " ".join(random_text(n, 104).split()[:k])
        for n in range(2, 42)
        for k in (104, 79 - n % 2)
    ]
    rows = (
        assign_shuffled_ids(
            chain + threshold_pairs + ["a b", "A  b", "a b c", "É é", "é é"]
        )
        + EDGE_CASE_DOCUMENTS
    )
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert normalize_rows(groups_df.collect()) == reference_near_duplicates(rows)


def test_splitting_skewed_buckets_into_blocks_preserves_groups(spark, nothing_is_small):
    passage = random_text(1, 60)
    original = random_text(2, 150)
    boilerplate = [f"{passage} {random_text(100 + n, 3 + n % 40)}" for n in range(150)]
    near_duplicate_pairs = [
        f"{passage} {random_text(300 + n // 2, 22)} end{n}" for n in range(20)
    ]
    mutated_texts = [mutate_text(original, n, 1 + n % 6) for n in range(150)]
    rows = assign_shuffled_ids(
        boilerplate + near_duplicate_pairs + mutated_texts + [random_text(3, 30)] * 200
    )
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), block_size=8)
    assert normalize_rows(groups_df.collect()) == reference_near_duplicates(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [-908, 900, 901, 902, 903, 905, 906, 907, 909, 910, None, None]
    assert (
        sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark)).collect() == []


def test_star_contraction_handles_paths_hubs_and_self_loops(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (7, 7),
    ]
    components = star_components(
        table(spark, "a long, b long", edges + edges[:5])
    ).collect()
    assert sorted(components) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )


@pytest.mark.parametrize("words", [24, 3004])
def test_signature_agreement_estimates_jaccard_similarity(words):
    minhash = MinHash()
    prefix_length = (words - 4) * 3 // 4 + 4
    texts = [
        " ".join(random_text(n, words).split()[:k])
        for n in range(60)
        for k in (words, prefix_length)
    ]
    signatures = minhash.signatures(
        minhash.shingle_sets([text.encode() for text in texts])
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.015)
    assert agreement.std() < 1.3 * np.sqrt(0.75 * 0.25 / signatures.shape[1])
