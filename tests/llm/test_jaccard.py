import random

import numpy as np

from tableaudit.llm import jaccard
from tableaudit.llm.jaccard import (
    MAX_MATCHES,
    choose_required_matches,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, THUE_MORSE, prose


def make_near_duplicate_texts() -> dict[int, str]:
    """Generate texts by successive small edits over a tiny vocabulary, so many pairs are at or near the threshold."""
    rng, texts = random.Random(0), []
    for cluster in range(40):
        words = prose(cluster, 1 + cluster, vocabulary=9).split()
        for _ in range(10):
            texts.append(
                " ".join(words).upper() if rng.random() < 0.2 else " ".join(words)
            )
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = prose(
                len(texts), rng.randrange(2), vocabulary=12
            ).split()
    return dict(zip(rng.sample(range(10_000), len(texts)), texts))


def test_components_match_brute_force_around_the_threshold(documents):
    texts = make_near_duplicate_texts()
    labels = brute_force.connected_components(
        texts, brute_force.similar(texts, 2, "0.8")
    )
    assert_rows(
        find_similarity_components(documents(texts), 2, 0.8),
        "doc_id, component_id",
        *labels.items(),
    )


def test_pairs_and_duplicates_cover_all_similarity_edges(documents):
    texts = make_near_duplicate_texts()
    pairs, duplicates = find_similar_pairs(documents(texts), 3, 0.5)
    canonical_ids = {doc_id: doc_id for doc_id in texts} | dict(duplicates.collect())
    expected = {
        (canonical_ids[a], canonical_ids[b])
        for a, b in brute_force.similar(texts, 3, "0.5")
    }
    assert all(
        brute_force.shingles(texts[a], 3) == brute_force.shingles(texts[b], 3)
        for a, b in canonical_ids.items()
    )
    assert_rows(
        pairs,
        "doc_id, other_id",
        *{(max(pair), min(pair)) for pair in expected if pair[0] != pair[1]},
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    documents, monkeypatch
):
    comparison_counts = []
    original_verified = jaccard._PrefixJoin.verified
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "verified",
        lambda join, pairs: comparison_counts.append(pairs.count())
        or original_verified(join, pairs),
    )

    def make_variant(doc_id: int) -> str:
        """Return the base text with one to five words replaced.

        The base text is not in the corpus, and the most heavily edited variants do not match each other directly.
        """
        positions = random.Random(doc_id).sample(range(300), 1 + doc_id % 5)
        return " ".join(
            f"edit{doc_id}" if pos in positions else word
            for pos, word in enumerate(prose(0, 300).split())
        )

    texts = {doc_id: make_variant(doc_id) for doc_id in range(600)}
    assert_rows(
        find_similarity_components(documents(texts)).select("component_id").distinct(),
        "component_id",
        (0,),
    )
    assert sum(comparison_counts) <= 5 * len(texts)


def test_duplicate_rows_are_joined_once_and_preserved_in_output(table):
    rows = [(1, prose(0, 100))] * 30 + [(2, f"{prose(0, 100)} more")] * 30
    docs = table("doc_id bigint, text string", *rows)
    assert_rows(find_similar_pairs(docs).pairs, "doc_id, other_id", (2, 1))
    assert_rows(
        find_similarity_components(docs),
        "doc_id, component_id",
        *((doc_id, 1) for doc_id, _ in rows),
    )


def test_prefix_extends_over_rare_shingles_but_stops_before_frequent_ones():
    all_rare = [2] * 100
    rare_then_frequent = [2] * 22 + [10_000] * 78
    offsets = np.array([0, 100, 200, 200, 202])
    min_overlaps = np.array([80, 80, 5, 2])
    matches = choose_required_matches(
        np.array([*all_rare, *rare_then_frequent, 2, 2]), offsets, min_overlaps
    )
    assert matches.tolist() == [MAX_MATCHES, 2, 0, 1]


def test_polynomial_hash_collision_does_not_merge_components(documents):
    assert_rows(
        find_similarity_components(documents(dict(enumerate(THUE_MORSE)))),
        "doc_id, component_id",
        (0, 0),
        (1, 1),
    )


def test_texts_sharing_an_id_are_deduplicated_independently(table):
    expected = [
        (1, prose(0, 100)),
        (1, prose(1, 100)),
        (2, prose(2, 100)),
        (None, prose(0, 100)),
    ]
    docs = table(
        "doc_id bigint, text string",
        *expected,
        expected[0],
        (2, f"{prose(1, 100)} more"),
    )
    assert_rows(drop_near_duplicates(docs), "doc_id, text", *expected)


def test_edge_case_rows_without_words_form_singleton_components(odd_docs, no_docs):
    assert_rows(
        find_similarity_components(odd_docs),
        "doc_id, n_shingles, component_id",
        *(
            (doc_id, len(brute_force.shingles(text, 5)), 4 if doc_id == 5 else doc_id)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ),
    )
    assert find_similarity_components(no_docs).collect() == []
