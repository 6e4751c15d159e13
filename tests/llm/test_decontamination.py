"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random

import numpy as np
import pytest

from tableaudit.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    REPEATED_TEXT,
    THUE_MORSE,
    preserves_other_columns,
    prose,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_winnowing_covers_every_window_with_a_third_of_the_ngrams():
    keys = np.random.default_rng(0).integers(2**62, size=30_000)
    fingerprints, starts, counts = winnow(keys, np.array([0, len(keys)]), 10, 6)
    assert counts.sum() == len(keys) - 9 and len(fingerprints) == pytest.approx(
        len(keys) / 3, rel=0.05
    )
    for fingerprint, start, count in zip(fingerprints[:99], starts, counts):
        for window_start in range(start, start + count):
            assert (
                winnow(
                    keys[window_start : window_start + 10], np.array([0, 10]), 10, 6
                )[0]
                == fingerprint
            )


@pytest.mark.parametrize("window, gram, crowded", [(10, 6, False), (5, 2, True)])
def test_contamination_matches_brute_force(
    table, documents, monkeypatch, request, window, gram, crowded
):
    if crowded:
        request.getfixturevalue("salted")
        monkeypatch.setattr("tableaudit.llm.decontamination.FILTER_CELLS", 1)
    rng = random.Random(window)
    items = [(i, prose(i, i % 25)) for i in range(60)]
    items += [
        (100 + i, f"Which of the following 4 answers, if any, is right? {i}")
        for i in range(12)
    ]
    items += [
        (200, "la " * 12),
        (201, THUE_MORSE[0]),
        (202, "Größe"),
        (None, "no id"),
        (203, None),
        items[20],
    ]

    def sample_excerpt() -> str:
        words = (rng.choice(items)[1] or "").split()
        return (
            rng.choice([" ", "--", "\n"])
            .join(words[rng.randrange(3) :][: rng.randrange(4, 16)])
            .upper()
        )

    texts = {
        doc_id: " ".join(sample_excerpt() for _ in range(doc_id % 5))
        for doc_id in range(300)
    }
    texts |= {
        -1: "la " * 500,
        -2: THUE_MORSE[1],
        -3: "GRÖSSE gröSSe GrößE",
        -4: "No id.",
    }
    rows = find_contamination(
        documents(texts), table(ITEMS_SCHEMA, *items), window, gram
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            {pos for span in row.spans for pos in range(*span)},
            row.item_ids,
        )
        for row in rows
    }
    assert actual == dict(
        zip(texts, brute_force.contamination(list(texts.values()), items, window))
    )
    assert all(row.n_hit == len(actual[row.doc_id][1]) for row in rows)
    assert all(
        prev_span.end < next_span.start
        for row in rows
        for prev_span, next_span in zip(row.spans, row.spans[1:])
    )


def test_returns_one_result_per_edge_case_row(table, odd_docs, no_docs):
    items = [(1, REPEATED_TEXT[:99]), (2, LONG_TEXT[-60:]), (3, "日本語"), (4, "")]
    benchmark = table(ITEMS_SCHEMA, *items)
    expected = brute_force.contamination([row[1] for row in EDGE_CASE_ROWS], items, 10)
    assert_rows(
        find_contamination(odd_docs, benchmark),
        "doc_id, n_words, n_hit, item_ids",
        *(
            (row[0], n_words, len(hits), item_ids)
            for row, (n_words, hits, item_ids) in zip(EDGE_CASE_ROWS, expected)
        ),
    )
    clean_rows = drop_contaminated(odd_docs, benchmark, max_share=0.01).collect()
    assert {row.doc_id for row in clean_rows} == {
        1,
        2,
        3,
        6,
        None,
    } and preserves_other_columns(clean_rows)
    assert find_contamination(no_docs, benchmark).collect() == []
    assert [
        row.n_hit for row in find_contamination(odd_docs, table(ITEMS_SCHEMA)).collect()
    ] == [0] * len(EDGE_CASE_ROWS)
