import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableaudit.llm.periodic_runs import find_runs, iter_runs
from tests.helpers import assert_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, THUE_MORSE, prose

PERIODIC_RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 12)),
    max_size=6,
)


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=400, deadline=None, database=None)
@given(
    PERIODIC_RUNS,
    st.integers(1, 4),
    st.sampled_from([(24, 3), (1, 2), (7, 2), (10, 4)]),
)
def test_nested_and_overlapping_runs_match_brute_force(
    run_specs, outer_repeats, thresholds
):
    symbols = [
        symbol for pattern, repeats in run_specs for symbol in pattern * repeats
    ] * outer_repeats
    assert sorted(iter_runs(np.array(symbols, np.int64), *thresholds)) == sorted(
        brute_force.periodic_runs(symbols, *thresholds)
    )


def test_runs_match_brute_force_with_small_chunks(monkeypatch):
    monkeypatch.setattr("tableaudit.llm.periodic_runs._POSITIONS_PER_CHUNK", 2)
    symbols = fibonacci_word(3000)
    assert sorted(iter_runs(np.array(symbols), 4, 2)) == sorted(
        brute_force.periodic_runs(symbols, 4, 2)
    )


def test_runs_respect_document_boundaries_and_are_collapsed(documents):
    texts = {
        1: "go " * 23,
        2: "go " * 24,
        3: "Go go\tGO\n" * 8 + "stop",
        4: f"{prose(0, 9)} " * 3,
        5: (f"{prose(0, 9)} " * 3).rsplit(maxsplit=1)[0],
        6: ("la " * 30 + "di da ") * 4,
        7: " ".join(THUE_MORSE * 12),
    }
    result = find_runs(documents(texts).coalesce(1))
    assert "Exchange" not in physical_plan(result)
    rows = result.collect()
    assert [len(row.runs) for row in rows] == [0, 1, 1, 1, 0, 5, 1]
    for row in rows:
        words = brute_force.words(texts[row.doc_id])
        runs = brute_force.periodic_runs(words)
        assert list(
            map(tuple, row.runs)
        ) == runs and row.collapsed == brute_force.collapsed(words, runs)
        assert row.n_words - row.n_dropped == len(row.collapsed.split())


def test_strongest_run_has_most_repeats_with_ties_broken_by_earliest_start(documents):
    texts = {1: "a b " * 24 + "c " * 24, 2: "a b " * 24 + "c " * 25, 3: "none"}
    strongest = {
        row.doc_id: row.strongest and tuple(row.strongest)
        for row in find_runs(documents(texts)).collect()
    }
    assert strongest == {1: (0, 48, 2), 2: (48, 25, 1), 3: None}


def test_very_long_repetition_is_a_single_run(documents):
    (row,) = find_runs(documents({1: "start " + "again and " * 200_000})).collect()
    assert (
        list(map(tuple, row.runs)) == [(1, 400_000, 2)]
        and row.collapsed == "start again and"
    )


def test_edge_case_rows_have_no_runs(odd_docs, no_docs):
    expected = [
        (doc_id, [], None, " ".join(brute_force.words(text)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(find_runs(odd_docs), "doc_id, runs, strongest, collapsed", *expected)
    assert find_runs(no_docs).collect() == []
    with pytest.raises(ValueError, match="twice"):
        find_runs(no_docs, min_repeats=1)
