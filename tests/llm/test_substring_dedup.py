import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableaudit.llm.blocks import decode_packets, encode_packets
from tableaudit.llm.phrases import CandidateSegments, find_anchors
from tableaudit.llm.substring_dedup import deduplicate_substrings
from tableaudit.llm.suffix_array import SuffixSorter, compute_suffix_ranks
from tableaudit.sources.scratch import Scratch
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, prose


@settings(deadline=None, database=None)
@given(st.lists(st.integers(2, 3), max_size=80))
def test_local_suffix_ranks_match_naive_sort(symbols):
    symbols = [*symbols, 1]
    suffix_array = np.argsort(compute_suffix_ranks(np.array(symbols))).tolist()
    assert suffix_array == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


def test_recursive_sort_orders_all_suffixes_across_chunks(spark):
    noise = np.random.default_rng(0).integers(2, 4, 150).tolist()
    symbols = [*noise, *[2] * 179, *[2, 3, 3] * 40, *noise, 1]

    def generate_entries(batch: pa.Table):
        positions = np.arange(batch["target"][0].as_py(), len(symbols), 5)
        yield [np.array(symbols)[positions], positions]

    def encode_range(range_id: int, positions: np.ndarray, *_) -> pa.Table:
        range_positions = positions[min(range_id, 1) :]
        return encode_packets(range_id, np.zeros_like(range_positions), range_positions)

    with Scratch() as scratch:
        sorter = SuffixSorter(scratch, piece_size=150)
        ranked_string = sorter.name(
            spark.range(5).toDF("target"), generate_entries, len(symbols), keys=1
        )
        range_ids, suffix_array = decode_packets(
            sorter.scan(ranked_string, encode_range).toArrow(), 1
        )
    assert len(set(range_ids)) > 2 and suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    "text",
    [prose(0, 2000), "a" * 999, "abc" * 333],
    ids=["prose", "constant", "periodic"],
)
def test_anchors_have_bounded_gaps_and_shift_with_text(text):
    data = np.frombuffer(text.encode(), np.uint8)
    anchors = find_anchors(data, 50)
    assert np.diff(anchors, prepend=-1).max() <= 50
    assert (find_anchors(data[7:], 50) + 7).tolist() == anchors[anchors >= 7].tolist()


@pytest.mark.parametrize(
    "window, shortest, piece_size", [(7, 7, 300_000), (50, 29, 3000)]
)
def test_removed_bytes_and_longest_repeats_match_brute_force(
    documents, monkeypatch, window, shortest, piece_size
):
    monkeypatch.setattr("tableaudit.llm.repeats.PIECE_SIZE", piece_size)
    # Use enough range partitions that a frequent phrase spans several of them.
    monkeypatch.setattr(SuffixSorter, "ranges", lambda _, length: length // 100)
    rng = random.Random(window)
    source_text = prose(0, 300).replace("o", "ö")

    def sample_excerpt() -> str:
        start = rng.randrange(len(source_text))
        return (
            source_text[start : start + rng.randrange(3 * window)]
            + f"{rng.getrandbits(40):x}"[: start % 11]
        )

    texts = {
        doc_id: "".join(sample_excerpt() for _ in range(doc_id % 5))
        for doc_id in range(150)
    }
    texts |= {-1: "X" * window, -2: "Y" * (window + 1), -3: "ZW" * window}
    texts |= dict.fromkeys([-4, -5], "Q" * (window - 1))
    texts |= {-6: prose(1, 200), -7: f"{prose(1, 200)}\0"}
    texts |= {
        200 + n: f"{n * 37:b}{prose(2, 99)[: window - 4]}{rng.getrandbits(9):b}"
        for n in range(300)
    }
    rows = deduplicate_substrings(documents(texts), window, shortest).collect()
    longest_repeats = {
        row.doc_id: (row.longest_repeat, row.most_repeated_words) for row in rows
    }
    assert longest_repeats == brute_force.longest_repeats(texts, shortest)
    deduplicated = {row.doc_id: (row.kept, list(map(tuple, row.spans))) for row in rows}
    assert deduplicated == brute_force.remove_repeated_substrings(texts, window)
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)


def test_long_single_byte_run_is_removed_as_overlapping_repeat(documents):
    result_df = deduplicate_substrings(
        documents({1: f"a{' ' * 500_000}b", 2: "c" + " " * 120})
    )
    assert_rows(result_df, "n_removed, longest_repeat", (500_000, 499_999), (0, 120))


def test_removes_all_text_from_duplicate_rows(odd_docs, no_docs):
    byte_counts = [
        (doc_id, len((text or "").encode()))
        for doc_id, text, *_ in EDGE_CASE_ROWS
        if doc_id != 5
    ]
    assert_rows(
        deduplicate_substrings(odd_docs.filter("doc_id IS DISTINCT FROM 5")),
        "doc_id, n_bytes, n_removed",
        *(
            (doc_id, n_bytes, n_bytes if doc_id == 4 else 0)
            for doc_id, n_bytes in byte_counts
        ),
    )
    assert deduplicate_substrings(no_docs).collect() == []


@pytest.mark.parametrize("count", [100, 100_000])
def test_phrase_encoding_is_independent_of_batch_size(count):
    data = np.random.default_rng(0).integers(1, 256, count + 16, np.uint8)
    starts = np.arange(count)
    packed_words = CandidateSegments(
        data, np.array([0, len(data)]), np.array([0])
    ).words(starts, starts % 17, 2)
    expected = b"".join(
        data[start : start + start % 17].tobytes().ljust(16, b"\0")
        for start in range(count)
    )
    assert np.array_equal(
        np.stack(packed_words, axis=1).ravel(), np.frombuffer(expected, ">i8")
    )
