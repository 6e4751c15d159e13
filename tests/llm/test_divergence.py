import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableaudit.llm.divergence import audit_sources
from tableaudit.llm.transducer import UNKNOWN, Transducer
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, THUE_MORSE, prose

COLUMNS = "lang, source, item, value, rank"
TERMS = st.sets(st.text("abé\0", max_size=5).map(str.encode), max_size=60)


@settings(deadline=None, database=None)
@given(TERMS, TERMS)
def test_transducer_maps_terms_to_ordinals_and_is_minimal(known_terms, other_terms):
    terms = sorted(known_terms)
    transducer = Transducer.from_bytes(
        Transducer.build(zip(terms, range(len(terms)))).to_bytes()
    )
    query_terms = [*terms, *other_terms]
    expected = [
        terms.index(term) if term in known_terms else UNKNOWN for term in query_terms
    ]
    assert transducer.ordinals(pa.array(query_terms, pa.binary())).tolist() == expected

    prefixes = {term[:length] for term in terms for length in range(len(term) + 1)}
    suffix_sets = {
        frozenset(term[len(prefix) :] for term in terms if term.startswith(prefix))
        for prefix in prefixes
    }
    assert len(set(transducer.arcs // 257)) == len(suffix_sets)


@pytest.mark.parametrize("in_pieces", [False, True], ids=["whole", "in pieces"])
def test_distances_and_terms_match_brute_force(table, monkeypatch, request, in_pieces):
    if in_pieces:
        request.getfixturevalue("salted")
        sizes = dict(
            BROADCAST_BYTES=0,
            _ENTRY_BYTES_PER_SHARD=90,
            _SLICE_BYTES=400,
            _SOURCES_PER_TILE=2,
        )
        for name, size in (sizes | {"_TERMS_PER_TILE": 16}).items():
            monkeypatch.setattr(f"tableaudit.llm.divergence.{name}", size)
    langs = ["en", "en\0", None]
    rows = [
        (prose(seed, seed % 31, 20 + seed % 7 * 8), langs[seed % 3], f"site{seed % 7}")
        for seed in range(200)
    ]
    # The last two of these tied terms would sort in the opposite order in UTF-16.
    rows += [
        (f"Zeta,ZETA zet z 4ähm_Ähm {' '.join(THUE_MORSE)} ￮ \U0001f642", "de", "web")
    ] * 3
    rows += [("zeta " * 99, "de", "chat"), ("123", "de", "twin"), (None, "de", None)]
    rows += [("rare", "fr", "web"), ("words", "fr", "chat")]
    results = audit_sources(
        table("text string, lang string, source string", *rows),
        min_documents=3,
        top_terms=5,
    )
    for df, expected in zip(results, brute_force.source_divergence(rows, 3, 5)):
        assert_rows(df, COLUMNS, *expected)


def test_null_lang_and_source_are_grouped_as_empty_strings(odd_docs, no_docs):
    expected = brute_force.source_divergence(
        [row[1:4] for row in EDGE_CASE_ROWS], 2, 50
    )
    for df, rows in zip(audit_sources(odd_docs, min_documents=2), expected):
        assert rows
        assert_rows(df, COLUMNS, *rows)
    assert [df.collect() for df in audit_sources(no_docs)] == [[], []]
