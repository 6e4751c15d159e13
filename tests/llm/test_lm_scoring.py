import pytest

from tableaudit.llm.lm_scoring import DEPTH, score_texts
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, THUE_MORSE, prose


@pytest.mark.parametrize("depth", [3, DEPTH, 6])
def test_scores_match_brute_force_context_tree_weighting(documents, monkeypatch, depth):
    monkeypatch.setattr("tableaudit.llm.lm_scoring._KEYS_AT_ONCE", 151)
    texts = {seed: prose(seed, 30, vocabulary=40) for seed in range(12)}
    texts |= {12: "a " * 700, 13: None, 14: "  Größe\t\tÄB \n", 15: "quite unseen 🙂"}
    train_texts = [text for doc_id, text in texts.items() if doc_id % 4 != 3]
    scored = score_texts(documents(texts), held_out="doc_id % 4 = 3", depth=depth)
    expected = brute_force.context_tree_scores(texts, train_texts, depth)
    assert {row.doc_id: row.score for row in scored.collect()} == pytest.approx(
        expected, rel=1e-6, abs=1e-4
    )


def test_empty_training_set_gives_eight_bits_per_byte(documents):
    scored = score_texts(documents({1: "two  words", 2: None}), held_out="true")
    columns = "n_tokens, n_known, train_tokens, n_bytes, bits_per_byte"
    assert_rows(scored, columns, (3, 0, 0, 11, 8.0), (1, 0, 0, 1, 8.0))


def test_polynomial_hash_collision_does_not_count_as_known_token(documents):
    scored = score_texts(documents(dict(enumerate(THUE_MORSE))), held_out="doc_id = 1")
    assert_rows(scored, "doc_id, n_known", (0, 2), (1, 1))


def test_trains_on_and_scores_edge_case_rows(odd_docs, no_docs):
    texts = {doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS}
    expected = brute_force.unigram_scores(
        texts, [text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id != -7]
    )
    assert_rows(
        score_texts(odd_docs, held_out="doc_id < 0").filter("score < 0"),
        "doc_id, held_out, n_tokens, n_known, train_tokens, base_score",
        *((doc_id, doc_id == -7, *expected[doc_id]) for doc_id, *_ in EDGE_CASE_ROWS),
    )
    assert score_texts(no_docs).collect() == []
