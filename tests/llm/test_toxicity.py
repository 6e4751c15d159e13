"""Words starting with 'zzyxq' are synthetic toxic terms used for testing."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tableaudit.llm import gru, toxicity
from tableaudit.llm.toxicity import (
    THRESHOLD,
    WINDOW_STRIDE,
    WINDOW_WORDS,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, preserves_other_columns, prose

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def labelled(table, documents):
    def make_text(doc_id: int) -> str:
        toxic_term = f"zzyxq{prose(doc_id, 1, vocabulary=6)}" if doc_id % 4 == 0 else ""
        return f"{prose(doc_id, 50, vocabulary=300)} {toxic_term} {prose(-doc_id, doc_id % 40, vocabulary=300)}"

    doc_ids = range(1, 400)
    return documents({n: make_text(n) for n in doc_ids}), table(
        LABELS_SCHEMA, *((n, int(n % 4 == 0)) for n in doc_ids)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in gru.initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    logit_grads = np.array([1.0, -2.0])
    weight_grads, input_grads = gru.forward(weights, inputs, mask, remember=True)[1](
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        direction = rng.normal(size=values.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values += step * direction
            losses.append(gru.forward(weights, inputs, mask)[0] @ logit_grads)
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), abs=1e-6
        )


def test_detects_unseen_toxic_variant_at_any_position(model):
    words = prose(7777, 80, vocabulary=300).split()
    toxic_texts = [
        " ".join([*words[:position], "ZZYXQnovel!", *words[position:]])
        for position in range(len(words) + 1)
    ]
    assert (
        model.scores(pa.array([*toxic_texts, f"{LONG_TEXT} zzyxqnovel"])).min()
        >= THRESHOLD
    )
    assert model.scores(pa.array([" ".join(words), LONG_TEXT])).max() < THRESHOLD


def test_scores_match_naive_sliding_window_implementation(model):
    def embed_word(word: str) -> np.ndarray:
        return model.inputs(
            model.indexed(toxicity._encode_texts(pa.array([word]))), np.array([0])
        )[0]

    def compute_score(words: list[str]) -> float:
        inputs = np.array(list(map(embed_word, words)))
        logits = []
        for start in range(
            0, max(len(words) - WINDOW_WORDS, 0) + WINDOW_STRIDE, WINDOW_STRIDE
        ):
            window = inputs[start : start + WINDOW_WORDS]
            padded = np.pad(window, ((0, WINDOW_WORDS - len(window)), (0, 0)))[
                :, :, None
            ]
            logits += gru.forward(
                model.network, padded, np.arange(WINDOW_WORDS)[:, None] < len(window)
            )[0].tolist()
        probability_sum = gru.sigmoid(np.array(logits)).sum()
        features = [
            1,
            max(logits),
            np.log1p(probability_sum),
            np.log(probability_sum / len(logits) + 0.01),
        ]
        return gru.sigmoid(model.summary_weights @ features)

    texts = [
        f"{prose(size, size, vocabulary=300)} {suffix}"
        for size in (1, 31, 32, 56, 150)
        for suffix in ("", "zzyxqbbbb")
    ]
    assert model.scores(pa.array(texts)) == pytest.approx(
        [compute_score(text.split()) for text in texts], rel=1e-3
    )


def test_learns_rare_toxic_term_in_large_vocabulary():
    words = (
        np.random.default_rng(0)
        .integers(97, 123, (50_000, 7), np.uint8)
        .view("S7")
        .ravel()
        .astype(str)
    )
    texts = [
        " ".join(np.random.default_rng(seed).choice(words, 1000))
        for seed in range(1200)
    ]
    labels = np.arange(len(texts)) < 12
    texts = [
        f"{text[:199]} zzyxq" if is_toxic else text
        for text, is_toxic in zip(texts, labels)
    ]
    model = toxicity._train(
        pa.chunked_array([texts]), labels, 120, np.random.default_rng(0)
    )
    clean_score, toxic_score = model.scores(
        pa.array([" ".join(words[:30]), " ".join([*words[:30], "zzyxq"])])
    )
    assert len(model.grams.keys) > 2**18 and clean_score < THRESHOLD < toxic_score


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    samples, original_train = [], toxicity._train
    monkeypatch.setattr(
        toxicity,
        "_train",
        lambda *args: samples.append(args[0].to_pylist()) or original_train(*args),
    )
    docs_df, labels_df = labelled
    for input_df in (docs_df, docs_df.union(docs_df).repartition(5)):
        fit_toxicity(
            input_df, labels_df, sample_documents=20, sample_bytes=3000, steps=1
        )
    assert samples[0] == samples[1] and 5000 < sum(map(len, samples[0])) <= 6000


def test_scores_edge_case_rows_and_preserves_columns(model, odd_docs, no_docs):
    rows = score_toxicity(odd_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and preserves_other_columns(rows, "Score")
    assert all(
        row.score == 0 if row.doc_id in (1, 2, 3) else 0 <= row.score < THRESHOLD
        for row in rows
    )
    assert drop_toxic(odd_docs, model).collect() == odd_docs.collect()
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0),
        ([(4, 0), (5, None), (None, 1), (99, 1)], 0),
        ([(4, 0), (4, 1)], 1),
        ([(1, 1), (2, 0)], None),
    ],
    ids=["none", "only clean", "only toxic", "only without words"],
)
def test_fit_handles_degenerate_labels(table, odd_docs, labels, expected):
    (score,) = fit_toxicity(odd_docs, table(LABELS_SCHEMA, *labels), steps=2).scores(
        pa.array(["some words"])
    )
    assert 0 <= score <= 1 and expected in (None, round(score))


def test_fit_releases_working_memory(table, documents):
    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    texts = {doc_id: prose(doc_id, 2000) for doc_id in range(300)}
    fit_toxicity(
        documents(texts),
        table(LABELS_SCHEMA, *((doc_id, doc_id % 2) for doc_id in texts)),
        steps=1,
    )
    rss_after_fit = get_rss_bytes()
    toxicity._release_freed_memory()
    assert rss_after_fit - get_rss_bytes() < 8 * 2**20
