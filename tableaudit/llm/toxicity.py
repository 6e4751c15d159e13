"""Toxicity scoring with a bidirectional GRU and attention over word and character n-gram embeddings.

Texts are split into overlapping windows whose scores are max-pooled, so a short toxic passage in a long text counts.
If the labels show that a single window is unreliable, the count and fraction of toxic windows also contribute.
The network is trained on a bounded sample of labelled documents and then scores the corpus without a shuffle.
"""

import ctypes
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tableaudit.llm import gru
from tableaudit.llm.arrays import (
    distinct,
    in_slices,
    list_sums,
    lengths_to_offsets,
    ranges,
    run_starts,
    hash_integers,
    split_words,
)
from tableaudit.llm.rows import with_arrow_column
from tableaudit.operators.frames import (
    create_local_dataframe,
    aggregate_by,
    unique_column_name,
)
from tableaudit.session import materialize_measuring

THRESHOLD = 0.3
WINDOW_WORDS = 32
WINDOW_STRIDE = 24
# Per-class limits on the training sample, in documents and bytes of text. These also bound the model size.
SAMPLE_DOCUMENTS = 1500
SAMPLE_BYTES = 8 * 2**20

_GRAM_BYTES = 5
_STEM_BYTES = np.array([4, 6, 7])
_EMBEDDING_DIM = 8
_HIDDEN_SIZE = 12
_BATCH_PER_CLASS = 12
_WINDOWS_PER_BATCH = 512
# Summary feature weights that select only a text's maximum window logit.
_MAX_POOLING_WEIGHTS = np.array([0.0, 1.0, 0.0, 0.0])
_IS_SEPARATOR = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)


class _EncodedTexts(NamedTuple):
    """Tokenized texts. `tokens` index into the vocabulary `words`, and `grams` holds each word's character n-grams."""

    tokens: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    def windows(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token windows of `texts`, shaped (steps, windows) and padded with -1, and per-text offsets."""
        starts = self.offsets[texts]
        ends = self.offsets[texts + 1]
        counts = 1 + np.maximum(-((starts + WINDOW_WORDS - ends) // WINDOW_STRIDE), 0)
        window_starts = np.repeat(starts, counts) + WINDOW_STRIDE * ranges(
            np.zeros_like(counts), counts
        )
        positions = window_starts + np.arange(WINDOW_WORDS)[:, None]
        in_bounds = positions < np.repeat(ends, counts)
        windows = np.full(positions.shape, -1, np.int32)
        windows[in_bounds] = self.tokens[positions[in_bounds]]
        return windows, lengths_to_offsets(counts)

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams of `words` and the n-gram count per word."""
        counts = self.gram_offsets[words + 1] - self.gram_offsets[words]
        return self.grams[ranges(self.gram_offsets[words], counts)], counts


class _Embedding(NamedTuple):
    """An embedding table with one vector per known key and a final vector for out-of-vocabulary keys."""

    keys: np.ndarray
    vectors: np.ndarray

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(keys, pa.array(self.keys)).fill_null(len(self.keys)).to_numpy()
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier that concatenates word and summed character n-gram embeddings to handle unseen spellings."""

    words: _Embedding
    grams: _Embedding
    network: gru.Weights
    summary_weights: np.ndarray

    def scores(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score 0."""
        encoded = self.indexed(_encode_texts(texts))
        logits = self.summaries(encoded) @ self.summary_weights
        return np.where(np.diff(encoded.offsets) > 0, gru.sigmoid(logits), 0.0)

    def summaries(self, encoded: _EncodedTexts) -> np.ndarray:
        """Return per-text features: bias, max window logit, and log expected count and fraction of toxic windows."""
        windows, offsets = encoded.windows(np.arange(len(encoded.offsets) - 1))
        logits = self.logits(
            self.inputs(encoded, np.arange(len(encoded.words))), windows
        ).astype(np.float64)
        max_logits = np.maximum.reduceat(logits, offsets[:-1])
        expected_counts = list_sums(gru.sigmoid(logits), offsets)
        return np.column_stack(
            [
                np.ones(len(max_logits)),
                max_logits,
                np.log1p(expected_counts),
                np.log(expected_counts / np.diff(offsets) + 0.01),
            ]
        )

    def indexed(self, texts: _EncodedTexts) -> _EncodedTexts:
        """Replace the word and n-gram keys in `texts` with embedding row indices."""
        return texts._replace(
            words=self.words.rows_of(texts.words), grams=self.grams.rows_of(texts.grams)
        )

    def inputs(self, encoded: _EncodedTexts, words: np.ndarray) -> np.ndarray:
        """Return the input vector for each of `words`, followed by a zero vector for padding."""
        grams, counts = encoded.grams_of(words)
        gram_sums = list_sums(
            self.grams.vectors.take(grams, axis=0), lengths_to_offsets(counts)
        )
        return np.pad(
            np.hstack([self.words.vectors[encoded.words[words]], np.tanh(gram_sums)]),
            ((0, 1), (0, 0)),
        )

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, math.ceil(windows.shape[1] / _WINDOWS_PER_BATCH), axis=1
        )
        return np.concatenate(
            [
                gru.forward(self.network, _gather(inputs, batch), batch >= 0)[0]
                for batch in batches
            ]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = 120,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the `toxic` column (1 or 0) of `labels`, using only the text of the labelled documents.

    Each class is hash-sampled to at most `sample_documents` whole texts totalling at most `sample_bytes`. Labels with
    nulls or no matching document are ignored, conflicting labels resolve to toxic, and duplicate rows count once.
    If only one class has examples, every text with words gets that label. If neither does, all texts are clean.
    """
    doc_labels = aggregate_by(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], toxic="max(int(toxic)) = 1"
    )
    texts = docs.selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        f"xxhash64({seed:d}, doc_id, text) AS draw",
    )
    sizes = (
        texts.selectExpr("doc_id", "draw", "octet_length(text) AS size")
        .join(doc_labels, "doc_id")
        .distinct()
    )
    sizes, class_counts = materialize_measuring(
        sizes, toxic="count_if(toxic)", clean="count_if(NOT toxic)"
    )

    sample_keys = []
    for toxic in (False, True):
        remaining_bytes = sample_bytes
        for row in (
            sizes.filter(F.col("toxic") == toxic)
            .orderBy("draw")
            .limit(sample_documents)
            .collect()
        ):
            if row.size <= remaining_bytes:
                remaining_bytes -= row.size
                sample_keys.append({"draw": row.draw, "toxic": toxic})
    sample_keys_df = F.broadcast(
        create_local_dataframe(
            docs.sparkSession, sample_keys, "draw bigint, toxic boolean"
        )
    )
    sample = texts.join(sample_keys_df, "draw").distinct().toArrow().sort_by("draw")

    model = _train(
        sample["text"], sample["toxic"].to_numpy(), steps, np.random.default_rng(seed)
    )
    del sample
    _release_freed_memory()
    # Training used balanced classes, so correct the bias for the actual class prior.
    model.summary_weights[0] += math.log(
        (class_counts["toxic"] + 1) / (class_counts["clean"] + 1)
    )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as the column `name`, replacing any existing column with that name.

    The score covers every window of the text and depends on nothing else, so identical texts get the same score.
    Null texts and texts without words score 0. Empty input returns no rows.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in in_slices(batch, 2 * 2**20):
                yield rows, pa.array(model.scores(rows["text"].fill_null("")))

    return with_arrow_column(
        docs, "text", StructField(name, DoubleType()), score_batches
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with the same columns as `docs`."""
    score_col = unique_column_name("score", docs)
    return (
        score_toxicity(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _release_freed_memory() -> None:
    """Return freed memory to the OS.

    Training allocates many times the sample size, which Arrow and glibc would otherwise hold for the rest of the job.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _encode_texts(texts: pa.Array | pa.ChunkedArray) -> _EncodedTexts:
    """Lowercase and tokenize texts, splitting on non-alphanumeric ASCII characters.

    Each word is padded with a space on both sides. Its n-grams are all substrings of length _GRAM_BYTES, plus its
    prefixes of the lengths in _STEM_BYTES.
    """
    tokenized = split_words(pc.utf8_lower(texts), _IS_SEPARATOR.take)
    words, tokens = distinct(tokenized.keys)
    occurrence_indices = np.empty(len(words), np.int64)
    occurrence_indices[tokens] = np.arange(len(tokens))
    starts = tokenized.starts[occurrence_indices] - 1
    lengths = (
        tokenized.ends[occurrence_indices] - tokenized.starts[occurrence_indices] + 2
    )
    data = np.pad(tokenized.data, (0, 8))
    data[starts] = data[starts + lengths - 1] = ord(" ")
    sizes = np.column_stack(
        [np.full(len(words), _GRAM_BYTES), np.tile(_STEM_BYTES, (len(words), 1))]
    )
    counts = np.column_stack(
        [np.maximum(lengths - _GRAM_BYTES + 1, 1), lengths[:, None] > _STEM_BYTES]
    )
    masks = np.repeat(
        (1 << 8 * np.minimum(sizes, lengths[:, None])) - 1, counts.ravel()
    )
    gram_starts = ranges(np.repeat(starts, sizes.shape[1]), counts.ravel())
    grams = np.ndarray(len(data) - 7, "<i8", data, strides=1)[gram_starts] & masks
    return _EncodedTexts(
        tokens, tokenized.offsets, words, grams, lengths_to_offsets(counts.sum(axis=1))
    )


def _gather(inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return inputs.take(windows, axis=0).transpose(0, 2, 1)


def _train(
    texts: pa.ChunkedArray, toxic: np.ndarray, steps: int, chance: np.random.Generator
) -> ToxicityModel:
    """Train on the highest-scoring window of each text in a batch, since labels are per text rather than per window."""
    encoded = _encode_texts(texts)
    network = gru.initial_weights(2 * _EMBEDDING_DIM, _HIDDEN_SIZE, chance)
    model = ToxicityModel(
        *_init_embeddings(encoded, toxic), network, _MAX_POOLING_WEIGHTS.copy()
    )
    class_indices = np.flatnonzero(~toxic), np.flatnonzero(toxic)
    if not all(map(len, class_indices)):
        model.network["offset"] += 30 if toxic.any() else -30
        return model

    encoded = model.indexed(encoded)
    optimiser = gru.Adam(model.network)
    for step in range(steps):
        batch = np.concatenate(
            [chance.choice(indices, _BATCH_PER_CLASS) for indices in class_indices]
        )
        windows, offsets = encoded.windows(batch)
        words, local_windows = _reindex_windows(windows)
        logits = np.split(
            model.logits(model.inputs(encoded, words), local_windows), offsets[1:-1]
        )
        words, local_windows = _reindex_windows(
            windows[:, offsets[:-1] + list(map(np.argmax, logits))]
        )

        inputs = model.inputs(encoded, words)
        # Word embedding dropout forces the network to use the character n-grams as well.
        dropout_mask = np.ones_like(inputs)
        dropout_mask[chance.random(len(inputs)) < 0.3, :_EMBEDDING_DIM] = 0
        logits, backward = gru.forward(
            model.network,
            _gather(inputs * dropout_mask, local_windows),
            local_windows >= 0,
            remember=True,
        )
        network_grads, timestep_grads = backward(
            (gru.sigmoid(logits) - toxic[batch]) / len(batch)
        )
        learning_rate = 0.03 * (1 - step / steps)
        optimiser.step(network_grads, learning_rate)

        input_grads = np.zeros_like(inputs)
        np.add.at(input_grads, local_windows, timestep_grads.transpose(0, 2, 1))
        word_grads, subword_grads = np.split(
            (input_grads * dropout_mask)[:-1], 2, axis=1
        )
        gram_grads = subword_grads * (1 - inputs[:-1, _EMBEDDING_DIM:] ** 2)
        grams, counts = encoded.grams_of(words)
        np.subtract.at(
            model.words.vectors, encoded.words[words], learning_rate * word_grads
        )
        np.subtract.at(
            model.grams.vectors,
            grams,
            learning_rate * np.repeat(gram_grads, counts, axis=0),
        )
    model.summary_weights[:] = _fit_summary_weights(model.summaries(encoded), toxic)
    return model


def _fit_summary_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a class-balanced logistic regression with L2 regularization towards _MAX_POOLING_WEIGHTS."""
    sample_weights = 0.5 / np.where(toxic, toxic.mean(), 1 - toxic.mean())
    weights = _MAX_POOLING_WEIGHTS.copy()
    for _ in range(50):
        probs = gru.sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - toxic))
            + weights
            - _MAX_POOLING_WEIGHTS
        )
        hessian = features.T * (
            sample_weights * probs * (1 - probs)
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(4 * np.abs(step).max(), 1)
    return weights


def _reindex_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in `windows`, and the windows re-encoded as indices into those words."""
    words, local_indices = distinct(windows[windows >= 0])
    local_windows = windows.copy()
    local_windows[windows >= 0] = local_indices
    return words, local_windows


def _init_embeddings(
    texts: _EncodedTexts, toxic: np.ndarray
) -> tuple[_Embedding, _Embedding]:
    """Initialize the word and n-gram embeddings, counting each distinct word in a text once, along with its n-grams.

    A word that is spelled like an insult but appears in several clean texts starts with a compensating word vector.
    """
    doc_indices = np.repeat(np.arange(len(toxic)), np.diff(texts.offsets))
    doc_word_pairs = np.sort(
        (doc_indices << 32 | texts.tokens)[_first_occurrence_mask(texts)[doc_indices]]
    )
    doc_word_pairs = doc_word_pairs[run_starts(doc_word_pairs)]
    in_toxic_doc = toxic[doc_word_pairs >> 32]
    words = doc_word_pairs & 0xFFFFFFFF
    doc_counts, toxic_counts = (
        np.bincount(words, weights, len(texts.words))
        for weights in (None, in_toxic_doc)
    )
    gram_keys, grams = distinct(texts.grams)
    gram_counts = (
        np.bincount(grams, np.repeat(counts, np.diff(texts.gram_offsets)))
        for counts in (doc_counts, toxic_counts)
    )
    word_embedding = _init_embedding_from_counts(texts.words, doc_counts, toxic_counts)
    gram_embedding = _init_embedding_from_counts(gram_keys, *gram_counts)
    gram_toxicity = np.tanh(
        list_sums(
            gram_embedding.vectors[gram_embedding.rows_of(texts.grams), :1],
            texts.gram_offsets,
        )
    )
    clean_fraction = np.maximum(doc_counts - toxic_counts - 1, 0) / (doc_counts + 1)
    word_embedding.vectors[:-1] -= (2 * clean_fraction[:, None] * gram_toxicity)[
        doc_counts > 1
    ]
    return word_embedding, gram_embedding


def _first_occurrence_mask(texts: _EncodedTexts) -> np.ndarray:
    """Mark the first text with each word-trigram MinHash, so heavily duplicated texts do not skew the word counts."""
    min_hashes = [
        hash_integers(words + 3 * np.roll(words, 1) + 5 * np.roll(words, 2)).min(
            initial=2**63 - 1
        )
        for words in np.split(texts.words[texts.tokens], texts.offsets[1:])[:-1]
    ]
    return np.isin(
        np.arange(len(min_hashes)), np.unique(min_hashes, return_index=True)[1]
    )


def _init_embedding_from_counts(
    keys: np.ndarray, seen: np.ndarray, toxic_counts: np.ndarray
) -> _Embedding:
    """Initialize a vector for each key `seen` at least twice, based on its association with toxic texts.

    The value is the Wilson lower bound's excess over the base rate, discounted for keys that reliably occur in clean
    texts too. Random initialization would take many epochs to find the few predictive words among hundreds per text.
    """
    base_rate = (toxic_counts.sum() + 1) / (seen.sum() + 2)
    z = 3.5
    vocab_indices = np.flatnonzero(seen > 1)
    seen, toxic_counts = seen[vocab_indices], toxic_counts[vocab_indices]
    margin = z * np.sqrt(toxic_counts * (seen - toxic_counts) / seen + z**2 / 4)
    lower, upper = (
        (toxic_counts + z**2 / 2 + sign * margin) / (seen + z**2) for sign in (-1, 1)
    )
    vectors = np.zeros((len(vocab_indices) + 1, _EMBEDDING_DIM), np.float32)
    vectors[:-1] = (np.maximum(lower - base_rate, 0) / (1 - base_rate) * upper**4)[
        :, None
    ]
    return _Embedding(keys[vocab_indices], vectors)
