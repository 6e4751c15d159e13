"""Brute-force reference implementations of the corpus operators. Texts are passed as a dict keyed by document ID."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import accumulate, combinations, pairwise
from os.path import commonprefix

import numpy as np
import xxhash

WHITESPACE = " \t\n\v\f\r"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER))


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = lowercase_words(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def similar(texts: dict, width: int, threshold: str) -> set[tuple[int, int]]:
    """Return the ID pairs whose Jaccard similarity meets the threshold, with the larger ID first."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    postings = defaultdict(list)
    for doc_id in sorted(sets, reverse=True):
        for shingle in sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
    }


def connected_components(ids, edges) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_duplicate_lines(texts: dict) -> dict[int, tuple[str, int, int]]:
    """Return the deduplicated text, original line count and dropped line count for each document."""
    owners, results = {}, {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [line.strip(WHITESPACE).translate(_LOWER) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or owners.setdefault(key, doc_id) == doc_id
        ]
        results[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return results


def remove_repeated_substrings(
    texts: dict, window: int
) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    """Return the remaining bytes and the removed spans for each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[pos : pos + window])
        for data in encoded.values()
        for pos in range(len(data) - window + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[hash(data[pos : pos + window])] > 1:
                mask[pos : pos + window] = b"x" * window
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(data, mask) if not is_repeated
        )
        results[doc_id] = remaining_bytes, [
            match.span() for match in re.finditer(b"x+", mask)
        ]
    return results


def text_measures(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def unigram_scores(texts: dict, train_texts: list) -> dict[int, tuple]:
    """Return the token count, known token count, training token count and log10 probability for each document."""
    counts = Counter(
        token for text in train_texts for token in [*lowercase_words(text), None]
    )
    total, results = counts.total(), {}
    for doc_id, text in texts.items():
        frequencies = [counts[token] for token in [*lowercase_words(text), None]]
        score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in frequencies
        )
        results[doc_id] = len(frequencies), sum(map(bool, frequencies)), total, score
    return results


def context_tree_scores(texts: dict, train_texts: list, depth: int) -> dict[int, float]:
    """Return each document's log10 probability, computed from the definition of context tree weighting.

    A bit's probability is the ratio of its tree's weighted probability after and before observing it.
    """

    def iter_decisions(text):
        data = (
            b"\xff" * depth
            + "".join(f"{word} " for word in lowercase_words(text)).encode()
            + b"\xff"
        )
        for pos in range(depth, len(data)):
            bits = f"{data[pos]:08b}"
            yield from (
                (bits[:bit_index], data[pos - depth : pos], int(bits[bit_index]))
                for bit_index in range(8)
            )

    counts, children = Counter(), defaultdict(set)
    for bit_prefix, context, bit in (
        decision for text in train_texts for decision in iter_decisions(text)
    ):
        for start in range(depth + 1):
            counts[bit_prefix, context[start:], bit] += 1
        for start in range(depth):
            children[bit_prefix, context[start + 1 :]].add(context[start:])

    @cache
    def log_weighted(bit_prefix, suffix, context=None, bit=None):
        zeros, ones = (
            counts[bit_prefix, suffix, value] + (value == bit) for value in (0, 1)
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(suffix) == depth:
            return log_kt
        path_child = context and context[-len(suffix) - 1 :]
        log_split = sum(
            log_weighted(bit_prefix, child)
            for child in children[bit_prefix, suffix] - {path_child}
        )
        log_split += (
            log_weighted(bit_prefix, path_child, context, bit) if context else 0
        )
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    def score(text):
        return sum(
            log_weighted(bit_prefix, b"", *rest) - log_weighted(bit_prefix, b"")
            for bit_prefix, *rest in iter_decisions(text)
        )

    return {doc_id: score(text) / math.log(10) for doc_id, text in texts.items()}


def periodic_runs(
    tokens: list, min_length: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, trying every period in ascending order."""
    symbols = np.unique(tokens, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        min_matches = max(min_length, min_repeats * period) - period
        for match in re.finditer(
            b"\x01{%d,}" % min_matches,
            (symbols[period:] == symbols[:-period]).tobytes(),
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(tokens: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(tokens) if pos not in dropped)


def source_divergence(
    rows: list[tuple], min_documents: int, top_terms: int
) -> tuple[list[tuple], list[tuple]]:
    """Return ranked source distances and overrepresented terms from (text, language, source) rows."""
    doc_frequencies = defaultdict(Counter)
    counts = defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(_LOWER))
        doc_frequencies[lang].update(set(terms))
        counts[lang][source].update(terms)

    def compute_distribution(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + 5 for term in vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocab}

    def rank_items(lang: str, source: str, values: dict[str, int]) -> list[tuple]:
        order = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [
            (lang, source, item, values[item], rank)
            for rank, item in enumerate(order, 1)
        ]

    distances, overrepresented = [], []
    for lang, sources in counts.items():
        vocab = [
            term
            for term, count in doc_frequencies[lang].items()
            if count >= min_documents
        ]
        baseline = compute_distribution(sum(sources.values(), Counter()), vocab)
        distributions = {
            source: compute_distribution(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in distributions.items():
            l1_distances = {
                other: sum(abs(p[term] - q[term]) for term in vocab)
                for other, q in distributions.items()
                if other != source
            }
            excess = {
                term: p[term] - baseline[term]
                for term in vocab
                if sources[source][term] and p[term] > baseline[term]
            }
            distances += rank_items(lang, source, l1_distances)
            overrepresented += rank_items(lang, source, excess)[:top_terms]
    return distances, overrepresented


def contamination(
    texts: list, items: list[tuple], window: int
) -> list[tuple[int, set[int], list[str]]]:
    """Return the word count, contaminated word positions and matching benchmark item IDs for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    postings, results = defaultdict(set), []
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            postings[tokens[start : start + window]].add(item_id)
    widths = set(map(len, postings))
    for tokens in map(tokenize, texts):
        spans = [
            (start, start + width)
            for width in widths
            for start in range(len(tokens) - width + 1)
        ]
        spans = [(start, end) for start, end in spans if tokens[start:end] in postings]
        item_ids = {
            str(item)
            for start, end in spans
            for item in postings[tokens[start:end]] - {None}
        }
        results.append(
            (
                len(tokens),
                {pos for span in spans for pos in range(*span)},
                sorted(item_ids),
            )
        )
    return results


def longest_repeats(texts: dict, min_length: int) -> dict[int, tuple[int, int]]:
    """Return each document's maximum repeat length in bytes and in whole words by sorting all candidate suffixes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = [
        (doc_id, pos)
        for doc_id, data in encoded.items()
        for pos in range(len(data) - min_length + 1)
    ]
    suffixes = sorted((encoded[doc_id][pos:], doc_id, pos) for doc_id, pos in starts)
    pattern = f"[^{WHITESPACE}]+".encode()
    spans = {
        doc_id: [word.span() for word in re.finditer(pattern, data)]
        for doc_id, data in encoded.items()
    }
    results = dict.fromkeys(texts, (0, 0))
    for pair in pairwise(suffixes):
        if (length := len(commonprefix([pair[0][0], pair[1][0]]))) >= min_length:
            for _, doc_id, pos in pair:
                n_words = sum(
                    pos <= start and end <= pos + length for start, end in spans[doc_id]
                )
                results[doc_id] = max(results[doc_id][0], length), max(
                    results[doc_id][1], n_words
                )
    return results


def find_exact_duplicates(texts: dict) -> list[tuple]:
    """Return (doc_id, keep_id, group_size, kept, digest) for each document."""
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id] or ""), doc_id)):
        groups["".join(words(texts[doc_id]))].append(doc_id)
    return [
        (member_id, ids[0], len(ids), member_id == ids[0], sha256(content))
        for content, ids in groups.items()
        for member_id in ids
    ]


def spark_hash(*values: str | np.integer | None) -> np.int64:
    """Reproduce Spark's xxhash64, where the hash of each non-null value seeds the next."""
    state = 42
    for value in (value for value in values if value is not None):
        state = xxhash.xxh64_intdigest(
            value.encode() if isinstance(value, str) else value.tobytes(), state
        )
    return np.uint64(state).astype(np.int64)


def source_mix(rows: list[tuple], seed: int) -> list[tuple[int, int]]:
    """Resample (doc_id, text, source) rows with square-root source weights and return shuffled (doc_id, copy) pairs."""
    sizes, mix = Counter(), []
    for _, text, source in rows:
        sizes[source] += len((text or "").encode()) + 1
    for doc_id, text, source in rows:
        rate = (
            sizes.total()
            / sum(map(math.sqrt, sizes.values()))
            / math.sqrt(sizes[source])
        )
        key, n_draws, n_copies = (
            spark_hash(np.int32(seed), np.int64(doc_id), text),
            math.ceil(rate / 16),
            0,
        )
        pmf = [
            math.exp(-rate / n_draws) * (rate / n_draws) ** k / math.factorial(k)
            for k in range(99)
        ]
        for draw in range(1, n_draws + 1):
            uniform = (int(spark_hash(key, np.int32(draw))) % 2**64 >> 16) / 2**48
            n_copies += sum(cdf <= uniform for cdf in accumulate(pmf))
        mix += [
            (spark_hash("order", key, np.int32(copy)), doc_id, copy)
            for copy in range(n_copies)
        ]
    return [(doc_id, copy) for _, doc_id, copy in sorted(mix)]


def feistel_permute(index: int, size: int, seed: int) -> int:
    radix = math.isqrt(size - 1) + 1
    while True:
        high, low = divmod(index, radix)
        for round_no in range(1, 7):
            high, low = (
                low,
                (
                    high
                    + int(spark_hash(np.int32(seed), np.int32(round_no), np.int64(low)))
                )
                % radix,
            )
        if (index := high * radix + low) < size:
            return index
