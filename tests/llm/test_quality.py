import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tableaudit.llm.quality import (
    STRICTNESS_STEPS,
    calibrate,
    evaluate_quality,
    log_binomial_tail,
    compute_text_metrics,
)
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def binomial_tail(hits: int, trials: int, rate: str) -> Fraction:
    p = Fraction(rate)
    return sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(hits + 1)
    )


def test_text_metrics_match_brute_force_on_repetitive_texts(documents):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\n", "A\t", "<é>\r\n", "\v", " ", "#$%&|* "]
    texts = {
        n: "".join(rng.choices(fragments[: 3 + n % 7], k=n // 2)) for n in range(300)
    }
    metrics = {
        row.doc_id: row[2:7]
        for row in compute_text_metrics(documents(texts), stratum="doc_id").collect()
    }
    assert metrics == {
        doc_id: brute_force.text_measures(text) for doc_id, text in texts.items()
    }


def test_log_binomial_tail_is_accurate_where_doubles_underflow(table):
    cases_df = table(
        "hits bigint, trials bigint", (0, 1), (0, 60), (3, 200), (10, 20_000)
    )
    for hits, trials, log_tail in cases_df.selectExpr(
        "*", log_binomial_tail("hits", "trials", 0.05)
    ).collect():
        exact_tail = binomial_tail(hits, trials, "0.05")
        assert log_tail == pytest.approx(
            math.log(exact_tail.numerator) - math.log(exact_tail.denominator)
        )


def test_calibrate_selects_strictest_holdout_validated_cutoff_per_stratum(spark):
    # High-quality documents score up to 0.3 (0.7 in the 'noisy' stratum). Low-quality ones score from 0.4 to 0.6.
    stratum_expr = (
        "CASE WHEN id < 40 THEN NULL WHEN id < 2000 THEN 'noisy' ELSE 'tidy' END"
    )
    labels_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        f"{stratum_expr} AS stratum",
        "int(id % 3 > 0) AS quality",
        "pmod(hash(id), 1000) / 1000 AS u",
    )
    signal_expr = "IF(quality = 0, 0.4 + u / 5, u * IF(stratum = 'noisy', 0.7, 0.3))"
    metrics_df = labels_df.selectExpr(
        "doc_id", "stratum", f"{signal_expr} AS signal", "false AS base_failed"
    )
    cutoffs, strata_df = calibrate(
        metrics_df,
        labels_df,
        risk=0.05,
        doubt=0.06,
        rules={"useful": "signal", "idle": "0"},
    )
    strata_by_name = {row.stratum: row for row in strata_df.collect()}

    assert cutoffs.keys() == {"useful"} and 0.3 <= cutoffs["useful"] <= 0.41
    assert (strata_by_name[None].strictness, strata_by_name["tidy"].strictness) == (
        0,
        STRICTNESS_STEPS,
    )
    noisy = strata_by_name["noisy"]
    assert binomial_tail(noisy.n_rejected, noisy.n_good, "0.05") <= 0.06 / 3
    cutoff = 1 - (1 - cutoffs["useful"]) * noisy.strictness / STRICTNESS_STEPS
    assert 0.02 < (0.7 - cutoff) / 0.7 <= 0.05


def test_learned_cutoffs_reject_unlabelled_low_quality_documents(table):
    def make_text(doc_id: int) -> str:
        return (
            prose(doc_id, 40).replace(" ", "### ")
            if doc_id % 5 == 0
            else prose(doc_id, 40)
        )

    docs_df = table(
        "doc_id bigint, text string, lang string",
        *((doc_id, make_text(doc_id), None) for doc_id in range(400)),
    )
    labels_df = table(
        LABELS_SCHEMA, *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(300))
    )
    assert_rows(
        evaluate_quality(docs_df, labels_df),
        "doc_id, base_failed, kept",
        *((n, False, n % 5 > 0) for n in range(400)),
    )


def test_quality_filter_matches_exact_arithmetic_with_inclusive_cutoff(table):
    # High-quality texts have at most 63 words, except for some in one language. Low-quality texts exceed 63 words.
    word_counts = {
        n: 64 if n % 3 == 0 else 70 + n % 37 if n % 20 == 1 else 24 + n % 40
        for n in range(1500)
    }
    docs_df = table(
        "doc_id bigint, text string, lang int",
        *((n, prose(n, n_words), n % 2) for n, n_words in word_counts.items()),
    )
    labels_df = table(LABELS_SCHEMA, *((n, int(n % 3 > 0)) for n in word_counts))
    rules = {"length": "0.5D + (n_words - 63) / 512"}
    cutoff = Fraction(1, 2)
    assert calibrate(compute_text_metrics(docs_df), labels_df, rules=rules).cutoffs == {
        "length": cutoff
    }

    def passes_cutoff(doc_id: int, step: int) -> bool:
        return (
            Fraction(word_counts[doc_id] + 193, 512)
            <= 1 - (1 - cutoff) * step / STRICTNESS_STEPS
        )

    def compute_strictness(lang: int) -> int:
        good_holdout_ids = [
            n
            for n in word_counts
            if n % 2 == lang
            and n % 3
            and brute_force.spark_hash("proposal", np.int64(n)) % 4
        ]
        rejection_counts = {
            step: sum(not passes_cutoff(n, step) for n in good_holdout_ids)
            for step in range(STRICTNESS_STEPS + 1)
        }
        return max(
            step
            for step, count in rejection_counts.items()
            if binomial_tail(count, len(good_holdout_ids), "0.05") <= 0.05 / 2
        )

    steps = [compute_strictness(0), compute_strictness(1)]
    assert steps[1] < steps[0] == STRICTNESS_STEPS
    boundary_df = table("doc_id bigint, text string, lang int", (-1, prose(0, 63), 0))
    expected = [
        (n, steps[n % 2], passes_cutoff(n, steps[n % 2])) for n in word_counts
    ] + [(-1, STRICTNESS_STEPS, True)]
    assert_rows(
        evaluate_quality(docs_df.union(boundary_df), labels_df, rules=rules),
        "doc_id, strictness, kept",
        *expected,
    )


def test_only_base_rules_apply_with_edge_case_rows_and_few_labels(
    table, odd_docs, no_docs
):
    labels_df = table(
        LABELS_SCHEMA, (4, 1), (4, 0), (5, None), (None, 0), (6, 0), (99, 1)
    )
    assert_rows(
        evaluate_quality(odd_docs, labels_df),
        "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, strictness, kept",
        *(
            (row[0], *brute_force.text_measures(row[1]), 0, row[0] in (4, 5, 6, None))
            for row in EDGE_CASE_ROWS
        ),
    )
    assert evaluate_quality(no_docs, table(LABELS_SCHEMA)).collect() == []
