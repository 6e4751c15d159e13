"""Quality filters with a statistical bound on the false rejection rate, using only DataFrame functions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). A quarter of the labelled documents is used to
propose a cutoff for each rule. The rest form a holdout set, on which increasingly strict steps towards these cutoffs
are evaluated per stratum with an exact binomial test. Fixed-sequence testing corrects for the number of steps, and
a Bonferroni correction for the number of strata.
"""

import math
from collections.abc import Mapping
from statistics import median_high
from typing import NamedTuple

from pyspark.sql import DataFrame

from tableaudit.functions.sql import let, literal, quote
from tableaudit.llm.rows import WHITE_SPACE, remove_characters
from tableaudit.operators.frames import with_sql_columns, aggregate_by
from tableaudit.operators.lookup import Lookup
from tableaudit.session import materialize_measuring
from tableaudit.sources.scratch import Scratch, stored

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Each rule computes a signal between 0 and 1 from the text metrics; higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "non_letters": "n_non_letters / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(word_chars + 10 * n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
}

# Number of grid points in the cutoff search, and number of strictness steps towards each cutoff.
_GRID_SIZE = 500
STRICTNESS_STEPS = 100


class Calibration(NamedTuple):
    """The proposed cutoff for each selected rule and the certified strictness for each stratum.

    At `strictness` s, a rule with proposed cutoff c rejects signals above 1 - (1 - c) * s / STRICTNESS_STEPS.
    """

    cutoffs: dict[str, float]
    strata: DataFrame


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the rules and the `base_failed` flag for each row."""
    text_df = docs.selectExpr(
        "doc_id", f"{quote(stratum)} AS stratum", "coalesce(text, '') AS text"
    )
    tokenized_df = with_sql_columns(
        text_df,
        words=r"regexp_extract_all(text, r'\S+', 0)",
        lines=f"filter(split(text, '\\n'), line -> btrim(line, {literal(WHITE_SPACE)}) != '')",
        unusual=r"regexp_replace(text, r'[a-z\s]+', '')",
    )
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": f"length({remove_characters(WHITE_SPACE, 'text')})",
        "n_symbols": f"octet_length(unusual) - octet_length({remove_characters(SYMBOLS, 'unusual')})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"length(regexp_replace(unusual, r'\P{Lu}+', ''))",
        "n_non_letters": r"length(regexp_replace(unusual, r'[\p{L}\p{M}]+', ''))",
    }
    metrics_df = tokenized_df.selectExpr(
        "doc_id",
        "stratum",
        *(f"bigint({sql}) AS {name}" for name, sql in metric_exprs.items()),
    )
    return with_sql_columns(metrics_df, base_failed=BASE_RULES)


def calibrate(
    metrics_df: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    doubt: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> Calibration:
    """Calibrate cutoffs from `metrics_df` and the `quality` column of `labels` (1 = good, 0 = bad).

    With confidence 1 - `doubt`, every stratum's false rejection rate is at most `risk` among good documents that pass
    the base rules. `strata` holds each stratum's `strictness` and its holdout counts `n_good` and `n_rejected`.
    """
    if not (0 < risk < 1 and 0 < doubt < 0.5):
        raise ValueError(
            "The risk must be between 0 and 1, and the doubt between 0 and 0.5."
        )
    doc_labels_df = aggregate_by(
        labels.filter("quality IS NOT NULL"), ["doc_id"], good="max(int(quality)) = 1"
    )
    train_predicate = "pmod(xxhash64('proposal', bigint(doc_id)), 4) = 0"
    with Scratch() as scratch:
        labelled_df = scratch.store(
            metrics_df.filter("NOT base_failed")
            .join(doc_labels_df, "doc_id")
            .distinct()
        )
        cutoffs = _propose_cutoffs(labelled_df.filter(train_predicate), rules)
        holdout_df = with_sql_columns(
            labelled_df.filter(f"good AND NOT {train_predicate}"),
            step=_first_rejecting_step(cutoffs, rules),
        )
        return Calibration(cutoffs, _certify_strictness(holdout_df, risk, doubt))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    doubt: float = 0.05,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return the `compute_text_metrics` columns, the stratum's `strictness` and a `kept` flag for each row of `docs`.

    Metrics cover the full text. Null and empty texts have no words and fail the base rules. A signal equal to its
    cutoff passes. Null is a separate stratum, and strata with too few labels for the `calibrate` guarantee use only
    the base rules. Labels containing nulls are ignored, and conflicting labels resolve to good. Duplicate rows are
    each evaluated but count once in calibration. Other columns are ignored, and empty input returns no rows.
    """
    metrics_df = stored(compute_text_metrics(docs, stratum))
    cutoffs, strata_df = calibrate(metrics_df, labels, risk, doubt, rules)
    joined_df = Lookup(strata_df.select("stratum", "strictness"), ["stratum"]).join(
        metrics_df, "left", null_safe=True
    )
    keep_predicate = (
        f"NOT base_failed AND {_first_rejecting_step(cutoffs, rules)} > strictness"
    )
    return with_sql_columns(joined_df.fillna({"strictness": 0}), kept=keep_predicate)


def log_binomial_tail(successes: str, trials: str, probability: float) -> str:
    """Build SQL for the exact binomial log-CDF, log P(X <= `successes`), valid for `successes` up to the mean.

    The sum is factored into its last term (in log space) and its ratio to that term, so neither factor underflows.
    """
    term_ratio = f"({trials} - i + 1) / i * {literal(probability / (1 - probability))}"
    indices = f"slice(sequence(0, {successes}), 2, int({successes}))"
    log_last_term = f"aggregate({indices}, {trials} * {literal(math.log1p(-probability))}, (term, i) -> term + ln({term_ratio}))"
    return f"({log_last_term} + ln(aggregate({indices}, 1D, (ratio, i) -> 1 + ratio / ({term_ratio}))))"


def _count_repeated_words(words_sql: str) -> str:
    """Build SQL that counts the words covered by duplicate windows. Windows are only sorted if two hashes match."""
    starts = f"sequence(1, size(tokens) - {WINDOW_WORDS - 1})"
    window = (
        f"struct(array_join(slice(tokens, start, {WINDOW_WORDS}), ' ') AS words, start)"
    )
    is_duplicate = (
        "this.words IN (get(windows, i - 1).words, get(windows, i + 1).words)"
    )
    covered_count = let(
        "aggregate(gaps, 0, (total, gap) -> total + gap)",
        windows=f"sort_array(transform({starts}, start -> {window}))",
        repeats=f"sort_array(filter(windows, (this, i) -> {is_duplicate}).start)",
        gaps=f"transform(repeats, (start, i) -> least(get(repeats, i + 1) - start, {WINDOW_WORDS}))",
    )
    window_hash = f"xxhash64({', '.join(f'word_hashes[start + {offset - 1}]' for offset in range(WINDOW_WORDS))})"
    prefiltered_count = let(
        f"IF(size(array_distinct(hashes)) = size(hashes), 0, {covered_count})",
        word_hashes="transform(tokens, word -> xxhash64(word))",
        hashes=f"transform({starts}, start -> {window_hash})",
    )
    return let(
        f"IF(size(tokens) <= {WINDOW_WORDS}, 0, {prefiltered_count})", tokens=words_sql
    )


def _propose_cutoffs(
    labelled_df: DataFrame, rules: Mapping[str, str]
) -> dict[str, float]:
    """Greedily select the rules and cutoffs that most reduce misclassifications among the remaining documents.

    Redundant rules are never selected, so they add no false rejections. Ties between cutoffs resolve to the median.
    Only histograms are collected to the driver, with at most _GRID_SIZE + 1 rows per rule.
    """
    bucket_exprs = {
        name: f"int(ceil(least(greatest({sql}, 0), 1) * {_GRID_SIZE}))"
        for name, sql in rules.items()
    }
    cutoffs = {}
    while bucket_exprs:
        map_entries = ", ".join(
            f"{literal(name)}, {sql}" for name, sql in bucket_exprs.items()
        )
        signals_df = labelled_df.selectExpr(
            "good", f"explode(map({map_entries})) AS (rule, cell)"
        )
        gains = {name: [0] * (_GRID_SIZE + 1) for name in bucket_exprs}
        for name, bucket, gain in aggregate_by(
            signals_df, ["rule", "cell"], gain="sum(IF(good, -1, 1))"
        ).collect():
            gains[name][bucket] = gain
        cutoff_gains = {
            name: [sum(bucket_gains[bucket + 1 :]) for bucket in range(_GRID_SIZE)]
            for name, bucket_gains in gains.items()
        }
        best_gain, rule = max(
            (max(totals), name) for name, totals in cutoff_gains.items()
        )
        if best_gain <= 0:
            break
        cutoff = median_high(
            bucket
            for bucket, gain in enumerate(cutoff_gains[rule])
            if gain == best_gain
        )
        cutoffs[rule], labelled_df = cutoff / _GRID_SIZE, labelled_df.filter(
            f"{bucket_exprs.pop(rule)} <= {cutoff}"
        )
    return cutoffs


def _first_rejecting_step(
    cutoffs: Mapping[str, float], rules: Mapping[str, str]
) -> str:
    """Build SQL for the lowest strictness at which any rule rejects a document, or STRICTNESS_STEPS + 1 if none does."""
    step_exprs = [
        f"floor((1 - ({rules[rule]})) / {literal(1 - cutoff)} * {STRICTNESS_STEPS}) + 1"
        for rule, cutoff in cutoffs.items()
    ]
    return f"int(greatest(array_min(array({', '.join([*step_exprs, str(STRICTNESS_STEPS + 1)])})), 1))"


def _certify_strictness(holdout_df: DataFrame, risk: float, doubt: float) -> DataFrame:
    """Return each stratum's highest strictness at which the null hypothesis "false rejection rate > `risk`" is rejected.

    Rejection counts never decrease with strictness, so the last significant step is where fixed-sequence testing stops.
    """
    counts_df = holdout_df.groupBy("stratum", "step").count()
    strata_df = aggregate_by(
        counts_df,
        ["stratum"],
        n_good="sum(count)",
        histogram="collect_list(struct(step, count))",
    )
    strata_df, stats = materialize_measuring(strata_df, tests="count(1)")
    log_alpha = literal(math.log(doubt / max(stats["tests"], 1)))
    steps_df = with_sql_columns(
        strata_df.selectExpr(
            "*", f"explode(sequence(0, {STRICTNESS_STEPS})) AS strictness"
        ),
        n_rejected="aggregate(histogram, 0L, (total, bar) -> total + IF(bar.step <= strictness, bar.count, 0))",
    )
    log_p_value = log_binomial_tail("n_rejected", "n_good", risk)
    is_significant = f"IF(n_rejected < n_good * {literal(risk)}, {log_p_value} <= {log_alpha}, false)"
    certified_df = steps_df.filter(f"strictness = 0 OR {is_significant}")
    return aggregate_by(
        certified_df,
        ["stratum", "n_good"],
        strictness="max(strictness)",
        n_rejected="max(n_rejected)",
    )
