"""Classifies natural-language requests by rule type, using the authoring log as training data."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tableaudit.functions.sql import let, literal, quote
from tableaudit.operators.frames import (
    with_sql_columns,
    aggregate_by,
    unique_column_name,
)
from tableaudit.operators.lookup import Lookup
from tableaudit.session import materialize

SMOOTHING = 0.1

# Log weights are summed as fixed-point integers, so that summation order can't affect ties.
_FIXED_POINT_SCALE = 2**30
_WORD_PATTERN = r"[\p{L}\p{N}_]+|#|%"
_NUMBER_PATTERN = r"\b[0-9]+(\.[0-9]+)?\b"


def get_labelled_requests(entries: DataFrame) -> DataFrame:
    """Return log entries that have a prompt and exactly one rule, labelled with that rule's type as `actual_type`."""
    single_rule_entries = entries.filter("prompt IS NOT NULL AND size(rules) = 1")
    return with_sql_columns(
        single_rule_entries, actual_type="get(rules, 0).type"
    ).filter("actual_type IS NOT NULL")


@dataclass(frozen=True)
class RuleTypeClassifier:
    """Naive Bayes classifier over a request's unigrams and bigrams. Case and numeric values are ignored.

    Uses Complement Naive Bayes (Rennie et al., ICML 2003), which is more robust to class imbalance: the rarer a term
    is under all other labels, the higher its weight for a label. The model is stored as two tables, so it scales to
    any number of terms and labels. `terms` holds the `gain` of each observed (term, label) pair, and `labels` holds
    the `base` weight that every in-vocabulary term adds.
    """

    terms: Lookup
    labels: Lookup

    @classmethod
    def fit(cls, examples: DataFrame, text_col: str, label_col: str) -> Self:
        occurrences = examples.selectExpr(
            f"{quote(label_col)} AS label",
            f"explode({_ngrams_sql(quote(text_col))}) AS term",
        ).dropna()
        counts = materialize(
            aggregate_by(occurrences, ["term", "label"], own="count(1)")
        )
        term_totals = Lookup(
            aggregate_by(counts, ["term"], seen="sum(own)"),
            ["term"],
            total="coalesce(sum(seen), 0)",
        )
        gain = f"bigint(ln((seen + {SMOOTHING}D) / (seen - own + {SMOOTHING}D)) * {_FIXED_POINT_SCALE}) AS gain"
        smoothed_total = literal(
            term_totals.measured["total"] + SMOOTHING * term_totals.row_count
        )
        base_weights = aggregate_by(
            counts,
            ["label"],
            base=f"bigint(ln({smoothed_total} - sum(own)) * {_FIXED_POINT_SCALE})",
        )
        labels = Lookup(
            base_weights, ["label"], default="max(struct(base, label)).label"
        )
        return cls(
            Lookup(
                term_totals.join(counts).selectExpr("term", "label", gain), ["term"]
            ),
            labels,
        )

    def predict(self, df: DataFrame, text_col: str, prediction_col: str) -> DataFrame:
        """Add the most likely label for `text_col` as `prediction_col`, or null if there were no training examples.

        Among labels that share no term with a text, only the one with the highest base weight can be predicted, so
        the others aren't scored.
        """
        ngrams_col = unique_column_name("_wording", df)
        tokenized = with_sql_columns(
            df, **{ngrams_col: _ngrams_sql(quote(text_col))}
        ).drop(prediction_col)
        distinct_texts = tokenized.selectExpr(f"{ngrams_col} AS wording").distinct()
        matched_terms = materialize(
            self.terms.join(with_sql_columns(distinct_texts, term="explode(wording)"))
        )
        default_candidates = with_sql_columns(
            distinct_texts,
            label=f"string({literal(self.labels.measured['default'])})",
            gain="0L",
        )
        candidates = aggregate_by(
            matched_terms.drop("term").unionByName(default_candidates),
            ["wording", "label"],
            gain="sum(gain)",
        )
        known_term_counts = aggregate_by(
            matched_terms, ["wording"], known="count(DISTINCT term)"
        )
        scored = self.labels.join(candidates).join(known_term_counts, "wording", "left")
        predictions = aggregate_by(
            scored,
            ["wording"],
            label="max(struct(gain + base * coalesce(known, 0), label)).label",
        )
        return (
            Lookup(predictions.toDF(ngrams_col, prediction_col), [ngrams_col])
            .join(tokenized, "left")
            .drop(ngrams_col)
        )


def _ngrams_sql(text_expr: str) -> str:
    """Build SQL for a text's distinct unigrams and bigrams. A text without words yields a single empty term."""
    normalized = f"regexp_replace(lower(upper(coalesce({text_expr}, ''))), {literal(_NUMBER_PATTERN)}, '#')"
    bigrams = "transform(words, (word, index) -> concat(word, ' ', coalesce(get(words, index + 1), '')))"
    terms = f"IF(size(words) = 0, array(''), array_union(words, {bigrams}))"
    return let(
        terms, words=f"regexp_extract_all({normalized}, {literal(_WORD_PATTERN)}, 0)"
    )
