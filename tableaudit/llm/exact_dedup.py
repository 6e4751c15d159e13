"""Exact deduplication by progressive refinement, using only DataFrame functions.

Documents are grouped by length, and those that share a length are grouped by prefix hash. Only the remaining
candidates are grouped by a hash of the full text. The first two steps shuffle a few numbers per document, and only the
candidates' content is read, hashed and shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableaudit.llm.rows import (
    ID_BIT,
    ID_WORD,
    WHITE_SPACE,
    wrap_doc_struct,
    unwrap_doc_struct,
    remove_characters,
)
from tableaudit.operators.frames import with_sql_columns, aggregate_by, union_all
from tableaudit.operators.lookup import Lookup, fully_salted_join
from tableaudit.sources.scratch import Scratch, stored

PREFIX_LENGTH = 64

# Text normalized for comparison: all whitespace is removed, and null becomes the empty string.
_NORMALIZED_TEXT = remove_characters(WHITE_SPACE, "coalesce(doc.text, '')")
# `row_id` is stable once materialized. It distinguishes identical rows, so they too can be salted and need no ranking.
_ROW_ID = "monotonically_increasing_id() AS row_id"
_FINGERPRINT_EXPRS = (
    "doc.doc_id",
    "coalesce(length(doc.text), 0) AS code_points",
    f"unhex(sha2({_NORMALIZED_TEXT}, 256)) AS digest",
    "xxhash64(doc.text) AS spelling",
    _ROW_ID,
)
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_duplicates(docs: DataFrame, prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row of `docs`, replacing any existing columns with those names.

    Texts of any length are duplicates if they differ only in whitespace, so null, empty and blank texts form one
    group. Exactly one row per group is marked as kept: the one with the most code points, with ties broken by smallest
    id, nulls last. Identical rows each count towards `group_size`, but at most one is kept. Empty input returns
    no rows.
    """
    flagged = _with_candidate_flag(docs, prefix_length)
    unique = unwrap_doc_struct(
        flagged.filter("NOT survives"),
        keep_id="doc.doc_id",
        group_size="1L",
        kept="true",
    )
    members = _mark_duplicate_groups(
        stored(flagged.filter("survives").selectExpr("doc", *_FINGERPRINT_EXPRS))
    )
    return unique.union(
        unwrap_doc_struct(members, **{name: name for name in _DEDUP_COLUMNS})
    )


def list_duplicates(docs: DataFrame, prefix_length: int = PREFIX_LENGTH) -> DataFrame:
    """Return each row's `doc_id`, its `mark_duplicates` columns, and the SHA-256 `digest` of its normalized text.

    Each text is hashed once and never shuffled. Only the candidates' digests are shuffled.
    """
    flagged = stored(
        _with_candidate_flag(docs, prefix_length).selectExpr(
            "survives", *_FINGERPRINT_EXPRS
        )
    )
    unique = with_sql_columns(
        flagged.filter("NOT survives"), keep_id="doc_id", group_size="1L", kept="true"
    )
    return union_all(
        df.select("doc_id", *_DEDUP_COLUMNS, "digest")
        for df in (unique, _mark_duplicate_groups(flagged.filter("survives")))
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return the rows that `mark_duplicates` marks as kept, with the same columns as `docs`."""
    extra_columns = [
        name for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    aliases = [
        f"column{extra_columns.index(name)}" if name in extra_columns else name
        for name in docs.columns
    ]
    return (
        mark_duplicates(docs.toDF(*aliases), prefix_length)
        .filter("kept")
        .select(aliases)
        .toDF(*docs.columns)
    )


def _with_candidate_flag(docs: DataFrame, prefix_length: int) -> DataFrame:
    joined = _find_candidate_ids(docs, prefix_length).join(
        wrap_doc_struct(docs, id_word=ID_WORD, id_bit=ID_BIT), "left"
    )
    return with_sql_columns(
        joined, survives="id_bit IS NULL OR coalesce(id_bits & id_bit, 0) != 0"
    )


def _mark_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Add `_DEDUP_COLUMNS` to `candidates`, which must be materialized and have the `_FINGERPRINT_EXPRS` columns."""
    best_row_expr = (
        "min(struct(-code_points, isnull(doc_id), doc_id, spelling, row_id))"
    )
    groups = aggregate_by(
        candidates, ["digest"], group_size="count(1)", best=best_row_expr
    )
    members = fully_salted_join(candidates, groups, ["digest"], "row_id")
    return with_sql_columns(members, keep_id="best.doc_id", kept="row_id = best.row_id")


def _find_candidate_ids(docs: DataFrame, prefix_length: int) -> Lookup:
    """Return a bitmap lookup of the ids of documents that share both length and prefix hash with another document."""
    signature_exprs = (
        "octet_length(content) AS length",
        f"xxhash64(left(content, {prefix_length:d})) AS prefix_hash",
    )
    signatures = with_sql_columns(
        wrap_doc_struct(docs), content=_NORMALIZED_TEXT
    ).selectExpr("doc.doc_id", *signature_exprs, _ROW_ID)
    with Scratch() as scratch:
        same_length = scratch.store(
            _filter_shared_keys(scratch.store(signatures), ["length"])
        )
        same_prefix = with_sql_columns(
            _filter_shared_keys(same_length, ["length", "prefix_hash"]), id_word=ID_WORD
        )
        return Lookup(
            aggregate_by(same_prefix, ["id_word"], id_bits=f"bit_or({ID_BIT})"),
            ["id_word"],
        )


def _filter_shared_keys(signatures: DataFrame, keys: Sequence[str]) -> DataFrame:
    shared_keys = signatures.groupBy(*keys).count().filter("count > 1").drop("count")
    return fully_salted_join(signatures, shared_keys, keys, "row_id")
