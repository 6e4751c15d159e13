"""Tests for the built-in corpus queries against the sample tables."""

import zlib
from statistics import mean

import duckdb
import pytest
import tiktoken

from tableaudit.llm import queries, queries_sql
from tableaudit.llm.bpe import SPLIT_PATTERN
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import prose


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_labels(spark, data_dir: str) -> dict:
    return {
        row.doc_id: row
        for row in spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    }


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.source_divergence, queries_sql.SOURCE_DIVERGENCE_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["exact_dedup", "line_dedup", "source_divergence", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sf_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sf_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert_rows(
            query(spark, sf_dir), ",".join(expected.columns), *expected.fetchall()
        )


def test_exact_dedup_matches_brute_force(spark, sf_dir, sample_texts):
    result_df = queries.exact_dedup(spark, sf_dir)
    assert_rows(
        result_df,
        ",".join(result_df.columns),
        *brute_force.find_exact_duplicates(sample_texts),
    )


def test_line_dedup_matches_brute_force(spark, sf_dir, sample_texts):
    deduplicated = brute_force.remove_duplicate_lines(sample_texts)
    expected = [
        (doc_id, *counts, brute_force.sha256(text))
        for doc_id, (text, *counts) in deduplicated.items()
    ]
    assert_rows(
        queries.line_dedup(spark, sf_dir),
        "doc_id, n_lines, n_dropped, kept_sha256",
        *expected,
    )


def test_substring_dedup_flags_fifty_word_repeats_below_removal_threshold(
    spark, documents, store
):
    passages = {
        1: prose(-1, 51),
        2: prose(-1, 51),
        3: prose(-2, 45),
        4: prose(-2, 45),
        5: "",
    }
    texts = {
        doc_id: f"{prose(10 + doc_id, 60)}{doc_id} {passage} {doc_id}"
        for doc_id, passage in passages.items()
    }
    store.write(documents(texts), "documents")
    assert_rows(
        queries.substring_dedup(spark, store.folder),
        "n_removed, longest_repeat, most_repeated_words, repeats_passage",
        *[(0, 256, 51, True), (0, 226, 45, False)] * 2,
        (0, 0, 0, False),
    )


def test_source_mix_counts_and_order_match_seeded_brute_force(
    spark, sf_dir, sample_texts
):
    rows = queries.source_mix(spark, sf_dir).collect()
    assert all(row.text == sample_texts[row.doc_id] for row in rows)
    assert len(rows) == pytest.approx(len(sample_texts), rel=0.15)
    docs = (
        spark.read.parquet(f"{sf_dir}/documents.parquet")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert [(row.doc_id, row.copy) for row in rows] == brute_force.source_mix(
        docs, seed=0
    )


def test_near_duplicate_clusters_match_brute_force(spark, sf_dir, sample_texts):
    component_ids = brute_force.connected_components(
        sample_texts, brute_force.similar(sample_texts, 4, "0.85")
    )
    expected = [
        (doc_id, len(brute_force.shingles(text, 4)), component_ids[doc_id])
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(
        queries.jaccard_join(spark, sf_dir),
        "doc_id, n_shingles, component_id",
        *expected,
    )


def test_unigram_scores_match_brute_force(spark, sf_dir, sample_texts):
    train_texts = [
        text for doc_id, text in sample_texts.items() if assign_fold(doc_id, 5) != 1
    ]
    expected = brute_force.unigram_scores(sample_texts, train_texts)
    rows = queries.context_tree_scores(spark, sf_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 5) == 1)
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == pytest.approx(expected[row.doc_id])


def test_context_tree_outperforms_unigram_baseline_on_holdout(spark, larger_dir):
    holdout_rows = (
        queries.context_tree_scores(spark, larger_dir).filter("held_out").collect()
    )
    assert (
        sum(row.base_score for row in holdout_rows)
        < sum(row.score for row in holdout_rows)
        < 0
    )


def test_detects_toxicity_in_holdout_documents(spark, larger_dir):
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    labels = read_labels(spark, larger_dir)
    assert len(rows) == spark.read.parquet(f"{larger_dir}/documents.parquet").count()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    labelled_rows = [
        (labels[row.doc_id].toxic, row)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert mean(row.predicted for is_toxic, row in labelled_rows if is_toxic) >= 0.95
    assert (
        mean(row.predicted for is_toxic, row in labelled_rows if not is_toxic) <= 0.01
    )


def test_shards_are_balanced_with_contiguous_slots(spark, sf_dir, sample_texts):
    rows = queries.feistel_shards(spark, sf_dir).collect()
    encoded = {doc_id: (text or "").encode() for doc_id, text in sample_texts.items()}
    assert sorted(row.slot * queries.SHARDS + row.shard for row in rows) == list(
        range(len(sample_texts))
    )
    positions = [
        brute_force.feistel_permute(index, len(rows), seed=0)
        for index in range(len(rows))
    ]
    assert [(row.slot, row.shard) for row in sorted(rows)] == [
        divmod(position, queries.SHARDS) for position in positions
    ]
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded.items()
    }


def test_quality_rules_keep_good_documents_and_reject_more_than_base_rules(
    spark, sf_dir, sample_texts
):
    rows = queries.quality_rules(spark, sf_dir).collect()
    labels = read_labels(spark, sf_dir)
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: brute_force.text_measures(text) for doc_id, text in sample_texts.items()
    }
    labelled_rows = [
        row for row in rows if not row.base_failed and row.doc_id in labels
    ]
    assert mean(row.kept for row in labelled_rows if labels[row.doc_id].quality) >= 0.95
    assert (
        mean(row.kept for row in labelled_rows if not labels[row.doc_id].quality) <= 0.7
    )


def test_bpe_tokens_match_tiktoken_and_round_trip(spark, sf_dir, sample_texts):
    ranks = queries.read_vocabulary()
    reference_encoder = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (
            doc_id,
            len(token_ids),
            brute_force.sha256(",".join(map(str, token_ids))),
            brute_force.sha256(text or ""),
        )
        for doc_id, text in sample_texts.items()
        for token_ids in [reference_encoder.encode_ordinary(text or "")]
    ]
    assert_rows(
        queries.bpe_round_trip(spark, sf_dir),
        "doc_id, n_tokens, ids_sha256, decoded_sha256",
        *expected,
    )


def test_substring_dedup_matches_brute_force(spark, sf_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            brute_force.sha256(retained_bytes),
        )
        for doc_id, (retained_bytes, spans) in brute_force.remove_repeated_substrings(
            sample_texts, 400
        ).items()
        for n_bytes in [len((sample_texts[doc_id] or "").encode())]
    ]
    assert_rows(
        queries.substring_dedup(spark, sf_dir),
        "doc_id, n_bytes, n_removed, n_spans, kept_sha256",
        *expected,
    )
