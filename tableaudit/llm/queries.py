"""Entry points of the form `query(spark, sf_dir)` that run each corpus operator on the full `documents` table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tableaudit.llm import bpe, toxicity
from tableaudit.llm.decontamination import find_contamination
from tableaudit.llm.divergence import audit_sources
from tableaudit.llm.exact_dedup import list_duplicates
from tableaudit.llm.jaccard import find_similarity_components
from tableaudit.llm.line_dedup import deduplicate_lines
from tableaudit.llm.lm_scoring import score_texts
from tableaudit.llm.mixing import mix_sources
from tableaudit.llm.quality import evaluate_quality
from tableaudit.llm.sharding import assign_shards
from tableaudit.llm.substring_dedup import deduplicate_substrings
from tableaudit.operators.frames import union_labelled
from tableaudit.sources.stores import FileStore

SHARDS = 24
PASSAGE_WORDS = 50
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized training mix, weighting each source by the square root of its size."""
    return mix_sources(_read_documents(spark, sf_dir))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_similarity_components(
        _read_documents(spark, sf_dir), shingle_words=4, threshold=0.85
    )


def context_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 80% of the corpus."""
    return score_texts(_read_documents(spark, sf_dir), held_out=_in_fold(1, 5))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a neural network trained with 25% of the labels held out."""
    docs = _read_documents(spark, sf_dir).select("doc_id", "text")
    holdout_predicate = _in_fold(2, 4)
    model = toxicity.fit_toxicity(
        docs, FileStore(spark, sf_dir).read("labels").filter(f"NOT {holdout_predicate}")
    )
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{holdout_predicate} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each shared line only in the first document that contains it."""
    deduplicated_df = deduplicate_lines(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def feistel_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest for shuffling documents into shards with equal row counts."""
    manifest_df = _read_documents(spark, sf_dir).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(manifest_df, SHARDS).selectExpr(
        *manifest_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs certified for its language."""
    quality_df = evaluate_quality(
        _read_documents(spark, sf_dir),
        FileStore(spark, sf_dir).read("labels"),
        stratum="lang",
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "stratum", "strictness"
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    ranks = read_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode(
        _read_documents(spark, sf_dir).select("doc_id", "text"), ranks
    ).selectExpr(
        "*",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
    )
    return bpe.decode(encoded_df, ranks).selectExpr(
        "* EXCEPT (decoded)", "sha2(decoded, 256) AS decoded_sha256"
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarise the result for each document.

    A 50-word passage can be shorter than 400 bytes, so the result also includes each document's longest repeat and a
    `repeats_passage` flag for repeats of at least 50 words, whether or not they were removed.
    """
    return deduplicate_substrings(_read_documents(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "longest_repeat",
        "most_repeated_words",
        f"most_repeated_words >= {PASSAGE_WORDS} AS repeats_passage",
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return list_duplicates(_read_documents(spark, sf_dir)).selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's 50 most overrepresented terms, per language."""
    audit = audit_sources(_read_documents(spark, sf_dir))
    combined_df = union_labelled({"pair": audit.distances, "term": audit.terms}, "part")
    return combined_df.select("lang", "source", "part", "item", "value", "rank")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or by a full match of a shorter item."""
    return find_contamination(
        _read_documents(spark, sf_dir), FileStore(spark, sf_dir).read("benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return FileStore(spark, sf_dir).read("documents")


def _in_fold(fold: int, n_folds: int) -> str:
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"
