"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output, and the input table directory. All stages except the last
preserve the document columns. Every stage processes the full text and returns an empty DataFrame for empty input.
See the operators' docstrings for edge-case handling.
"""

from pyspark.sql import DataFrame, SparkSession

from tableaudit.llm.bpe import encode
from tableaudit.llm.exact_dedup import drop_exact_duplicates
from tableaudit.llm.jaccard import drop_near_duplicates
from tableaudit.llm.mixing import mix_sources
from tableaudit.llm.queries import read_vocabulary
from tableaudit.llm.rows import with_position
from tableaudit.llm.toxicity import drop_toxic, fit_toxicity
from tableaudit.operators.frames import with_sql_columns, unique_column_name
from tableaudit.sources.scratch import Scratch, temporary_results
from tableaudit.sources.stores import FileStore


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the `labels` table.

    Documents with no words are kept, and nothing is dropped if there are no labels.
    """
    return drop_toxic(docs, fit_toxicity(docs, FileStore(spark, sf_dir).read("labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Texts with no words are always kept. Different texts that share an id are evaluated independently.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size.

    Oversampled documents keep their original id.
    """
    temp_columns = {
        name: unique_column_name(name, docs) for name in ("copy", "shuffle_key")
    }
    return mix_sources(docs, **temp_columns).drop(*temp_columns.values())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its `position` in the shuffled corpus, its `token_ids` and `n_tokens`.

    Existing columns with these names are overwritten. Null and empty texts produce no tokens.
    """
    return with_sql_columns(
        encode(with_position(docs, "position"), read_vocabulary()),
        n_tokens="bigint(size(token_ids))",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory.

    Once a stage's output is written, its materialized input and intermediate tables are deleted.
    """
    docs = FileStore(spark, sf_dir).read("documents")
    scratch = Scratch()
    previous_outputs = []
    for _, stage in STAGES:
        with temporary_results():
            docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.discard(*previous_outputs)
        previous_outputs = [docs]
    return docs
