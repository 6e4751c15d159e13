import pytest

from tableaudit.llm import exact_dedup
from tableaudit.llm.exact_dedup import drop_exact_duplicates, mark_duplicates
from tableaudit.session import settings
from tableaudit.sources.scratch import stored
from tests.helpers import assert_rows
from tests.llm.corpus import NO_COALESCE_CONF, preserves_other_columns, make_skewed_df


def test_only_texts_with_matching_length_and_prefix_are_fully_hashed(
    documents, either_join, monkeypatch
):
    stored_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df: stored_dfs.append(stored(df)) or stored_dfs[-1],
    )
    texts = {
        1: "abcd ef",
        2: "a b\ncdef",
        3: "ab\tcd\ref",
        4: "abcdeX",
        5: "Abcdef",
        64: "abcdefg",
        65: "abcd ef",
    }
    assert_rows(
        mark_duplicates(documents(texts), prefix_length=4),
        "doc_id, keep_id, group_size, kept",
        *((doc_id, 2, 3, doc_id == 2) for doc_id in (1, 2, 3)),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 64, 65)),
    )
    assert_rows(stored_dfs[0], "doc_id", (1,), (2,), (3,), (4,))


def test_handles_skewed_duplicate_group(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'the same', string(id)) AS text"
    )
    sizes = mark_duplicates(docs).groupBy("group_size", "kept").count()
    assert_rows(
        sizes,
        "group_size, kept, count",
        (1, True, 2000),
        (1000, True, 1),
        (1000, False, 999),
    )


@pytest.mark.parametrize("hot_id", ["1", "NULL"])
def test_hot_key_is_deduplicated_across_multiple_partitions(spark, salted, hot_id):
    with settings(spark, NO_COALESCE_CONF):
        marked = (
            mark_duplicates(make_skewed_df(spark, hot_id))
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    duplicates = [row for row in marked if row.group_size == 1000]
    assert len(duplicates) == 1000 and sum(row.kept for row in duplicates) == 1
    assert len({row.task for row in duplicates}) > 1


def test_keeps_one_edge_case_row_per_duplicate_group(odd_docs, no_docs):
    assert_rows(
        mark_duplicates(odd_docs),
        "doc_id, keep_id, group_size, kept",
        *[(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)],
        *[(4, 4, 3, True), (4, 4, 3, False), (5, 4, 3, False)],
        *[(6, 6, 1, True), (-7, -7, 1, True), (None, None, 1, True)],
    )
    deduped = drop_exact_duplicates(odd_docs)
    assert (
        deduped.columns == odd_docs.columns
        and deduped.count() == 5
        and preserves_other_columns(deduped.collect())
    )
    assert mark_duplicates(no_docs).collect() == []
