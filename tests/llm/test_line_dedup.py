import random

import numpy as np
import pytest

from tableaudit.llm.cuckoo import CAPACITY, CuckooFilter
from tableaudit.llm.line_dedup import LineIndex, deduplicate_lines
from tableaudit.operators.lookup import ROWS_PER_SALT_SETTING
from tableaudit.session import settings
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_other_columns,
    prose,
    make_skewed_df,
)


def assert_deduplicated(result, texts: dict) -> None:
    expected = brute_force.remove_duplicate_lines(texts)
    assert_rows(
        result,
        "doc_id, text, n_lines, n_dropped",
        *((doc_id, *rest) for doc_id, rest in expected.items()),
    )


def test_cuckoo_filter_over_capacity_has_no_false_negatives_and_supports_deletes():
    inserted_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, (2, CAPACITY * 5 // 4)
    )
    cuckoo = CuckooFilter()
    cuckoo.insert(inserted_keys)
    cuckoo = CuckooFilter(bytes(cuckoo))
    assert (
        cuckoo.contains(inserted_keys).all()
        and cuckoo.contains(absent_keys).mean() < 0.001
    )
    cuckoo.delete(inserted_keys[::2])
    assert (
        cuckoo.contains(inserted_keys[1::2]).all()
        and cuckoo.contains(inserted_keys[::2]).mean() < 0.001
    )
    cuckoo.delete(inserted_keys[1::2])
    assert not any(bytes(cuckoo))


def test_incremental_inserts_and_deletes_match_full_recompute(
    spark, documents, tmp_path
):
    rng = random.Random(0)
    lines = [
        "",
        "nine long",
        "Ten in all",
        "\tTEN IN ALL \r",
        "Große Ärmel",
        "große Ärmel",
        "große ärmel",
        "é" * 9,
    ]
    lines += [prose(seed, 3) for seed in range(60)]
    texts = {doc_id: "\n".join(rng.choices(lines, k=8)) for doc_id in range(30)}
    docs = documents(texts)

    initial_index = LineIndex.empty(spark, len(texts)).insert(
        docs.filter("doc_id >= 10")
    )
    initial_index.insert(docs.filter("doc_id < 20")).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_deduplicated(full_index.deduplicate(docs), texts)

    remaining_texts = {
        doc_id: text for doc_id, text in texts.items() if doc_id % 3 == 2
    }
    pruned_index = full_index.delete(
        spark.range(99).toDF("doc_id").filter("doc_id % 3 < 2")
    )
    assert_deduplicated(
        pruned_index.deduplicate(documents(remaining_texts)), remaining_texts
    )
    n_occupied = sum(
        np.count_nonzero(np.frombuffer(row.state, np.uint16))
        for row in pruned_index.filters().collect()
    )
    assert n_occupied == pruned_index.counts().filter("n_documents >= 2").count()


def test_updates_log_only_changed_rows_and_only_shared_lines_pass_filters(documents):
    texts = {
        doc_id: f"{prose(doc_id, 5)}\n{prose(-1 - doc_id, 9)}" for doc_id in range(200)
    }
    texts |= {200: f"{prose(0, 5)}\nanother long line"}
    docs = documents(texts)
    index = LineIndex.empty(docs.sparkSession, len(texts)).insert(
        docs.filter("doc_id < 200")
    )
    index = index.insert(docs.filter("doc_id = 200"))
    assert [log.filter("version = 2").count() for log in index.logs.values()] == [
        2,
        2,
        1,
    ]
    assert_rows(
        index._probe(index._keyed_lines(docs)), "doc_id, line_no", (0, 0), (200, 0)
    )
    index = index.delete(docs.filter("doc_id = 7"))
    assert [log.filter("version = 3").count() for log in index.logs.values()] == [
        2,
        2,
        0,
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "2000"], ids=["nothing", "only ids"])
def test_result_is_unchanged_when_broadcast_is_limited(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("tableaudit.llm.line_dedup.BROADCAST_BYTES", 0)
    docs = make_skewed_df(spark).selectExpr(
        "doc_id", "concat(text, IF(doc_id < 900, '\nthe same footer', '')) AS text"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
            ROWS_PER_SALT_SETTING: "100",
        },
    ):
        result = deduplicate_lines(docs).groupBy("n_lines", "n_dropped").count()
        assert_rows(
            result, "n_lines, n_dropped, count", (1, 0, 1400), (2, 0, 1), (2, 1, 1599)
        )


def test_duplicate_rows_with_same_id_keep_their_lines(odd_docs, no_docs):
    result = deduplicate_lines(odd_docs)
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows(
        result,
        "doc_id, text, n_lines, n_dropped",
        *(
            (
                doc_id,
                "" if doc_id == 5 else text,
                text.count("\n") + 1,
                int(doc_id == 5),
            )
            for doc_id, text in texts
        ),
    )
    assert preserves_other_columns(result.collect(), "n_lines")
    assert deduplicate_lines(no_docs).collect() == []
