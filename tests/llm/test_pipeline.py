"""The token 'zzyxq' is a synthetic toxic term used for testing."""

from pathlib import Path

import corpus_pipeline
from tableaudit.llm.bpe import decode
from tableaudit.llm.queries import read_vocabulary
from tableaudit.session import settings, get_shared_folder
from tableaudit.sources.scratch import stored
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_SCHEMA,
    NO_COALESCE_CONF,
    preserves_other_columns,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, table, store):
    texts = {
        doc_id: prose(doc_id, 100) + (" zzyxq" if doc_id % 4 == 0 else "")
        for doc_id in range(100, 300)
    }
    duplicates = {
        300: texts[101].replace(" ", "", 1),
        301: f"{texts[102]} more",
        302: f"{texts[103]} zzyxq",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, text, "en", "web", *COLLIDING_COLUMNS)
            for doc_id, text in (texts | duplicates).items()
        ),
    ]
    store.write(
        table(LABELS_SCHEMA, *((doc_id, int(doc_id % 4 == 0)) for doc_id in texts)),
        "labels",
    )

    docs_df, ids_by_stage = table(EDGE_CASE_SCHEMA, *rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and preserves_other_columns(
            docs_df.drop("text").collect()
        )
        docs_df = stored(stage(spark, docs_df, store.folder))
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]

    clean_ids = {doc_id for doc_id in texts if doc_id % 4} | {3, 4, 6, -7, None}
    assert set(ids_by_stage["toxicity"]) == clean_ids | {1, 2, 5, 300, 301}
    assert set(ids_by_stage["exact_dedup"]) == clean_ids | {301}
    assert set(ids_by_stage["jaccard_join"]) == clean_ids and len(
        ids_by_stage["jaccard_join"]
    ) == len(clean_ids)
    assert set(ids_by_stage["source_mix"]) < clean_ids and len(
        set(ids_by_stage["source_mix"])
    ) < len(ids_by_stage["source_mix"])
    assert sorted(ids_by_stage["bpe_encoding"], key=str) == sorted(
        ids_by_stage["source_mix"], key=str
    )
    original_texts = {doc_id: text for doc_id, text, *_ in rows}
    assert all(
        row.decoded.decode() == original_texts[row.doc_id]
        for row in decode(docs_df, read_vocabulary()).collect()
    )


def test_tokenize_records_mix_order_in_position_column(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "repeat('a ', id) AS text", "'web' AS source", "'x' AS n_tokens"
    )
    with settings(spark, NO_COALESCE_CONF):
        mixed_df = corpus_pipeline.mix(spark, docs_df, "")
        expected_order = [row.doc_id for row in mixed_df.collect()]
        stored_df = stored(mixed_df)
    rows = corpus_pipeline.tokenize(spark, stored_df, "").collect()
    assert len(stored_df.inputFiles()) > 1 and {
        row.position: row.doc_id for row in rows
    } == dict(enumerate(expected_order))
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert [
        row.doc_id
        for row in corpus_pipeline.tokenize(spark, mixed_df, "")
        .orderBy("position")
        .collect()
    ] == expected_order


def test_run_handles_empty_corpus_and_removes_intermediate_tables(
    spark, table, store, no_docs
):
    store.write_tables({"documents": no_docs, "labels": table(LABELS_SCHEMA)})
    initial_table_count = len(list(Path(get_shared_folder(spark)).glob("table-*")))
    result_df = corpus_pipeline.run(spark, store.folder)
    assert result_df.collect() == [] and result_df.columns[-2:] == [
        "token_ids",
        "n_tokens",
    ]
    assert (
        len(list(Path(get_shared_folder(spark)).glob("table-*")))
        == initial_table_count + 1
    )
