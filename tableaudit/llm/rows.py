"""DataFrame and SQL helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tableaudit.functions.sql import literal, quote
from tableaudit.operators.frames import with_sql_columns, unique_column_name
from tableaudit.operators.lookup import Lookup
from tableaudit.operators.ordering import with_row_number, over_earlier_rows
from tableaudit.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
# IDs are packed into 64-bit bitmap words, so much larger ID sets remain small enough to broadcast.
ID_WORD = "shiftright(bigint(doc_id), 6)"
ID_BIT = "shiftleft(1L, int(doc_id & 63))"


def remove_characters(characters: str, text_sql: str) -> str:
    """Build SQL that removes `characters` from `text_sql`. Plain replacements are several times faster than a regex."""
    return reduce(
        lambda sql, character: f"replace({sql}, {literal(character)}, '')",
        characters,
        text_sql,
    )


def wrap_doc_struct(docs: DataFrame, /, **columns: str) -> DataFrame:
    """Wrap each row in a `doc` struct to avoid column name collisions, and add the SQL expressions in `columns`."""
    aliased_exprs = (f"{sql} AS {name}" for name, sql in columns.items())
    return docs.selectExpr(
        f"struct({', '.join(map(quote, docs.columns))}) AS doc", *aliased_exprs
    )


def unwrap_doc_struct(rows: DataFrame, /, **result_exprs: str) -> DataFrame:
    """Flatten the `doc` struct and add the SQL `result_exprs`, replacing any column with the same name."""
    columns = {
        name.lower(): f"doc.{quote(name)}" for name in rows.schema["doc"].dataType.names
    }
    return rows.selectExpr(
        *(
            columns | {name: f"{sql} AS {name}" for name, sql in result_exprs.items()}
        ).values()
    )


def with_arrow_column(
    docs: DataFrame,
    source_col: str,
    result_field: StructField,
    compute: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, pa.Array]]
    ],
    keep_source: bool = True,
) -> DataFrame:
    """Append `result_field` to `docs` via `mapInArrow`, dropping any existing column with that name.

    `compute` reads `source_col` from a task's batches and yields (batch slice, result values) pairs.
    Other columns may have arbitrary names.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in compute(batches):
            yield batch.append_column("result", values).drop_columns(
                [] if keep_source else [source_col]
            )

    docs = docs.drop(result_field.name)
    renamed_df = docs.toDF(
        *(
            source_col if name.lower() == source_col else f"column{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    names_df, schema_df = (
        df if keep_source else df.drop(source_col) for df in (docs, renamed_df)
    )
    schema = StructType(
        [*schema_df.schema, StructField("result", result_field.dataType)]
    )
    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *names_df.columns, result_field.name
    )


def find_duplicate_ids(docs: DataFrame) -> Lookup:
    """Return a lookup of the `doc_id` values, including null, that appear in more than one row."""
    return Lookup(
        docs.groupBy("doc_id").count().filter("count > 1").drop("count"), ["doc_id"]
    )


def with_position(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a column `output_col` that increases in write order, without shuffling `docs`.

    Parquet read order is not guaranteed, so Parquet rows are numbered from 0 by file and then by row index.
    """
    file_col, offset_col = (
        unique_column_name(prefix, docs) for prefix in ("_file", "_first")
    )
    try:
        indexed_df = with_sql_columns(
            docs, **{file_col: "_metadata.file_path", output_col: "_metadata.row_index"}
        )
    except AnalysisException:
        return with_sql_columns(docs, **{output_col: "monotonically_increasing_id()"})
    row_counts = with_sql_columns(
        materialize(indexed_df.groupBy(file_col).count()),
        table="0",
        length=f"length({file_col})",
    )
    files = with_row_number(row_counts, ["length", file_col])
    offsets = over_earlier_rows(
        files, ["table"], ["position"], "sum", "count", offset_col, "position DIV 4096"
    )
    joined_df = Lookup(offsets.select(file_col, offset_col), [file_col]).join(
        indexed_df
    )
    return with_sql_columns(
        joined_df, **{output_col: f"{quote(output_col)} + coalesce({offset_col}, 0)"}
    ).drop(file_col, offset_col)
