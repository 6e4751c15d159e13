"""Lossless CSV and JSON readers and writers."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tableaudit.functions.json_text import LOSSLESS_JSON
from tableaudit.sources.folders import contains_only_part_files

RAW_RECORD = "raw_record"

# Multiline CSV files aren't splittable across tasks, so cap the size of each file.
RECORDS_PER_CSV_FILE = 1_000_000

# Embedded quotes are doubled and whitespace is preserved. Null is an empty field; an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_ISO_TIMESTAMP_OPTIONS = {
    name: LOSSLESS_JSON[name] for name in ("timestampFormat", "timestampNTZFormat")
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Export `df` as CSV with a header in each file and ISO 8601 timestamps, overwriting any previous export."""
    writer = df.write.options(
        **_CSV_DIALECT,
        **_ISO_TIMESTAMP_OPTIONS,
        lineSep="\n",
        maxRecordsPerFile=RECORDS_PER_CSV_FILE,
    )
    writer.csv(folder, mode=_get_safe_save_mode(df.sparkSession, folder, "csv"))


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files in the `write_csv` dialect, failing on any record that doesn't match `schema`."""
    return spark.read.options(**_csv_read_options(line_sep)).csv(
        folder, schema, mode="FAILFAST"
    )


def read_csv_permissive(
    spark: SparkSession, folder: str, schema: StructType, line_sep: str = "\n"
) -> DataFrame:
    """Like `read_csv`, but capture the text of malformed records in a `raw_record` column.

    Spark only parses the columns a query uses, so materialize the full result before querying a subset of it.
    """
    extended_schema = StructType([*schema, StructField(RAW_RECORD, StringType())])
    reader = spark.read.options(
        **_csv_read_options(line_sep), columnNameOfCorruptRecord=RAW_RECORD
    )
    return reader.csv(folder, extended_schema)


def write_json_lines(df: DataFrame, folder: str, keep_nulls: bool = True) -> None:
    """Export `df` as JSON Lines, overwriting any previous export."""
    writer = df.write.options(**LOSSLESS_JSON).option(
        "ignoreNullFields", not keep_nulls
    )
    writer.json(folder, mode=_get_safe_save_mode(df.sparkSession, folder, "json"))


def read_authoring_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON Lines authoring log as approved rule documents, using each line's `ts` as `received_at`."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS doc_id",
        "'log' AS kind",
        "string(NULL) AS dataset_name",
        "true AS approved",
        "value AS body",
        "try_cast(get_json_object(value, '$.ts') AS timestamp_ntz) AS received_at",
    )


def _get_safe_save_mode(spark: SparkSession, folder: str, extension: str) -> str:
    """Return the save mode for an export, ensuring that a mistyped path can't overwrite unrelated files."""
    return (
        "overwrite"
        if contains_only_part_files(spark, folder, extension)
        else "errorifexists"
    )


def _csv_read_options(line_sep: str) -> dict[str, str]:
    # Empty fields and strings equal to `nullValue` are both read as null. A random sentinel won't match real data.
    return {
        **_CSV_DIALECT,
        "multiLine": "true",
        "lineSep": line_sep,
        "enforceSchema": "false",
        "nullValue": uuid.uuid4().hex,
    }
