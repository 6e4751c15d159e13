import pytest

from tableaudit.plans.adhoc import QueryError, run_query
from tableaudit.queries.analytics import sql_query
from tableaudit.queries.analytics_sql import SQL_QUERY_SQL
from tests.comparison import assert_same_rows, duckdb_rows, spark_rows


@pytest.fixture
def query(spark):
    def fail_on_load():
        raise AssertionError(
            "A table was opened although the statement doesn't name it."
        )

    table_loaders = {"numbers": lambda: spark.range(5), "unused": fail_on_load}
    return lambda statement, **parameters: run_query(
        spark, statement, table_loaders, parameters
    )


def test_query_preserves_order_and_allows_arbitrary_string_literals(spark, query):
    statement = """
        WITH big AS (SELECT id FROM NUMBERS WHERE id > :least)
        SELECT id, '{delete}; ' || :note AS note FROM big ORDER BY id DESC -- newest first
        ;"""
    assert [tuple(row) for row in query(statement, least=2, note="it's").collect()] == [
        (4, "{delete}; it's"),
        (3, "{delete}; it's"),
    ]
    assert query("SELECT '{x}'").first()[0] == "{x}"
    assert query("SELECT 'totals reflect (net) sales'").count() == 1
    assert not [view for view in spark.catalog.listTables() if view.isTemporary]


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "CREATE TABLE copy AS SELECT * FROM numbers",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; SELECT 2",
        "WITH n AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'TARGET' USING csv SELECT * FROM n",
        "FROM numbers INSERT OVERWRITE DIRECTORY 'TARGET' USING csv SELECT id",
        "SELECT * FROM numbers) INSERT OVERWRITE DIRECTORY 'TARGET' USING csv (SELECT 1",
        "EXECUTE IMMEDIATE 'CREATE TABLE copy (n int)'",
        "BEGIN CREATE TABLE copy (n int); END",
        "SELECT 1 a) UNION ALL (SELECT 2",
        "SELECT reflect/**/('java.lang.Math', 'abs', -1)",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.Math', 'abs', -1)",
        "SELECT (SELECT try_reflect('java.lang.Math', 'abs', -1)) FROM numbers",
        "SELECT java_method('java.lang.System', 'setProperty', 'a', 'b')",
        "SELECT TRANSFORM(id) USING 'touch TARGET' AS (x) FROM numbers",
        "FROM numbers MAP id USING 'touch TARGET' AS (x)",
        "SELECT * FROM (FROM numbers REDUCE id USING 'touch TARGET' AS (x))",
        "WITH ran AS (SELECT TRANSFORM(id) USING 'touch TARGET' AS (x) FROM range(1)) SELECT * FROM ran",
        "SELECT * FROM numbers WHERE EXISTS (SELECT TRANSFORM(id) USING 'touch TARGET' AS (x) FROM range(1))",
    ],
)
def test_rejects_invalid_or_unsafe_statements_before_execution(
    spark, query, tmp_path, statement
):
    with pytest.raises(QueryError):
        query(statement.replace("TARGET", str(tmp_path / "written")))
    assert not (tmp_path / "written").exists()
    assert not spark.catalog.tableExists("copy")


def test_sales_report_matches_duckdb_with_salted_keys(spark, sf_dir, salted):
    assert_same_rows(
        spark_rows(sql_query(spark, sf_dir)), duckdb_rows(sf_dir, SQL_QUERY_SQL)
    )


def test_invalid_query_raises_descriptive_error_and_leaves_session_usable(query):
    with pytest.raises(QueryError, match="nope"):
        query("SELECT nope FROM numbers")
    assert query("SELECT * FROM numbers").count() == 5
