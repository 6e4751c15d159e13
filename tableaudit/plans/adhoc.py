"""Runs ad hoc SQL queries against stored tables."""

import re
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from tableaudit.functions.sql import quote

# Plan nodes that let a query have side effects: reflective Java calls, and scripts run by TRANSFORM, MAP or REDUCE.
# The JSON plan quotes each node's class name. Quotes inside a SQL string literal are escaped, so literals can't match.
_FORBIDDEN_NODES = {
    '"class":"org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection"': "call Java methods",
    '"class":"org.apache.spark.sql.catalyst.plans.logical.ScriptTransformation"': "run scripts",
}


class QueryError(ValueError):
    """Raised when a statement is disallowed or invalid. Nothing was executed and the session is unchanged."""


def run_query(
    spark: SparkSession,
    statement: str,
    table_loaders: Mapping[str, Callable[[], DataFrame]],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a single read-only query with `:name` parameters, loading only the tables it mentions.

    The statement must parse both on its own and in parentheses, where Spark's grammar only allows a query.
    Before execution, the analyzed plan is checked for Java calls and scripts, regardless of nesting or syntax.
    This guards against mistakes but is not a sandbox: a query can read anything the session can.
    """
    statement = statement.strip().removesuffix(";")
    table_names = [
        name
        for name in table_loaders
        if re.search(rf"(?<!\w){re.escape(name)}(?!\w)", statement, re.IGNORECASE)
    ]
    query = f"(\n{statement}\n)"
    if table_names:
        # Use CTEs so that the table names are scoped to this statement.
        ctes = ", ".join(
            f"{quote(name)} AS (SELECT * FROM {{table{i}}})"
            for i, name in enumerate(table_names)
        )
        query = f"WITH {ctes} {query.replace('{', '{{').replace('}', '}}')}"
    try:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        table_dfs = {
            f"table{i}": table_loaders[name]() for i, name in enumerate(table_names)
        }
        result_df = spark.sql(query, dict(parameters or {}), **table_dfs)
    except ParseException as error:
        raise QueryError(
            f"The statement is not a single, well-formed, read-only query: {error}"
        ) from error
    except AnalysisException as error:
        raise QueryError(str(error)) from error
    plan_json = result_df._jdf.queryExecution().analyzed().toJSON()
    for node, action in _FORBIDDEN_NODES.items():
        if node in plan_json:
            raise QueryError(f"A read-only query may not {action}.")
    return result_df
