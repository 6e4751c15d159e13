"""Brute-force DuckDB SQL equivalents of the discovery queries. Patterns and sketch-based distances are unspecified."""

from tableaudit.plans.generation import TABLE_KEYS
from tableaudit.queries.discovery import (
    LINKED_TABLES,
    METADATA_DEPENDENCIES,
    SALE_ATTRIBUTES,
    WATCHED_COLUMNS,
)
from tableaudit.queries.retail import DATA_TABLES
from tableaudit.queries.shared_sql import cells, batch_evaluation_ctes
from tableaudit.schemas import RULES, RUNS

DISCOVER_DEPENDENCIES_SQL = f"""
WITH {cells()},
coded AS (SELECT *, dense_rank() OVER (ORDER BY if(number = 0, '0', text)) AS code FROM cells),
distinct_rows AS (SELECT DISTINCT table_name, list(code ORDER BY column_name) AS row FROM coded GROUP BY 1, row_no),
names AS (
    SELECT table_name, column_name AS name, row_number() OVER (PARTITION BY table_name ORDER BY name) AS place
    FROM cells GROUP BY 1, 2),
determinants AS (
    SELECT table_name, list_sort(list_distinct([a.name, b.name, c.name])) AS columns,
           a.place AS x, b.place AS y, c.place AS z
    FROM names a JOIN names b USING (table_name) JOIN names c USING (table_name)
    WHERE x < y AND y <= z OR x = y AND y = z
    UNION SELECT table_name, [], NULL, NULL, NULL FROM names),
candidates AS MATERIALIZED (
    SELECT row_number() OVER () AS candidate, * FROM (
        SELECT *, NULL AS dependent, NULL AS place FROM determinants WHERE len(columns) > 0
        UNION ALL
        SELECT * FROM determinants JOIN names USING (table_name) WHERE len(columns) < 3 AND name NOT IN columns)),
alike AS (
    SELECT candidate, row[x] AS a, row[y] AS b, row[z] AS c, row[place] AS d, count(*) AS size
    FROM candidates JOIN distinct_rows USING (table_name) GROUP BY ALL),
holding AS MATERIALIZED (
    SELECT * FROM candidates JOIN (
        SELECT candidate, sum(total - kept)::BIGINT AS violations, sum(total)::BIGINT AS row_count
        FROM (SELECT candidate, sum(size) AS total, max(if(d IS NULL, 1, size)) AS kept FROM alike GROUP BY 1, a, b, c)
        GROUP BY candidate HAVING 20 * violations <= row_count) USING (candidate))
SELECT table_name, if(dependent IS NULL, 'key', 'dependency') AS kind,
       coalesce(array_to_string(columns, ','), '') AS determinant, dependent, violations, row_count
FROM holding h
WHERE NOT EXISTS (
    SELECT 1 FROM holding s
    WHERE s.table_name = h.table_name AND list_has_all(h.columns, s.columns)
      AND if(s.dependent IS NOT DISTINCT FROM h.dependent, s.columns != h.columns, s.dependent IS NULL))"""

LIST_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {key} AS key FROM (SELECT DISTINCT * FROM {table})
    QUALIFY row_number() OVER (PARTITION BY {key}) > 1"""
    for table, key in TABLE_KEYS.items()
)

CHECK_METADATA_DEPENDENCIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{'dependency' if dependent else 'key'}' AS kind,
           '{','.join(sorted(determinant))}' AS determinant, nullif('{dependent or ''}', '') AS dependent,
           coalesce(sum(total - kept), 0)::BIGINT AS violations, coalesce(sum(total), 0)::BIGINT AS row_count,
           if(violations = 0, 'Success', 'Failure') AS status, '' AS message
    FROM (
        SELECT sum(size) AS total, {'max(size)' if dependent else 1} AS kept
        FROM (
            SELECT {', '.join(determinant)}, {dependent or 'NULL'}, count(*) AS size
            FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL)
        GROUP BY {', '.join(determinant)})"""
    for table, dependencies in METADATA_DEPENDENCIES.items()
    for determinant, dependent in dependencies
)

DISCOVER_CONDITIONAL_RULES_SQL = f"""
WITH {cells((*DATA_TABLES, RULES, RUNS))},
said AS (
    SELECT table_name, row_no, column_name AS name,
           name || coalesce(' = ''' || replace(text, '''', '''''') || '''', ' is null') AS cell
    FROM cells WHERE kind IN ('integer', 'text')),
common AS MATERIALIZED (SELECT * FROM said QUALIFY count(*) OVER (PARTITION BY table_name, cell) >= 30),
cases AS (
    SELECT table_name, []::VARCHAR[] AS conditions, name, cell FROM said
    UNION ALL
    SELECT table_name, if(a.name = b.name, [a.cell], [a.cell, b.cell]), c.name, c.cell
    FROM common a JOIN common b USING (table_name, row_no) JOIN said c USING (table_name, row_no)
    WHERE a.name <= b.name AND c.name NOT IN (a.name, b.name)),
counted AS (
    SELECT *, count(*) AS complying, sum(complying) OVER (PARTITION BY table_name, conditions, name) AS matching
    FROM cases GROUP BY table_name, conditions, name, cell),
holding AS MATERIALIZED (
    SELECT * FROM counted WHERE matching >= 30
    QUALIFY 100 * matching >= max(matching) OVER (PARTITION BY table_name) AND 20 * (matching - complying) <= matching)
SELECT table_name, 'if ' || array_to_string(conditions, ' and ') || ' then ' || cell AS rule,
       matching::BIGINT AS matching_rows, (matching - complying)::BIGINT AS violations
FROM holding h
WHERE len(conditions) > 0 AND NOT EXISTS (
    SELECT 1 FROM holding s
    WHERE s.table_name = h.table_name AND s.cell = h.cell AND s.conditions != h.conditions
      AND list_has_all(h.conditions, s.conditions))"""

REPAIR_RULE_DATASETS_SQL = """
WITH tallies AS (
    SELECT ruleset_id, dataset_name AS expected, count(dataset_name) AS votes,
           (sum(votes) OVER (PARTITION BY ruleset_id))::BIGINT AS voters
    FROM dq_rules GROUP BY 1, 2)
SELECT rule_id, ruleset_id, dataset_name, expected, votes, voters
FROM dq_rules JOIN tallies USING (ruleset_id) WHERE 2 * votes > voters AND dataset_name IS DISTINCT FROM expected"""

DISCOVER_COMPOSITE_REFERENCES_SQL = f"""
WITH {cells(LINKED_TABLES)},
typed AS (
    SELECT table_name, row_no, column_name AS name, dense_rank() OVER (ORDER BY kind, text) AS code
    FROM cells WHERE kind IN ('integer', 'text') AND text IS NOT NULL),
tuples AS (
    SELECT table_name, [name] AS names, [code] AS codes FROM typed
    UNION ALL
    SELECT table_name, [a.name, b.name, c.name][:if(b.name = c.name, 2, 3)],
           [a.code, b.code, c.code][:if(b.name = c.name, 2, 3)]
    FROM typed a JOIN typed b USING (table_name, row_no) JOIN typed c USING (table_name, row_no)
    WHERE a.name NOT IN (b.name, c.name)),
counted AS MATERIALIZED (
    SELECT *, count(*) AS size, sum(size) OVER whole AS all_rows, count(*) OVER whole AS all_values
    FROM tuples GROUP BY table_name, names, codes WINDOW whole AS (PARTITION BY table_name, names)),
contained AS MATERIALIZED (
    SELECT c.table_name, c.names, p.table_name AS referenced_table, p.names AS keys, count(*) AS shared_values,
           (max(c.all_rows) - sum(c.size))::BIGINT AS orphan_rows, sum(c.size) / max(c.all_rows) AS containment,
           count(*) / max(p.all_values) AS coverage, max(p.all_values) / max(p.all_rows) AS distinctness
    FROM counted c JOIN counted p USING (codes) WHERE c.table_name != p.table_name AND c.names = list_sort(c.names)
    GROUP BY ALL HAVING containment >= 0.9)
SELECT table_name, array_to_string(names, ',') AS columns, referenced_table,
       array_to_string(keys, ',') AS referenced_columns, shared_values, orphan_rows, containment, coverage,
       distinctness, least(coverage, distinctness) >= 0.9 AS proposed
FROM contained h
WHERE len(names) > 1 AND 2 ** len(names) - 1 = (
    SELECT count(*) FROM contained s
    WHERE s.table_name = h.table_name AND s.referenced_table = h.referenced_table
      AND list_has_all(list_zip(h.names, h.keys), list_zip(s.names, s.keys)))"""

DISCOVER_FOREIGN_KEYS_SQL = f"""
WITH {cells()},
counted AS (
    SELECT table_name, column_name, kind, text, count(*) AS size,
           sum(size) OVER whole AS all_rows, count(*) OVER whole AS all_values
    FROM cells WHERE kind IN ('integer', 'text') AND text IS NOT NULL GROUP BY table_name, column_name, kind, text
    WINDOW whole AS (PARTITION BY table_name, column_name))
SELECT *, least(containment, coverage, distinctness) >= 0.9 AS proposed
FROM (
    SELECT c.table_name, c.column_name, p.table_name AS referenced_table, p.column_name AS referenced_column,
           count(*) AS shared_values, (max(c.all_rows) - sum(c.size))::BIGINT AS orphan_rows,
           sum(c.size) / max(c.all_rows) AS containment, count(*) / max(p.all_values) AS coverage,
           max(p.all_values) / max(p.all_rows) AS distinctness
    FROM counted c JOIN counted p USING (kind, text) WHERE c.table_name != p.table_name GROUP BY ALL)"""

MONITOR_DISTRIBUTION_DRIFT_SQL = f"""
SELECT load_day, column_name, value_count, (sum(value_count) OVER week - value_count)::BIGINT AS baseline_count
FROM (
    SELECT epoch_ms(load_ms)::DATE AS load_day, count(COLUMNS(['quantity', 'payment_method', 'channel', 'status'])),
           count(*) FILTER (isfinite(unit_price)) AS unit_price,
           count(*) FILTER (isfinite(total_amount)) AS total_amount
    FROM fact_sales GROUP BY 1)
UNPIVOT (value_count FOR column_name IN ({', '.join(WATCHED_COLUMNS)}))
WINDOW week AS (PARTITION BY column_name ORDER BY load_day RANGE INTERVAL 7 DAY PRECEDING)"""

_SLICE_CONDITIONS = ", ".join(
    f"coalesce('{name}=' || {name}, '{name} is null') AS {name}"
    for name in SALE_ATTRIBUTES
)
_CHECKED_COLUMN_CASES = " ".join(
    f"WHEN '{column}' THEN {name}" for name, column in SALE_ATTRIBUTES.items()
)

EXPLAIN_FAILURE_SLICES_SQL = f"""
WITH {batch_evaluation_ctes()},
sales AS (
    SELECT row_no, {_SLICE_CONDITIONS}
    FROM (SELECT *, sale_timestamp::DATE AS sale_day, row_number() OVER (ORDER BY s) AS row_no FROM fact_sales s)),
slices AS (
    SELECT rule_id, cell_column, {', '.join(SALE_ATTRIBUTES)}, count(*) AS slice_rows,
           count(*) FILTER (offends) AS offending_rows
    FROM judged JOIN bound_rules USING (rule_id, dataset_name) JOIN sales USING (row_no)
    WHERE dataset_name = 'FACT_SALES' GROUP BY rule_id, cell_column, CUBE ({', '.join(SALE_ATTRIBUTES)})),
scored AS (
    SELECT *, [own FOR own IN [{', '.join(SALE_ATTRIBUTES)}] IF own IS NOT NULL] AS conditions,
           max(slice_rows) OVER whole AS total,
           offending_rows::HUGEINT * total - slice_rows::HUGEINT * max(offending_rows) OVER whole AS score
    FROM slices WHERE CASE cell_column {_CHECKED_COLUMN_CASES} END IS NULL WINDOW whole AS (PARTITION BY rule_id))
SELECT rule_id, (row_number() OVER best)::INT AS rank, conditions, slice_rows, offending_rows, score / total AS excess
FROM scored WHERE score > 0
WINDOW best AS (PARTITION BY rule_id ORDER BY score DESC, len(conditions), conditions)
QUALIFY rank <= 10"""
