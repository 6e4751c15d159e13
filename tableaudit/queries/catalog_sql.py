"""DuckDB reference SQL for the catalog views and rule ingestion jobs."""

from tableaudit.queries import insights_sql
from tableaudit.queries.shared_sql import (
    KNOWN_COLUMNS_CTES,
    REPLY_FIELDS,
    EFFECTIVE_RULES_CTE,
    SUPPORTED_TYPES,
    canonical_level,
    canonical_type,
    cells,
    coalesce_field_aliases,
    lacks_parameter,
)

_RULE_COLUMNS = "rule_id, r.dataset_name, rule_type, column_name, level, threshold, min_value, max_value, allowed_values"

_AUTHORING_LOG_CTES = f"""entries AS (
    SELECT doc_id, approved, received_at, line ->> 'dataset' AS dataset, line ->> 'prompt' AS prompt,
           line -> '$.rules[*]' AS rules
    FROM (SELECT *, try_cast(body AS JSON) AS line FROM dq_rule_documents WHERE kind = 'log')
    WHERE dataset IS NOT NULL),
logged AS (
    SELECT doc_id, position, upper(dataset) AS dataset_name, {canonical_type("rule ->> 'type'")} AS rule_type,
           nullif(lower(rule ->> 'column'), '') AS column_name, {canonical_level("rule ->> 'level'")} AS level,
           try_cast(rule ->> 'threshold' AS DOUBLE) AS threshold, try_cast(rule ->> 'min' AS DOUBLE) AS min_value,
           try_cast(rule ->> 'max' AS DOUBLE) AS max_value,
           nullif(list_sort(rule ->> '$.allowed_values[*]'), []) AS allowed_values
    FROM (SELECT *, unnest(rules) AS rule, (generate_subscripts(rules, 1) - 1)::INT AS position FROM entries)
    WHERE approved)"""


def _column_similarity_ctes(rules_table: str) -> str:
    """Build CTEs that fuzzy-match each column name in `rules_table` against its dataset's known columns."""
    # DuckDB measures edit distance in bytes, so first map each character to one byte: its position in the joined names.
    left, right = (
        f"array_to_string([chr(instr(written || lower(known_column), c)::INT) FOR c IN string_split({name}, '')], '')"
        for name in ("written", "lower(known_column)")
    )
    return f"""similarities AS (
        SELECT dataset_name, written, known_column, levenshtein({left}, {right}) AS edits,
               greatest(length(written), length(known_column)) AS longer, 1 - edits / longer AS similarity
        FROM (SELECT DISTINCT dataset_name, lower(column_name) AS written FROM {rules_table})
        JOIN known USING (dataset_name)),
    closest AS (
        SELECT * FROM similarities WHERE 5 * edits <= 2 * longer
        QUALIFY row_number() OVER (PARTITION BY dataset_name, written ORDER BY similarity DESC, known_column) = 1)"""


def _reply_rules_sql(condition: str) -> str:
    return f"""
    WITH replies AS (
        SELECT doc_id, upper(dataset_name) AS dataset_name,
               try_cast(regexp_extract(body, '(?s)[{{].*[}}]') AS JSON) -> '$.rules[*]' AS rules
        FROM dq_rule_documents WHERE kind = 'reply' AND dataset_name IS NOT NULL AND {condition})
    SELECT doc_id, position, dataset_name, dataset_name || '__DEFAULT' AS ruleset_id,
           {REPLY_FIELDS}, {coalesce_field_aliases('pattern')} AS pattern, {coalesce_field_aliases('explanation')} AS explanation
    FROM (SELECT *, unnest(rules) AS rule, (generate_subscripts(rules, 1) - 1)::INT AS position FROM replies)
    QUALIFY bool_and(rule_type IS NOT NULL) OVER (PARTITION BY doc_id)"""


def config_constraints_sql(condition: str) -> str:
    return f"""
    WITH config_tables AS (
        SELECT doc_id, config ->> 'default_severity' AS default_severity, unnest(config -> '$.tables[*]') AS t
        FROM (SELECT *, try_cast(body AS JSON) AS config FROM dq_rule_documents WHERE kind = 'config' AND {condition})),
    constraints AS (
        SELECT doc_id, t ->> 'name' AS table_name, r ->> 'id' AS rule_id,
               coalesce(r ->> 'severity', default_severity, 'warning') AS severity,
               CASE r ->> 'check' WHEN 'not_null' THEN 'isComplete' WHEN 'unique' THEN 'isUnique'
                    WHEN 'greater_or_equal' THEN 'isGreaterThanOrEqualTo'
                    WHEN 'less_or_equal' THEN 'isLessThanOrEqualTo'
                    WHEN 'in_set' THEN 'isContainedIn' END AS constraint_type,
               r ->> 'column' AS column_name,
               if(constraint_type LIKE '%EqualTo', try_cast(r ->> 'threshold' AS DOUBLE), NULL) AS threshold,
               if(constraint_type = 'isContainedIn', r ->> '$.allowed_values[*]', NULL) AS allowed_values,
               NULL AS referenced_table, NULL AS referenced_column
        FROM (SELECT *, unnest(t -> '$.rules[*]') AS r FROM config_tables)
        UNION ALL
        SELECT doc_id, t ->> 'name', r ->> 'id', coalesce(r ->> 'severity', 'error'), 'foreignKey',
               r ->> 'local_column',
               NULL, NULL, r ->> 'referenced_table', r ->> 'referenced_column'
        FROM (SELECT *, unnest(t -> '$.foreign_keys[*]') AS r FROM config_tables)),
    rejected AS (
        SELECT doc_id FROM config_tables
        WHERE (t ->> 'name') IS NULL OR default_severity NOT IN ('error', 'warning', 'info')
        UNION
        SELECT doc_id FROM constraints
        WHERE rule_id IS NULL OR column_name IS NULL OR constraint_type IS NULL
           OR severity NOT IN ('error', 'warning', 'info') OR len(allowed_values) = 0
           OR (constraint_type LIKE '%EqualTo' AND threshold IS NULL)
           OR (constraint_type = 'foreignKey' AND referenced_table || referenced_column IS NULL))
    SELECT * FROM constraints ANTI JOIN rejected USING (doc_id)"""


ACTIVE_DATASETS_SQL = """
SELECT dataset_name, row_number() OVER (ORDER BY dataset_name) AS position FROM dq_datasets WHERE is_active"""

ACTIVE_RULES_SQL = f"""
SELECT {_RULE_COLUMNS}, ruleset_id, version FROM dq_rules r JOIN dq_rulesets USING (ruleset_id) WHERE is_active"""

EFFECTIVE_RULES_SQL = f"WITH {EFFECTIVE_RULES_CTE} SELECT * FROM rules_in_force"

RULES_BY_DATASET_SQL = f"""
SELECT row_number() OVER (ORDER BY s.is_active DESC NULLS LAST, version DESC, rule_id) AS position,
       {_RULE_COLUMNS}, ruleset_id, version, s.is_active
FROM dq_rules r JOIN dq_rulesets s USING (ruleset_id) JOIN dq_datasets d ON d.dataset_name = r.dataset_name
WHERE d.dataset_name ILIKE '%sales%' OR object_name ILIKE '%sales%'"""

RULES_BY_TYPE_AND_COLUMN_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, rule_id) AS position,
       rule_id, dataset_name, column_name, rule_type, threshold, params_json, level, created_at
FROM dq_rules
WHERE rule_type ILIKE '%unique%' AND contains(lower(column_name), 'sale_id')
  AND (dataset_name ILIKE '%sales%' OR column_name ILIKE '%sales%')"""

RULES_AUDIT_SQL = f"""
WITH {KNOWN_COLUMNS_CTES}, typed AS (SELECT *, {canonical_type('rule_type')} AS kind FROM dq_rules),
problems AS (
    SELECT rule_id, 'unsupported_type' AS problem FROM typed WHERE kind NOT IN {SUPPORTED_TYPES}
    UNION ALL
    SELECT rule_id, 'unknown_column'
    FROM typed ANTI JOIN known ON known.dataset_name = typed.dataset_name AND lower(known_column) = lower(column_name)
    WHERE kind != 'SIZE_GREATER_THAN'
    UNION ALL
    SELECT rule_id, 'missing_parameter' FROM typed
    WHERE {lacks_parameter('kind', 'try(json_array_length(allowed_values))', 'params_json')})
SELECT rule_id, problem, dataset_name, rule_type, column_name FROM problems JOIN dq_rules USING (rule_id)"""

RULES_HEAL_COLUMNS_SQL = f"""
WITH {KNOWN_COLUMNS_CTES}, {_column_similarity_ctes('dq_rules')}
SELECT rule_id, r.dataset_name, column_name, known_column AS healed_column, similarity
FROM dq_rules r LEFT JOIN closest c ON c.dataset_name = r.dataset_name AND written = lower(column_name)
WHERE column_name != '' AND edits IS DISTINCT FROM 0"""

RULE_LOG_RECENT_SQL = f"""
WITH {_AUTHORING_LOG_CTES}
SELECT dataset, (row_number() OVER (PARTITION BY dataset ORDER BY received_at DESC, doc_id DESC))::INT AS recency,
       doc_id, received_at, prompt, [json_extract_string(rule, 'type') FOR rule IN rules] AS rule_types
FROM entries QUALIFY recency <= 5"""

RULES_FLATTEN_SQL = config_constraints_sql("approved")

EXPORT_RULE_CONFIG_SQL = config_constraints_sql("true")

RULES_NORMALIZE_SQL = _reply_rules_sql("true")

SAVE_SUGGESTED_RULES_SQL = (
    f"SELECT * EXCLUDE (explanation) FROM ({_reply_rules_sql('approved')})"
)

ENSURE_DEFAULT_RULESETS_SQL = """
SELECT ruleset_id, dataset_name, version, is_active, description, false AS added FROM dq_rulesets
UNION ALL
SELECT name || '__DEFAULT', name, 1, true, 'Default ruleset for ' || name, true
FROM (SELECT DISTINCT upper(dataset_name) AS name FROM dq_datasets)
WHERE name || '__DEFAULT' NOT IN (SELECT ruleset_id FROM dq_rulesets)"""

RULES_MERGE_SQL = f"""
WITH {_AUTHORING_LOG_CTES},
identities AS (
    SELECT doc_id, position,
           (dataset_name, rule_type, column_name, level, threshold, min_value, max_value, allowed_values) AS identity
    FROM logged),
unseen AS (
    SELECT identity FROM identities
    EXCEPT
    SELECT (upper(dataset_name), {canonical_type('rule_type')}, nullif(lower(column_name), ''),
           {canonical_level('level')},
            threshold, min_value, max_value, nullif(list_sort(try(allowed_values::JSON::VARCHAR[])), []))
    FROM dq_rules)
SELECT logged.*
FROM identities JOIN unseen ON identities.identity IS NOT DISTINCT FROM unseen.identity
JOIN logged USING (doc_id, position)
QUALIFY row_number() OVER (PARTITION BY unseen.identity ORDER BY doc_id, position) = 1"""

APPLY_AUTHORED_RULES_SQL = f"""
WITH {_AUTHORING_LOG_CTES}, {KNOWN_COLUMNS_CTES}, {_column_similarity_ctes('logged')},
judged AS (
    SELECT doc_id, edits > 0 AS healed,
           (rule_type IN {SUPPORTED_TYPES}) IS NOT TRUE OR (column_name IS NOT NULL AND edits IS NULL) AS invalid
    FROM logged l LEFT JOIN closest c ON c.dataset_name = l.dataset_name AND written = column_name)
SELECT doc_id, upper(dataset) AS dataset_name, len(rules)::INT AS rule_count,
       (count(*) FILTER (healed))::INT AS healed_rules, (count(*) FILTER (invalid))::INT AS invalid_rules,
       CASE WHEN rule_count = 0 THEN 'no_rules' WHEN invalid_rules > 0 THEN 'rejected' ELSE 'accepted' END AS outcome
FROM entries LEFT JOIN judged USING (doc_id) WHERE approved GROUP BY 1, 2, 3"""

VET_RULES_LIVE_SCHEMA_SQL = f"""
WITH {_AUTHORING_LOG_CTES}, {cells()},
known AS (
    SELECT DISTINCT dataset_name, column_name AS known_column, kind
    FROM cells JOIN dq_datasets ON object_name = table_name),
vetted AS (
    SELECT 'catalog' AS origin, rule_id AS rule_ref, upper(dataset_name) AS dataset_name,
           {canonical_type('rule_type')} AS rule_type, column_name
    FROM dq_rules
    UNION ALL
    SELECT 'log', doc_id || ':' || position, upper(dataset), {canonical_type("rule ->> 'type'")}, rule ->> 'column'
    FROM (SELECT *, unnest(rules) AS rule, generate_subscripts(rules, 1) - 1 AS position FROM entries)),
{_column_similarity_ctes('vetted')}
SELECT origin, rule_ref, v.dataset_name,
       CASE WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN NOT has_table THEN 'no_table'
            WHEN (rule_type IN {SUPPORTED_TYPES}) IS NOT TRUE THEN 'unsupported_type'
            WHEN rule_type = 'SIZE_GREATER_THAN' THEN 'ok'
            WHEN kind IS NULL THEN 'unknown_column'
            WHEN rule_type IN ('COMPLETENESS', 'UNIQUENESS', 'FOREIGN_KEY') THEN 'ok'
            WHEN rule_type IN ('PATTERN', 'DOMAIN') THEN if(kind = 'text', 'ok', 'wrong_type')
            ELSE if(kind IN ('integer', 'floating'), 'ok', 'wrong_type') END AS healed_finding,
       if(edits > 0 AND healed_finding IN ('ok', 'wrong_type') AND rule_type != 'SIZE_GREATER_THAN',
          c.known_column, NULL) AS healed_column,
       if(healed_column IS NULL, healed_finding, 'unknown_column') AS finding
FROM vetted v
JOIN (SELECT *, dataset_name IN (SELECT dataset_name FROM known) AS has_table FROM dq_datasets) d USING (dataset_name)
LEFT JOIN closest c ON c.dataset_name = v.dataset_name AND written = lower(column_name)
LEFT JOIN known k ON k.dataset_name = v.dataset_name AND k.known_column = c.known_column
WHERE connection_name = 'local'"""

ADOPT_RULE_PROPOSALS_SQL = f"""
WITH stored AS (
    SELECT rule_id, upper(dataset_name) AS dataset_name, {canonical_type('rule_type')} AS rule_type,
           nullif(lower(column_name), '') AS column_name, {canonical_level('level')} AS level, threshold, min_value,
           max_value, nullif(list_sort(try(allowed_values::JSON::VARCHAR[])), []) AS allowed_values,
           try(params_json ->> 'pattern') AS pattern
    FROM dq_rules),
offered AS (
    SELECT 'suggested' AS source, concat_ws('.', table_name, column_name, rule_type) AS proposal_id, true AS approved,
           upper(table_name) AS dataset_name, 'ERROR' AS level, * EXCLUDE (table_name)
    FROM ({insights_sql.SUGGEST_RULES_SQL})
    UNION ALL BY NAME
    SELECT 'refined' AS source, rule_id AS proposal_id, action = 'loosen' AS approved, stored.dataset_name,
           softened.* EXCLUDE (rule_id, action, dataset_name), rule_type, column_name, allowed_values, pattern
    FROM ({insights_sql.REFINE_RULES_SQL}) softened JOIN stored USING (rule_id)),
outcomes AS (
    SELECT * EXCLUDE (approved, rule_id),
           CASE WHEN NOT approved THEN 'declined' WHEN row_number() OVER same > 1 THEN 'present' ELSE 'added' END
               AS outcome
    FROM (FROM offered UNION ALL BY NAME SELECT *, true AS approved FROM stored)
    WINDOW same AS (
        PARTITION BY approved, dataset_name, rule_type, column_name, level, threshold, min_value, max_value,
                     allowed_values, pattern
        ORDER BY proposal_id NULLS FIRST)),
{cells()},
statuses AS (
    SELECT source, proposal_id,
           if(source = 'suggested' OR if(
                  rule_type = 'COMPLETENESS', count(text) / count(*) >= threshold,
                  bool_and(coalesce(number >= min_value, true) AND coalesce(number <= max_value, true))
                      AND count(number) > 0),
              'Success', 'Failure') AS status
    FROM outcomes o LEFT JOIN cells c ON upper(table_name) = dataset_name AND c.column_name = o.column_name
    WHERE outcome = 'added' AND source IS NOT NULL AND dataset_name IN (SELECT upper(table_name) FROM cells)
    GROUP BY source, proposal_id, rule_type, threshold)
SELECT *, if(outcome = 'added', dataset_name || '__DEFAULT', NULL) AS ruleset_id
FROM outcomes LEFT JOIN statuses USING (source, proposal_id) WHERE source IS NOT NULL"""
