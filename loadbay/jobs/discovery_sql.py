"""DuckDB reference queries for the discovery jobs that produce exact results."""

from loadbay.jobs.tables_sql import (
    CSV_FIELDS,
    FEED_RECORDS,
    cells,
    csv_records,
    parse_as,
)


def _all_parse_as(*sql_types: str) -> str:
    can_parse = " OR ".join(
        f"{parse_as('value', sql_type)} IS NOT NULL" for sql_type in sql_types
    )
    return f"bool_and({can_parse})"


INFER_CSV_TYPES = f"""
WITH lines AS (
    SELECT 'crash_lines' AS source_table, *, {CSV_FIELDS} AS f FROM crash_lines
    UNION ALL SELECT 'person_lines', *, {CSV_FIELDS} FROM person_lines
), fields AS (
    SELECT source_table, file_name, line_no, unnest(f) AS value,
           generate_subscripts(f, 1)::INTEGER AS field_no
    FROM lines WHERE line_no = 1 OR trim(raw_line) <> ''
), types AS (
    SELECT source_table, file_name, field_no, count(*) AS value_count,
           CASE WHEN {_all_parse_as("INTEGER")} THEN 'int'
                WHEN {_all_parse_as("BIGINT")} THEN 'bigint'
                WHEN {_all_parse_as("DECIMAL(38,0)")} THEN 'decimal'
                WHEN {_all_parse_as("DOUBLE")} THEN 'double'
                WHEN {_all_parse_as("DATE")} THEN 'date'
                WHEN {_all_parse_as("DATE", "TIMESTAMP")} THEN 'timestamp'
                WHEN {_all_parse_as("BOOLEAN")} THEN 'boolean'
           END AS found
    FROM fields WHERE line_no > 1 AND value IS NOT NULL
    GROUP BY source_table, file_name, field_no
)
SELECT source_table, file_name, field_no, value AS field_name,
       coalesce(value_count, 0) AS value_count, coalesce(found, 'string') AS inferred_type
FROM fields LEFT JOIN types USING (source_table, file_name, field_no)
WHERE line_no = 1
"""

_PERSON_HEADERS = f"""(
    SELECT file_name, list_transform({CSV_FIELDS}, lambda name: lower(trim(name))) AS header
    FROM person_lines WHERE line_no = 1
)"""

HEADER_DRIFT_REPORT = f"""
WITH headers AS (
    SELECT *, ['case_no', 'person_no', 'person_type', 'age', 'sex', 'injury', 'seat'] AS expected
    FROM {_PERSON_HEADERS}
), places AS (
    SELECT DISTINCT file_name, field_name, list_position(expected, field_name) AS expected_no,
           list_position(header, field_name) AS found_no
    FROM (SELECT *, unnest(list_concat(expected, header)) AS field_name FROM headers)
    WHERE field_name <> ''
)
SELECT file_name, field_name,
       CASE WHEN found_no IS NULL THEN 'missing' WHEN expected_no IS NULL THEN 'added'
            ELSE 'moved' END AS drift,
       expected_no, found_no
FROM places WHERE expected_no IS DISTINCT FROM found_no
"""


def _field_by_name(name: str) -> str:
    return f"f[list_position(header, '{name}')]"


LOAD_DRIFTING_CSV = f"""
SELECT file_name, {parse_as(_field_by_name("case_no"), "BIGINT")} AS case_no,
       {parse_as(_field_by_name("person_no"), "INTEGER")} AS person_no,
       {_field_by_name("person_type")} AS person_type, {parse_as(_field_by_name("age"), "INTEGER")} AS age,
       {_field_by_name("sex")} AS sex, {_field_by_name("injury")} AS injury, {_field_by_name("seat")} AS seat,
       {parse_as(_field_by_name("belted"), "BOOLEAN")} AS belted,
       {parse_as(_field_by_name("alcohol.level"), "DOUBLE")} AS alcohol_level,
       {parse_as(_field_by_name("treated_at"), "TIMESTAMP")} AS treated_at,
       {_field_by_name("policy_no")} AS policy_no
FROM {csv_records("person_lines")} LEFT JOIN {_PERSON_HEADERS} USING (file_name)
"""

DISCOVER_JSON_FIELDS = f"""
WITH RECURSIVE nodes AS (
    SELECT file_name, line_no, NULL::VARCHAR AS field_path, doc::JSON AS value
    FROM {FEED_RECORDS} WHERE doc IS NOT NULL
    UNION ALL
    SELECT file_name, line_no,
           if(json_type(nodes.value) = 'ARRAY', field_path || '[]',
              concat_ws('.', field_path, child.key)),
           child.value
    FROM nodes, json_each(nodes.value) AS child
    WHERE json_type(nodes.value) IN ('OBJECT', 'ARRAY')
), counted AS (
    SELECT field_path,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE coalesce(lower(json_type(value)), 'null') END AS json_type,
           count(DISTINCT (file_name, line_no)) AS doc_count
    FROM nodes WHERE field_path IS NOT NULL GROUP BY ALL
)
SELECT *, count(nullif(json_type, 'null')) OVER (PARTITION BY field_path) > 1 AS type_conflict
FROM counted
"""

COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT * EXCLUDE (whole), count(*) AS n FROM ({cells("taxi_trips")}) GROUP BY ALL
    UNION ALL SELECT * EXCLUDE (whole), count(*) FROM ({cells("employees")}) GROUP BY ALL
    UNION ALL SELECT 'taxi_trips', column_name, column_type, NULL, 0 FROM (DESCRIBE taxi_trips)
    UNION ALL SELECT 'employees', column_name, column_type, NULL, 0 FROM (DESCRIBE employees)
), typed AS (
    SELECT *,
           if(regexp_matches(kind, 'INT|DOUBLE|DECIMAL'), try_cast(value AS DOUBLE), NULL)
               AS number,
           if(kind IN ('DATE', 'TIMESTAMP'), try_cast(value AS TIMESTAMP), NULL) AS moment
    FROM counts
)
SELECT source_table, column_name,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows, count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       min(number) FILTER (NOT isnan(number)) AS min_number,
       max(number) FILTER (NOT isnan(number)) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time,
       (max(length(value)) FILTER (kind = 'VARCHAR'))::INTEGER AS max_length
FROM typed GROUP BY ALL
"""
