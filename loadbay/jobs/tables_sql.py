"""DuckDB SQL fragments shared by the expected-result queries of several jobs."""

LATEST_TRIPS = """(
    SELECT * FROM taxi_trips
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC) = 1
)"""

DISTINCT_RUNS = "(SELECT DISTINCT * FROM job_runs)"

CSV_FIELDS = """list_transform(
    regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
)"""

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_NUMBER_PATTERN = r"-?\d+(\.\d+)?"
_TYPE_PATTERNS = {
    "INTEGER": r"-?\d+",
    "BIGINT": r"-?\d+",
    "DECIMAL(38,0)": r"-?\d+",
    "DECIMAL(12,2)": _NUMBER_PATTERN,
    "DOUBLE": _NUMBER_PATTERN,
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN + r"T([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
    "BOOLEAN": "(?i)true|false",
}


def parse_as(text_expr: str, sql_type: str) -> str:
    """Return SQL that casts text to ``sql_type``, or yields null if the format does not match."""
    matches_format = f"regexp_full_match({text_expr}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"if({matches_format}, try_cast({text_expr} AS {sql_type}), NULL)"


def cells(table: str) -> str:
    """Return SQL that unpivots a table to text cells with column name, type and ``whole`` row."""
    return f"""
    SELECT '{table}' AS source_table, column_name, cell[1] AS kind, cell[2] AS value, whole
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR], {table} AS whole FROM {table})
    UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (whole))))
    """


def csv_records(table: str) -> str:
    """Return SQL that parses CSV lines into the field list ``f``, skipping headers and blanks."""
    return f"(SELECT *, {CSV_FIELDS} AS f FROM {table} WHERE line_no > 1 AND trim(raw_line) <> '')"


def json_value(path: str, sql_type: str) -> str:
    """Return SQL that extracts ``path`` from ``doc``, or yields null on a JSON type mismatch."""
    text_expr = f"json_extract_string(doc, '$.{path}')"
    json_type_expr = f"json_type(doc, '$.{path}')"
    if sql_type == "VARCHAR":
        return f"if({json_type_expr} = 'VARCHAR', {text_expr}, NULL)"
    if sql_type == "TIMESTAMP":
        return parse_as(text_expr, sql_type)
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        "" if sql_type == "INTEGER" else ", 'DOUBLE'"
    )
    return f"if({json_type_expr} IN ({allowed_types}), try_cast({text_expr} AS {sql_type}), NULL)"


def typed_crashes(damage_type: str) -> str:
    """Return SQL that parses the crash reports into their declared column types."""
    return f"""
    SELECT {parse_as("f[1]", "BIGINT")} AS case_no, {parse_as("f[2]", "DATE")} AS crash_date,
           f[3] AS county, f[4] AS postal_code, f[5] AS weather,
           {parse_as("f[6]", "INTEGER")} AS speed_limit, {parse_as("f[7]", "INTEGER")} AS persons,
           {parse_as("f[8]", damage_type)} AS damage, {parse_as("f[9]", "BOOLEAN")} AS hit_and_run,
           {parse_as("f[10]", "DATE")} AS closed_on, f[11] AS narrative
    FROM {csv_records("crash_lines")}
    """


DECLARED_CRASHES = typed_crashes(damage_type="DECIMAL(12,2)")

INFERRED_CRASHES = f"""
SELECT {parse_as("f[1]", "BIGINT")} AS case_no, {parse_as("f[2]", "DATE")} AS crash_date,
       f[3] AS county, {parse_as("f[4]", "INTEGER")} AS postal_code, f[5] AS weather,
       f[6] AS speed_limit, {parse_as("f[7]", "INTEGER")} AS persons,
       {parse_as("f[8]", "DOUBLE")} AS damage, {parse_as("f[9]", "BOOLEAN")} AS hit_and_run,
       f[10] AS closed_on, f[11] AS narrative
FROM {csv_records("crash_lines")}
"""

# The non-blank lines of the price feed, with ``doc`` null unless the line is a JSON object.
FEED_RECORDS = """(
    SELECT *, if(json_valid(raw_line) AND trim(raw_line) LIKE '{%', raw_line, NULL) AS doc
    FROM price_feed WHERE trim(raw_line) <> ''
)"""

VALIDATED_FEED = f"""(
    SELECT *, {json_value("seen_at", "TIMESTAMP")} AS seen_at,
           {json_value("price", "DOUBLE")} AS price, {json_value("units", "INTEGER")} AS units,
           CASE WHEN json_type(doc, '$.seen_at') <> 'NULL' AND seen_at IS NULL THEN 'seen_at'
                WHEN json_type(doc, '$.price') <> 'NULL' AND price IS NULL THEN 'price'
                WHEN json_type(doc, '$.units') <> 'NULL' AND units IS NULL THEN 'units'
           END AS bad_field,
           CASE WHEN doc IS NULL THEN 'not_object' WHEN bad_field IS NOT NULL THEN 'bad_value'
           END AS reason
    FROM {FEED_RECORDS}
)"""
