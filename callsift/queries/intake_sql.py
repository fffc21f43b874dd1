"""DuckDB SQL for the intake queries, plus the call leg cleaning rules shared with the other SQL modules."""

from collections.abc import Sequence

from callsift.schemas import (
    ACTIVITY_COLUMNS,
    CALL_RECORD,
    EXTRACT_COLUMNS,
    MEASURES,
    RECORD_COLUMNS,
)

_DATE_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}-[0-9]{2}-[0-9]{4})"
_TIME_PATTERN = "( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)"


def parse_timestamp_sql(column: str, clock_optional: bool = False) -> str:
    trimmed = f"trim({column}, ' ')"
    year_first, day_first = (
        [date_fmt, f"{date_fmt} %H:%M", f"{date_fmt} %H:%M:%S"]
        for date_fmt in ("%Y-%m-%d", "%d-%m-%Y")
    )
    return f"""
        CASE WHEN regexp_full_match({trimmed}, '{_DATE_PATTERN}{_TIME_PATTERN}{"?" if clock_optional else ""}') THEN
            CASE WHEN {trimmed}[3] = '-' THEN try_strptime({trimmed}, {day_first}) ELSE try_strptime({trimmed}, {year_first}) END
        END"""


def parse_iso_date_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


def is_complete_sql(columns: Sequence[str]) -> str:
    checks_by_type = {
        "string": "{} <> ''",
        "double": "isfinite({})",
        "bigint": "{} IS NOT NULL",
    }
    return f"coalesce({' AND '.join(checks_by_type[CALL_RECORD[name]].format(name) for name in columns)}, false)"


def with_start_time_sql(legs_sql: str) -> str:
    return f"SELECT *, {parse_timestamp_sql('datetimeofcall')} AS started_at, started_at::DATE AS call_date FROM ({legs_sql})"


def clean_legs_sql(columns: Sequence[str], legs_sql: str = "FROM call_legs") -> str:
    distinct_sql = f"SELECT DISTINCT {', '.join(columns)} FROM ({legs_sql}) WHERE {is_complete_sql(columns)}"
    return f"SELECT * FROM ({with_start_time_sql(distinct_sql)}) WHERE started_at IS NOT NULL"


def _count_clean_legs_sql(columns: Sequence[str]) -> str:
    return f"count(DISTINCT ({', '.join(columns)})) FILTER ({is_complete_sql(columns)} AND started_at IS NOT NULL)"


def _is_out_of_range_sql(measure: str, value_expr: str) -> str:
    constraint = {"active_hours": ">= 1", "high_activity_flag": "IN (0, 1)"}.get(
        measure, ">= 0"
    )
    return f"NOT (isfinite({value_expr}::DOUBLE) AND {value_expr} {constraint})"


def _is_json_number_sql(field: str, whole: bool) -> str:
    field_expr = f"(element ->> '$.{field}')"
    integer_check = (
        f" AND try_cast({field_expr} AS BIGINT) = try_cast({field_expr} AS DECIMAL(38, 19))"
        if whole
        else ""
    )
    return f"json_type(element, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'){integer_check}"


def _is_valid_measure_sql(name: str) -> str:
    value_expr = f"try_cast(element ->> '$.{name}' AS DOUBLE)"
    is_valid = f"{_is_json_number_sql(name, MEASURES[name] != 'double')} AND NOT {_is_out_of_range_sql(name, value_expr)}"
    return f"(json_type(element, '$.{name}') IS NULL OR {is_valid})"


TIMED_LEGS = with_start_time_sql("FROM call_legs")
CLEAN_LEGS = clean_legs_sql(RECORD_COLUMNS)
EXTRACT_LEGS = clean_legs_sql(EXTRACT_COLUMNS)
ACTIVITY_LEGS = clean_legs_sql(ACTIVITY_COLUMNS)

VALID_REPORTS = f"""
    SELECT msisdn, ({parse_timestamp_sql("reportdate", clock_optional=True)})::DATE AS report_date, feed
    FROM suspect_reports WHERE msisdn IS NOT NULL AND report_date IS NOT NULL"""

FEED_QUALITY = f"""
    SELECT feed, batch_date, count(*) AS legs,
        count(*) FILTER (NOT {is_complete_sql(RECORD_COLUMNS)}) AS incomplete,
        count(*) FILTER (datetimeofcall <> '' AND started_at IS NULL) AS unreadable,
        count(*) FILTER (call_date < batch_date) AS late,
        coalesce(max(batch_date - call_date) FILTER (call_date < batch_date), 0)::INT AS max_delay_days,
        {_count_clean_legs_sql(RECORD_COLUMNS)} AS kept_training,
        {_count_clean_legs_sql(EXTRACT_COLUMNS)} AS kept_extract,
        {_count_clean_legs_sql(ACTIVITY_COLUMNS)} AS kept_activity
    FROM ({TIMED_LEGS}) GROUP BY feed, batch_date"""

FILE_ROUTES = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY line_no) AS place FROM cdr_file_lines
    ), files AS (
        SELECT file_key, string_split(max(line_text) FILTER (place = 1), ',') AS names,
            count(*) FILTER (place > 1 AND trim(line_text, ' ') <> '') AS data_lines
        FROM numbered GROUP BY file_key
    ), checked AS (
        SELECT *, [name FOR name IN {[name.upper() for name in ACTIVITY_COLUMNS]} IF NOT list_contains(names, name)]
            AS missing
        FROM files
    )
    SELECT file_key,
        CASE WHEN file_key NOT LIKE 'cdrs/%.csv' THEN 'skipped' WHEN len(missing) > 0 THEN 'rejected'
            ELSE 'accepted' END AS status,
        CASE WHEN file_key LIKE 'cdrs/%' THEN {parse_iso_date_sql("file_key[6:15]")} END AS batch_date,
        missing AS missing_columns, data_lines
    FROM checked"""

_RECORD_CHECKS = [
    f"CASE WHEN {name} IS NULL THEN '{name}' END"
    for name in ("msisdn", "activity_date")
] + [
    f"CASE WHEN {_is_out_of_range_sql(name, name)} THEN '{name}' END"
    for name in MEASURES
]
RECORD_VALIDATION_RESULTS = f"""
    SELECT record_id, len(errors) = 0 AS is_valid, errors, defaults_used
    FROM (
        SELECT record_id, [name FOR name IN [{", ".join(_RECORD_CHECKS)}] IF name IS NOT NULL] AS errors,
            {" + ".join(f"({name} IS NULL)::INT" for name in MEASURES)} AS defaults_used
        FROM usage_records
    )"""
VALID_RECORDS = f"""
    SELECT * FROM usage_records WHERE record_id IN (SELECT record_id FROM ({RECORD_VALIDATION_RESULTS}) WHERE is_valid)"""

_REQUEST_ARRAYS = """
    SELECT request_id,
        CASE WHEN json_type(body, '$.records') = 'ARRAY' THEN json_extract(body, '$.records[*]') END AS elements
    FROM (SELECT request_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_requests)"""
REQUEST_ELEMENTS = f"""
    SELECT request_id, (generate_subscripts(elements, 1) - 1)::INT AS record_no, unnest(elements) AS element
    FROM ({_REQUEST_ARRAYS})"""
REQUEST_VALIDATION_RESULTS = f"""
    WITH bad AS (
        SELECT request_id, count(*) AS bad_records, min(record_no) AS first_bad
        FROM ({REQUEST_ELEMENTS})
        WHERE ({_is_json_number_sql("msisdn", whole=True)} AND json_type(element, '$.date') = 'VARCHAR'
            AND {" AND ".join(map(_is_valid_measure_sql, MEASURES))}) IS NOT TRUE
        GROUP BY request_id
    )
    SELECT request_id,
        CASE WHEN elements IS NULL THEN 'malformed' WHEN len(elements) = 0 THEN 'empty'
            WHEN bad_records > 0 THEN 'invalid' ELSE 'accepted' END AS status,
        len(elements)::INT AS record_count,
        CASE WHEN elements IS NOT NULL THEN coalesce(bad_records, 0) END::INT AS bad_records,
        first_bad
    FROM ({_REQUEST_ARRAYS}) LEFT JOIN bad USING (request_id)"""
