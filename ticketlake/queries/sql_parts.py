"""DuckDB SQL fragments shared by the queries' ``*_SQL`` constants."""

from ticketlake.queries.common import REPORTING_TIME
from ticketlake.schema import CURATED_FIELDS, TICKET_FIELDS, TIMESTAMP_FIELDS

NOW = f"TIMESTAMP '{REPORTING_TIME}'"
CURATED_COLUMNS = ", ".join(CURATED_FIELDS)
TICKET_COLUMNS = ", ".join(TICKET_FIELDS)
IS_OPEN = "status NOT IN ('Resolved', 'Closed')"
IS_FINISHED = "status IN ('Resolved', 'Closed')"
IS_WORKING = "status IN ('Open', 'In Progress', 'Waiting on Customer')"


def sql_micros(start: str, end: str) -> str:
    """Return SQL for the elapsed time in microseconds."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def sql_elapsed_hours(start: str, end: str) -> str:
    """Return SQL for the elapsed time in fractional hours."""
    return f"({sql_micros(start, end)} / 3.6e9)"


def sql_whole_hours(start: str, end: str) -> str:
    """Return SQL for the elapsed time truncated to whole hours."""
    return f"CAST(trunc({sql_elapsed_hours(start, end)}) AS BIGINT)"


def sql_rounded_divide(dividend: str, divisor: str) -> str:
    """Return SQL for exact integer division, rounded half away from zero."""
    return (
        f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // (2 * {divisor})))"
    )


def sql_percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded to one decimal place."""
    return f"({sql_rounded_divide(f'1000 * {numerator}', f'nullif({denominator}, 0)')} / 10)"


def sql_parse_timestamp(expr: str) -> str:
    """Return SQL that parses a raw timestamp string and converts it to UTC."""
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?"
    local_ts = (
        rf"try_cast(regexp_extract({expr}, '^.{{19}}(\.\d{{1,6}})?') AS TIMESTAMP)"
    )
    zone = (
        rf"regexp_extract({expr}, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes'])"
    )
    minutes = f"try_cast({zone}.hours AS INT) * 60 + try_cast({zone}.minutes AS INT)"
    offset = f"coalesce(if({zone}.sign = '-', -1, 1) * ({minutes}), 0)"
    return f"if(regexp_full_match({expr}, '{pattern}'), {local_ts} - to_minutes({offset}), NULL)"


RESOLUTION_HOURS = sql_whole_hours("created_at", "resolved_at")
RESOLUTION_CENTIHOURS = sql_rounded_divide(
    sql_micros("created_at", "resolved_at"), "36000000"
)
DAYS_OPEN = (
    f"if(resolved_at IS NULL, {sql_micros('created_at', NOW)} // 86400000000, NULL)"
)
BREACHED_COUNT = "count(*) FILTER (sla_breached)"

TYPED_FROM_RAW = ", ".join(
    f"{sql_parse_timestamp(name)} AS {name}" if name in TIMESTAMP_FIELDS else name
    for name in CURATED_FIELDS
)

LATEST_VERSION_WINDOW = (
    "PARTITION BY ticket_id ORDER BY updated_at DESC, delivery_id DESC"
)
CURRENT_VERSIONS = f"(SELECT * FROM ticket_updates QUALIFY row_number() OVER ({LATEST_VERSION_WINDOW}) = 1)"

TICKET_FILE_LINES = """(
    SELECT *,
           if(json_valid(raw_line), if(json_type(raw_line) = 'OBJECT', raw_line, NULL), NULL) AS doc
    FROM landing_lines WHERE ends_with(file_name, '.jsonl') AND NOT contains(file_name, '/')
)"""

_TEXT_FROM_JSON = ", ".join(
    f"doc ->> '$.{name}' AS {name}"
    for name in TICKET_FIELDS
    if name not in ("model_year", "sla_breached")
)

PARSED_LINES = rf"""(
    SELECT *, CASE WHEN regexp_full_match(raw_line, '[ \t\n\v\f\r]*') THEN 'blank'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN model_year IS NULL THEN 'bad_model_year'
                   WHEN coalesce(market, '') = '' THEN 'no_market'
                   ELSE 'written' END AS outcome
    FROM (
        SELECT file_name, line_no, raw_line, doc, {_TEXT_FROM_JSON},
               if(json_type(doc, '$.model_year') IN ('BIGINT', 'UBIGINT'),
                  try_cast(doc ->> '$.model_year' AS INT), NULL) AS model_year,
               if(json_type(doc, '$.sla_breached') = 'BOOLEAN',
                  (doc ->> '$.sla_breached') = 'true', NULL) AS sla_breached
        FROM {TICKET_FILE_LINES}
    )
)"""
