"""DuckDB SQL expressions that implement the string parsing rules."""

NUMBER_PATTERN = r"' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *'"


def integer(text: str, type_name: str = "INTEGER") -> str:
    """Build SQL that parses a numeric string as an integer, truncating toward zero."""
    truncated = f"TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38, 18))) AS {type_name})"
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) THEN {truncated} END"


def real(text: str, type_name: str = "FLOAT") -> str:
    """Build SQL that parses a numeric string as a finite float or double."""
    value = f"TRY_CAST({text} AS {type_name})"
    return f"CASE WHEN regexp_full_match({text}, {NUMBER_PATTERN}) AND isfinite({value}) THEN {value} END"


def calendar_date(text: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` date; null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({text} AS DATE) END"


def twelve_hour_time(text: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd h:mm a`` timestamp; null if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\d (0?[1-9]|1[0-2]):\d\d [AP]M'"
    return f"CASE WHEN regexp_full_match(upper({text}), {pattern}) THEN try_strptime({text}, '%Y-%m-%d %I:%M %p') END"


def event_time(text: str) -> str:
    """Build SQL that parses a timestamp such as ``2024-03-06T05:17:00Z``; null if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ') END"


def is_json_object(text: str) -> str:
    """Build SQL that checks whether ``text`` is exactly one JSON object; false for null."""
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"
