"""Shared pieces of the DuckDB reference SQL (tables are views named as the tables).

The reference SQL restates each query independently of the Spark code, so
tests can compare the two engines over the same tables.
"""

from __future__ import annotations

# Regular expressions (RE2 syntax; full-match semantics).
SQL_INT = r"[+-]?[0-9]+"
SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
SQL_YMD = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def trim_control_sql(expr: str) -> str:
    """Remove leading and trailing characters U+0000..U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def int_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """SQL for a space-trimmed integer field, null when malformed or out of range."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{SQL_INT}') THEN TRY_CAST({t} AS {sql_type}) END)"


def decimal_sql(expr: str) -> str:
    """SQL for a space-trimmed plain decimal field, null when malformed."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{SQL_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END)"


def date_sql(expr: str) -> str:
    """SQL for a space-trimmed 'yyyy-M-d' field, null unless a real calendar date."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{SQL_YMD}') THEN TRY_CAST({t} AS DATE) END)"


def classified_sql(table: str, fields_expr: str, header: str, checks: list[tuple[str, str]],
                   values: dict[str, str]) -> str:
    """Every line of ``table`` with outcome, reason and typed values (valid lines only)."""
    reason = "CASE WHEN is_header THEN NULL " + " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in checks) + " END"
    raw = ", ".join(f"{expr} AS {name}" for name, expr in values.items())
    typed = ", ".join(f"CASE WHEN outcome = 'valid' THEN {name} END AS {name}" for name in values)
    return f"""
SELECT line_id, file_name, line_no, arrived_at, line, outcome, reason, {typed}
FROM (
  SELECT *, CASE WHEN is_header THEN 'header' WHEN reason IS NOT NULL THEN 'rejected'
                 ELSE 'valid' END AS outcome
  FROM (
    SELECT *, {reason} AS reason
    FROM (
      SELECT line_id, file_name, line_no, arrived_at, line, f, {header} AS is_header, {raw}
      FROM (SELECT *, {fields_expr} AS f FROM {table})
    )
  )
)"""


def valid_sql(classified: str, columns: list[str]) -> str:
    """SQL selecting the valid lines of a classified table."""
    return f"SELECT {', '.join(columns)} FROM ({classified}) WHERE outcome = 'valid'"


def rejected_sql(classified: str) -> str:
    """SQL selecting the rejected lines (raw text and reason) of a classified table."""
    return (f"SELECT line_id, file_name, line_no, line, reason FROM ({classified}) "
            "WHERE outcome = 'rejected'")
