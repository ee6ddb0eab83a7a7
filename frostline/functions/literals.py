"""Render Python values as Spark SQL literals."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

Value = str | int | float | date | datetime


def sql_literal(value: Value) -> str:
    """Render ``value`` as a SQL literal. A float such as 0.5 becomes a decimal, which keeps thresholds exact."""
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        )  # Spark expands ${name}
        return f"'{escaped}'"
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("a time must carry a time zone")
        return f"TIMESTAMP '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def sql_literal_list(values: Iterable[Value]) -> str:
    """Render ``values`` as comma-separated literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(sql_literal(value) for value in values)
