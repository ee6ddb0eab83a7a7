"""Strict date parsing, and local time conversions independent of the session time zone."""

from frostline.functions.literals import sql_literal

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATE_PARTS = r"^0*[1-9][0-9]{0,3}-0*[0-9]{1,2}-0*[0-9]{1,2}\z"


def iso_date(text: str) -> str:
    """Parse a strict YYYY-MM-DD string as a date, or null if it is invalid."""
    return f"CASE WHEN {text} RLIKE {sql_literal(_ISO_DATE)} THEN try_cast({text} AS date) END"


def date_from_parts(year: str, month: str, day: str) -> str:
    """Build a date from year, month and day digit strings, or null if they don't form a valid date."""
    parts = ", ".join(f"CAST({part} AS int)" for part in (year, month, day))
    return f"""
        CASE WHEN concat({year}, '-', {month}, '-', {day}) RLIKE {sql_literal(_DATE_PARTS)}
             THEN CAST(try_make_timestamp_ntz({parts}, 0, 0, 0) AS date) END"""


def local_time(timestamp: str, time_zone: str) -> str:
    """Convert a timestamp to wall-clock time in ``time_zone``."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"convert_timezone('UTC', {sql_literal(time_zone)}, {utc_ntz})"


def local_date(timestamp: str, time_zone: str) -> str:
    """Convert a timestamp to its calendar date in ``time_zone``."""
    return f"CAST({local_time(timestamp, time_zone)} AS date)"


def local_minute(timestamp: str, time_zone: str) -> str:
    """Format a timestamp as 'YYYY-MM-DD HH:MM' in ``time_zone``."""
    return f"left(CAST({local_time(timestamp, time_zone)} AS string), 16)"


def season(day: str) -> str:
    """Map a date to its meteorological season, where winter is December to February."""
    return f"array('winter', 'spring', 'summer', 'autumn')[CAST(pmod(month({day}), 12) DIV 3 AS int)]"
