"""Parse string cells into exact decimal measures. Non-numeric values and overflows become null."""

from collections.abc import Callable
from dataclasses import dataclass

from frostline.functions.literals import sql_literal

MEASURE = "decimal(18,6)"

# Numeric format accepted in feeds. Stricter than a cast, which also accepts '+5', '.5' and '5.'.
NUMBER_PATTERN = r"^\s*-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\s*\z"
# Numbers that are safe to cast to decimal. A longer exponent, as in 1e-99999999, would stall the cast for hours, and a
# zero with a long exponent would overflow it. The excluded numbers are either 0 or out of range.
_CASTABLE = r"^\s*-?(?![0.]+[eE])[0-9]+(\.[0-9]+)?([eE][-+]?0*[0-9]{1,3})?\s*\z"
# A JSON array containing only nulls and unquoted numbers without an exponent.
_PLAIN_ARRAY = r"^\[[-0-9.,nul]*+\]\z"


def is_number(cell: str) -> str:
    """Check whether the string is numeric."""
    return f"({cell} RLIKE {sql_literal(NUMBER_PATTERN)})"


def number(cell: str, decimal_type: str = MEASURE) -> str:
    """Parse the cell as a decimal, rounding half away from zero."""
    return f"""CASE WHEN {cell} RLIKE {sql_literal(_CASTABLE)} THEN try_cast({cell} AS {decimal_type})
                    WHEN {is_number(cell)} AND try_cast({cell} AS double) = 0 THEN 0 END"""


def parse_decimal_array(json_array: str, decimal_type: str = MEASURE) -> str:
    """Parse a variant array into decimals, with the same semantics as ``number``.

    Nearly all arrays are plain numeric and take the ``from_json`` fast path. Those with malformed values or an
    overflow fall back to per-element parsing.
    """
    plain_or_empty = (
        f"regexp_extract(to_json({json_array}), {sql_literal(_PLAIN_ARRAY)}, 0)"
    )
    return f"""coalesce(
        from_json({plain_or_empty}, 'array<{decimal_type}>'),
        transform(try_cast({json_array} AS array<string>), cell -> {number("cell", decimal_type)}))"""


def round_measure(value: str, scale: int) -> str:
    """Round ``value`` to ``scale`` decimal places, half away from zero, and cast it to ``MEASURE``."""
    return f"try_cast(round({value}, {scale}) AS {MEASURE})"


def exact_average(value: str) -> str:
    """Aggregate decimals to their mean at a higher scale than ``avg``, so the result can safely be rounded again."""
    return f"try_divide(sum({value}), count({value}))"


@dataclass(frozen=True)
class Conversion:
    """A feed-to-warehouse unit conversion. ``decimal_type`` is chosen to avoid double rounding."""

    decimal_type: str
    of_number: Callable[[str], str]

    def of_cell(self, cell: str) -> str:
        """Parse a string cell and convert it to the warehouse unit."""
        return self.of_number(number(cell, self.decimal_type))


def _kmh_to_ms(kmh: str) -> str:
    """Compute ``kmh / 3.6`` to one decimal place, half away from zero, without expensive decimal division.

    Half a rounding step (0.05 m/s) is 0.18 km/h, so the number of whole half-steps determines the rounding.
    """
    half_steps = f"CAST({kmh} * 100 AS bigint) DIV 18"
    return f"CAST(round(({half_steps}) * 0.05, 1) AS {MEASURE})"


UNCHANGED = Conversion(MEASURE, lambda value: value)
TO_WHOLE = Conversion("decimal(10,0)", lambda value: f"try_cast({value} AS int)")
KMH_TO_MS = Conversion("decimal(27,15)", _kmh_to_ms)
METRES_TO_CM = Conversion(
    "decimal(13,3)", lambda metres: f"try_cast({metres} * 100 AS {MEASURE})"
)
