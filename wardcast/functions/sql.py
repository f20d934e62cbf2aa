"""SQL text for the same expressions as :mod:`wardcast.functions.text` and friends.

Stages written as one ``spark.sql`` statement use these snippets, so a whole
stage is planned in one call instead of hundreds of column-building calls.
"""

from __future__ import annotations

from wardcast.functions.numbers import DECIMAL


def quote(value: str) -> str:
    """A SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(values) -> str:
    return ", ".join(quote(v) if isinstance(v, str) else str(v) for v in values)


def strip_ws(x: str) -> str:
    return f"regexp_replace({x}, '(?U)^\\\\s+|\\\\s+$', '')"


def title_case(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_join(transform("
        f"regexp_extract_all({x}, '(\\\\pL+|\\\\PL+)', 1), "
        f"r -> concat(upper(substring(r, 1, 1)), lower(substring(r, 2)))), '') END"
    )


def age_band_floor(x: str, over_label: str = "Más de 99 años", over_value: int = 99) -> str:
    s = strip_ws(x)
    return (
        f"CASE WHEN {s} = {quote(over_label)} THEN {over_value} "
        f"ELSE try_cast(nullif(regexp_extract({s}, '^(\\\\d+)', 1), '') AS INT) END"
    )


def year_from_period(x: str) -> str:
    return f"try_cast(substring(cast({x} AS STRING), 1, 4) AS INT)"


def diagnosis_code(x: str) -> str:
    return strip_ws(f"substring_index({x}, ' - ', 1)")


def coerce_number(x: str) -> str:
    return f"CASE WHEN {strip_ws(x)} RLIKE {quote(DECIMAL)} THEN try_cast({strip_ws(x)} AS DOUBLE) END"
