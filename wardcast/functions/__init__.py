"""Column expressions used inside the table operators."""

from wardcast.functions.text import (
    diagnosis_code,
    fold_accents,
    strip_ws,
    text_matches,
    title_case,
)
from wardcast.functions.numbers import (
    age_band_floor,
    coerce_number,
    distinct_with_null,
    duration_hours,
    year_from_period,
)
from wardcast.functions.dates import utc_date, iso_date

__all__ = [
    "age_band_floor",
    "coerce_number",
    "diagnosis_code",
    "distinct_with_null",
    "duration_hours",
    "fold_accents",
    "iso_date",
    "strip_ws",
    "text_matches",
    "title_case",
    "utc_date",
    "year_from_period",
]
