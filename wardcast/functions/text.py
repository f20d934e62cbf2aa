"""Text normalisation expressions (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals and their plain forms, applied after upper-casing.
_ACCENTED = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUNC"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded(c, encoding: str) -> Column:
    """The text of raw lines, which Spark reads as UTF-8 whatever their encoding."""
    return _col(c) if encoding.upper() == "UTF-8" else F.decode(_col(c).cast("binary"), encoding)


def strip_ws(c) -> Column:
    """Remove all Unicode white space at both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case the rest.

    ``initcap`` only starts words after spaces, giving ``O'higgins``; this
    splits the text into runs of letters and non-letters and capitalises each
    letter run, so ``o'capama`` becomes ``O'Capama`` and ``a-ñante`` ``A-Ñante``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def fold_accents(c) -> Column:
    """Upper-case and drop accents, combining marks included, so names compare regardless of spelling."""
    return F.translate(F.regexp_replace(F.upper(_col(c)), r"\p{M}", ""), _ACCENTED, _PLAIN)


def diagnosis_code(c) -> Column:
    """The code before the first ``' - '`` of a ``'CODE - label'`` text, trimmed."""
    return strip_ws(F.substring_index(_col(c), " - ", 1))


def text_matches(c, pattern: str) -> Column:
    """Case-sensitive, unanchored regex search; null text never matches."""
    return F.coalesce(_col(c), F.lit("")).rlike(pattern) & _col(c).isNotNull()
