"""Text cleaners: names, countries, product names, phones and column headers.

Every function here returns a Spark ``Column`` built from JVM-side built-ins
(``regexp_replace``, ``initcap``, ``trim``...), so the cleaners stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col

# Characters deleted from a header after spaces have become underscores.
HEADER_DELETED_CHARS = [",", ";", "{", "}", "(", ")", "\n", "\t", "="]

# Marker a spreadsheet export writes into a cell whose formula failed.
ERROR_MARKER = "#ERROR!"

# A phone needs at least this many digits (extension digits included).
MIN_PHONE_DIGITS = 7


def sanitize_header(name: str) -> str:
    """Make a raw header safe as a column name.

    Outer whitespace is stripped, each space becomes ``_`` and the characters
    ``, ; { } ( ) =``, newline and tab are deleted. Case, ``-`` and ``.`` stay.
    ``"Price (USD)"`` gives ``"Price_USD"``.
    """
    out = name.strip().replace(" ", "_")
    for ch in HEADER_DELETED_CHARS:
        out = out.replace(ch, "")
    return out


def sanitize_header_col(col) -> Column:
    """Column form of :func:`sanitize_header`, for headers stored as data."""
    c = as_col(col)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    underscored = F.regexp_replace(stripped, " ", "_")
    return F.regexp_replace(underscored, r"[,;{}()\n\t=]", "")


def title_case(col) -> Column:
    """Trim outer spaces and upper-case the first letter of each space-separated word.

    Inner spacing and punctuation stay: ``"o'neil-SMITH"`` gives ``"O'neil-smith"``.
    """
    return F.initcap(F.trim(as_col(col)))


def clean_text(col, keep_digits: bool = False) -> Column:
    """Reduce text to ASCII letters (and digits when ``keep_digits``), title-cased.

    Every other character becomes a space, runs of spaces collapse to one,
    outer spaces go and each word is title-cased. Junk-only text gives the
    empty string; NULL stays NULL. ``"ma9ry 42"`` gives ``"Ma Ry"``, or
    ``"Ma9ry 42"`` when digits are kept.
    """
    pattern = r"[^A-Za-z0-9 ]" if keep_digits else r"[^A-Za-z ]"
    spaced = F.regexp_replace(as_col(col), pattern, " ")
    collapsed = F.regexp_replace(spaced, r"\s+", " ")
    return F.initcap(F.trim(collapsed))


def is_blank(col) -> Column:
    """True for NULL, the empty string and all-space text."""
    c = as_col(col)
    return c.isNull() | (F.trim(c) == "")


def null_if_error(col) -> Column:
    """NULL when the value holds the spreadsheet error marker or is blank."""
    c = as_col(col)
    return F.when(c.contains(ERROR_MARKER) | is_blank(c), F.lit(None).cast("string")).otherwise(c)


def digit_count(col) -> Column:
    """Number of ASCII digits in the text, 0 for NULL."""
    return F.coalesce(F.length(F.regexp_replace(as_col(col), r"[^0-9]", "")), F.lit(0))


def phone_extension(col) -> Column:
    """First run of digits directly after ``x`` or ``X``; NULL when there is none."""
    ext = F.regexp_extract(as_col(col), r"[xX]([0-9]+)", 1)
    return F.when(ext != "", ext)


def clean_phone(col, repeat_extension: bool = True) -> Column:
    """Validate a phone as written.

    NULL when it holds ``#ERROR!``, is blank, or has fewer than seven digits in
    all (extension digits count). Valid text is kept exactly as written, not
    trimmed. With ``repeat_extension`` (the landed behaviour) an extension is
    appended once more as ``" x<digits>"``, so ``555-0100x12`` becomes
    ``555-0100x12 x12``; without it valid text is returned unchanged.
    """
    c = null_if_error(col)
    valid = F.when(digit_count(c) >= MIN_PHONE_DIGITS, c)
    if not repeat_extension:
        return valid
    ext = phone_extension(c)
    return F.when(ext.isNotNull(), F.concat(valid, F.lit(" x"), ext)).otherwise(valid)


def phone_reject_reason(col) -> Column:
    """Why :func:`clean_phone` drops a phone: error_marker, blank, too_short or NULL."""
    c = as_col(col)
    return (
        F.when(c.contains(ERROR_MARKER), F.lit("error_marker"))
        .when(is_blank(c), F.lit("blank"))
        .when(digit_count(c) < MIN_PHONE_DIGITS, F.lit("too_short"))
    )


def has_extension(col) -> Column:
    """True when an ``x`` or ``X`` is directly followed by a digit."""
    return F.coalesce(as_col(col).rlike(r"[xX][0-9]"), F.lit(False))
