"""Money: rounding to cents, exact totals and price text.

Exact totals of amounts already rounded to cents are computed as a sum of
integer cents. That is exact, fits a fixed-width hash-aggregate buffer (so it
stays in code-generated, map-side-combined aggregation) and, divided by 100 at
the end, gives the same double as summing decimals and rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._cols import as_col


def is_amount(col) -> Column:
    """Whether a double is a finite number; NaN and infinities are no amounts of money."""
    return F.abs(as_col(col)) < float("inf")


def round_cents(col) -> Column:
    """Round half away from zero to 2 places, reading the double as its shortest text.

    ``1.005`` gives ``1.01`` and ``-1.005`` gives ``-1.01``. NaN and infinities become NULL.
    """
    c = as_col(col)
    return F.when(is_amount(c), F.round(c, 2))


def to_cents(col) -> Column:
    """Whole cents of an amount that is already rounded to cents (NaN, infinities and NULL give NULL)."""
    c = as_col(col)
    return F.when(is_amount(c), F.rint(c * 100).cast("long"))


def total_cents(col) -> Column:
    """Aggregate: exact total of cent amounts as a double; NULL when no value is non-NULL."""
    return (F.sum(to_cents(col)) / F.lit(100.0)).cast("double")


def total_exact(col, scale: int = 8) -> Column:
    """Aggregate: exact total of raw doubles, rounded half up to 2 places, as a double.

    Each double is read as its shortest decimal text (scale digits kept), the
    decimals are summed exactly, then rounded. NaN and infinities are skipped like NULL.
    """
    c = as_col(col)
    dec = F.when(is_amount(c), c.cast(f"decimal(38,{scale})"))
    return F.round(F.sum(dec), 2).cast("double")


# Price text: optional leading $, digits with optional thousands commas, up
# to two decimals, optionally followed by " USD".
PRICE_REGEX = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?( USD)?\z"


def parse_price(col) -> Column:
    """Price text to ``decimal(12,2)``: ``$1,234.50`` and ``12.5 USD`` convert, ``n/a`` does not."""
    t = F.trim(as_col(col))
    number = F.regexp_replace(F.regexp_replace(t, r"^\$|,| USD$", ""), r"\s", "")
    return F.when(t.rlike(PRICE_REGEX), number.try_cast("decimal(12,2)"))
