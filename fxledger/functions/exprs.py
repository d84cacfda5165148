"""Scalar column expressions.

All rate arithmetic stays in decimals: a mean is truncated toward zero at the
column's scale, and a reciprocal is computed with integer arithmetic so that
it rounds exactly once.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _dec

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default first day of a full history load.
DEFAULT_START = _dt.date(1999, 4, 1)

# Flag values of the business tables: 'O' means yes, 'N' means no.
YES = "O"
NO = "N"

# Maximum text widths of the observation CSV layout, in characters.
# Columns not listed and not in OBS_UNCHECKED have width 50.
OBS_WIDTHS = {
    "KEY": 20,
    "FREQ": 1,
    "EXR_SUFFIX": 1,
    "OBS_STATUS": 1,
    "COLLECTION": 1,
    "CURRENCY": 3,
    "CURRENCY_DENOM": 3,
    "TIME_FORMAT": 3,
    "SOURCE_AGENCY": 3,
    "UNIT": 3,
    "EXR_TYPE": 4,
    "UNIT_INDEX_BASE": 8,
    "TITLE": 100,
    "TITLE_COMPL": 100,
}
OBS_DEFAULT_WIDTH = 50
# Typed columns of the observation layout; their width is not checked.
OBS_UNCHECKED = ("OBS_VALUE", "TIME_PERIOD", "DECIMALS", "UNIT_MULT")

# The 32 columns of the observation CSV, in file order.
OBS_CSV_COLUMNS = (
    "KEY", "FREQ", "CURRENCY", "CURRENCY_DENOM", "EXR_TYPE", "EXR_SUFFIX",
    "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "OBS_CONF", "OBS_PRE_BREAK",
    "OBS_COM", "TIME_FORMAT", "BREAKS", "COLLECTION", "COMPILING_ORG",
    "DISS_ORG", "DOM_SER_IDS", "PUBL_ECB", "PUBL_MU", "PUBL_PUBLIC",
    "UNIT_INDEX_BASE", "COMPILATION", "COVERAGE", "DECIMALS", "NAT_TITLE",
    "SOURCE_AGENCY", "SOURCE_PUB", "TITLE", "TITLE_COMPL", "UNIT", "UNIT_MULT",
)

# Widths of the four loaded columns of the series catalogue CSV.
CATALOG_WIDTHS = {"KEY": 30, "CURRENCY": 3, "TITLE": 200, "TITLE_COMPL": 300}

# The 26 text columns of the series catalogue CSV: the observation layout
# without TIME_PERIOD and the five OBS_* columns.
CATALOG_CSV_COLUMNS = tuple(
    c for c in OBS_CSV_COLUMNS
    if c not in ("TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "OBS_CONF",
                 "OBS_PRE_BREAK", "OBS_COM")
)


def obs_width(column: str) -> int | None:
    """Width limit of an observation CSV column, None when unchecked."""
    if column in OBS_UNCHECKED:
        return None
    return OBS_WIDTHS.get(column, OBS_DEFAULT_WIDTH)


def store_column_name(csv_column: str) -> str:
    """Store column for a CSV column: lower case, COLLECTION renamed."""
    if csv_column == "KEY":
        return "series_key"
    if csv_column == "COLLECTION":
        return "collection_code"
    return csv_column.lower()


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL or empty text."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def nullif_empty(c) -> Column:
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_currency_code(c) -> Column:
    """Exactly three upper-case letters A-Z, no trimming."""
    return F.coalesce(col_(c).rlike(r"^[A-Z]{3}\z"), F.lit(False))


def parse_iso_date(c) -> Column:
    """Text as a date when it is a real yyyy-MM-dd date, else NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def is_feed_decimal(c, scale: int = 6, precision: int = 18) -> Column:
    """Optional minus, digits, optional point and at most `scale` decimals,
    fitting decimal(precision, scale)."""
    c = col_(c)
    shape = c.rlike(rf"^-?[0-9]+(\.[0-9]{{0,{scale}}})?\z")
    return F.coalesce(shape & c.try_cast(f"decimal({precision},{scale})").isNotNull(), F.lit(False))


def parse_feed_decimal(c, scale: int = 6, precision: int = 18) -> Column:
    """Feed decimal text as decimal(precision, scale); NULL when empty or
    malformed."""
    c = col_(c)
    return F.when(is_feed_decimal(c, scale, precision), c.try_cast(f"decimal({precision},{scale})"))


def is_integer_text(c) -> Column:
    """Optional minus and digits, within 64 bits."""
    c = col_(c)
    return F.coalesce(c.rlike(r"^-?[0-9]+\z"), F.lit(False)) & c.try_cast("bigint").isNotNull()


def parse_smallint_text(c) -> Column:
    c = col_(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("smallint"))


def truncate_decimal(c, scale: int) -> Column:
    """Truncate a decimal toward zero at `scale` digits."""
    c = col_(c)
    return F.when(c >= 0, F.floor(c, F.lit(scale))).otherwise(F.ceil(c, F.lit(scale)))


def truncated_mean(total, count, scale: int) -> Column:
    """sum / count truncated toward zero at `scale` decimals, as
    decimal(18, scale).  The quotient is exact to well over `scale` digits
    for any realistic count, so one truncation gives the exact result."""
    q = col_(total) / col_(count).cast("decimal(20,0)")
    return F.when(col_(count) > 0, truncate_decimal(q, scale).cast(f"decimal(18,{scale})"))


def reciprocal(value, in_scale: int, out_scale: int = 12, out_precision: int = 18,
               on_overflow: str = "fail") -> Column:
    """1 / value rounded half away from zero at `out_scale` decimals; NULL for
    zero or NULL.

    Integer arithmetic on the unscaled value keeps it exact: with
    value = n / 10^in_scale the result in units of 10^-out_scale is
    round(10^(in_scale + out_scale) / n) = (2 * 10^k + |n|) div (2 * |n|).
    A result with more integer digits than the output type holds raises an
    error (`on_overflow="fail"`) or gives NULL (`on_overflow="null"`).
    """
    v = col_(value)
    k = in_scale + out_scale
    int_digits = out_precision - out_scale
    n = F.abs(v * F.lit(10 ** in_scale)).cast("decimal(38,0)")
    # |1 / v| >= 10^int_digits does not fit; this also keeps the integer
    # quotient below 2^63.
    too_small = F.abs(v) * F.lit(10 ** int_digits) <= F.lit(1)
    quotient = _int_div(F.lit(_dec.Decimal(2 * 10 ** k)).cast("decimal(38,0)") + n,
                        n * F.lit(2).cast("decimal(38,0)"))
    signed = F.when(v < 0, -quotient).otherwise(quotient)
    # Multiplying by 10^-out_scale is exact at this precision.
    scaled = signed.cast("decimal(20,0)") * F.lit(_dec.Decimal(1).scaleb(-out_scale))
    out_type = f"decimal({out_precision},{out_scale})"
    overflow = (F.raise_error(F.lit("reciprocal does not fit " + out_type)).cast(out_type)
                if on_overflow == "fail" else F.lit(None).cast(out_type))
    return (F.when(v.isNull() | (v == 0), F.lit(None).cast(out_type))
            .when(too_small, overflow)
            .otherwise(scaled.cast(out_type)))


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative integral decimals: the
    remainder is exact, so (a - a % b) / b is an exact integer."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def day_interval_end(valid_from) -> Column:
    """End of a one-day validity interval: the next midnight minus 3 ms."""
    return col_(valid_from) + F.make_dt_interval(F.lit(0), F.lit(23), F.lit(59), F.lit(59.997))


def differs(a, b) -> Column:
    """NULL-safe inequality."""
    return ~col_(a).eqNullSafe(col_(b))


def in_business_scope(is_active="is_active", is_reference="is_reference") -> Column:
    """Active, non-reference business currency; only exact 'O' and 'N' count."""
    return F.coalesce((col_(is_active) == F.lit(YES)) & (col_(is_reference) == F.lit(NO)), F.lit(False))


def as_date(value) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        return F.lit(value).cast("date")
    return F.lit(value)


def as_timestamp_ntz(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")
