"""Column expressions shared by the operators.

All helpers build JVM-side expressions, so they stay inside whole-stage
code generation. Decimal helpers narrow their operands before dividing:
Spark keeps at least 6 fractional digits of a quotient, and more only when the
operand precisions leave room, so a narrow operand keeps the quotient exact
enough for a following half-up rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace at either end, Unicode-aware like Python's str.strip().
_EDGE_BLANKS = r"(?U)^\s+|\s+$"


def dec(col: Column, precision: int, scale: int) -> Column:
    """Cast to ``decimal(precision, scale)``."""
    return col.cast(f"decimal({precision},{scale})")


def dec_lit(value, precision: int, scale: int) -> Column:
    """A decimal literal of an exact type."""
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def pct(num: Column, den: Column, scale: int = 2) -> Column:
    """``round(num / den * 100, scale)`` with an exact quotient; NULL when den is 0."""
    quotient = F.try_divide(dec(num, 24, 4), dec(den, 24, 4))
    return F.round(quotient * dec_lit(100, 3, 0), scale)


def exact_mean(col: Column) -> Column:
    """Mean of a decimal column as sum / count, so the quotient keeps 18 digits."""
    return F.try_divide(dec(F.sum(col), 24, 4), dec(F.count(col), 18, 0))


def count_ids(col: str, unique: bool) -> Column:
    """How many different ids a group has. Where all ids are known to be ``unique``, they
    need not be compared."""
    return F.count(col) if unique else F.count_distinct(col)


def blank_to_null(col: Column) -> Column:
    """NULL for an empty string. Refers to ``col`` once, so nested helpers
    never duplicate their input expression."""
    return F.get(F.filter(F.array(col), lambda v: v != ""), 0)


def clean_text(col: Column) -> Column:
    """Strip blanks, tabs and newlines at both ends; blank becomes NULL."""
    return blank_to_null(F.regexp_replace(col.cast("string"), _EDGE_BLANKS, ""))


def _canonical_timestamp(text: Column) -> Column:
    # Rewritten forms use '#' between date and time; only they are accepted.
    valid = F.regexp_extract(text, r"^(\d{4}-\d{1,2}-\d{1,2}#\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?)$", 1)
    return F.regexp_replace(blank_to_null(valid), "#", " ").try_cast("timestamp_ntz")


def parse_api_timestamp(col: Column) -> Column:
    """Parse POS API date text to ``timestamp_ntz``.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` with an optional
    fraction (digits past the sixth are truncated) and day-first
    ``dd/MM/yyyy`` at midnight. Anything else, or an impossible date, is NULL.
    """
    s = F.regexp_replace(col.cast("string"), _EDGE_BLANKS, "")
    iso = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:(\.\d{1,6})\d*)?$", "$1#$2$3")
    dmy = F.regexp_replace(iso, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1#00:00:00")
    return _canonical_timestamp(dmy)


def parse_sheet_timestamp(col: Column) -> Column:
    """Parse spreadsheet date text: ``dd/MM/yyyy``, ``dd/MM/yyyy HH:mm`` or ``yyyy-MM-dd``."""
    s = F.regexp_replace(col.cast("string"), _EDGE_BLANKS, "")
    dmy_hm = F.regexp_replace(s, r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$", "$3-$2-$1#$4:$5:00")
    dmy = F.regexp_replace(dmy_hm, r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1#00:00:00")
    ymd = F.regexp_replace(dmy, r"^(\d{4}-\d{2}-\d{2})$", "$1#00:00:00")
    return _canonical_timestamp(ymd)


def parse_plain_decimal(col: Column, precision: int, scale: int) -> Column:
    """Parse plain decimal text (optional sign, digits, optional fraction).

    Rounds half away from zero to ``scale``; other text, and values that do
    not fit, become NULL.
    """
    s = F.regexp_replace(col.cast("string"), _EDGE_BLANKS, "")
    plain = blank_to_null(F.regexp_extract(s, r"^([+-]?(\d+(\.\d*)?|\.\d+))$", 1))
    return F.round(plain.try_cast("decimal(38,18)"), scale).try_cast(f"decimal({precision},{scale})")


def canonical_text(col: Column, data_type) -> Column:
    """Render a value for change digests: decimals with two places, timestamps
    to the microsecond, other values as text; NULL as ``\\N``."""
    from pyspark.sql import types as T

    if isinstance(data_type, T.DecimalType):
        rendered = col.cast("decimal(38,2)").cast("string")
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        rendered = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(data_type, T.DateType):
        rendered = F.date_format(col, "yyyy-MM-dd")
    else:
        rendered = col.cast("string")
    return F.coalesce(rendered, F.lit("\\N"))


def row_digest(df, columns: list[str]) -> Column:
    """Lower-hex MD5 of the columns' canonical text joined by ``|``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [canonical_text(F.col(c), types[c]) for c in columns]
    return F.md5(F.concat_ws("|", *parts))
