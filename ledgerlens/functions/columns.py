"""Column expressions shared by the operators.

Every helper returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation and works under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: ColumnOrName) -> Column:
    """The value as a double with NaN turned into NULL.

    Statistics skip missing values and a NaN never passes a comparison, so
    NaN is treated as missing everywhere an operator reads a number.
    """
    x = col(c).cast("double")
    return F.when(~F.isnan(x), x)


def flag_number(c: ColumnOrName) -> Column:
    """A 0/1 flag (int or boolean) as a double, NaN as NULL."""
    return clean_double(col(c).cast("double"))


def sum_or_zero(c: ColumnOrName) -> Column:
    """Sum of the non-null values; 0.0 when there are none."""
    return F.coalesce(F.sum(clean_double(c)), F.lit(0.0))


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round a double to ``digits`` places, ties to even, on the binary value.

    Scales by ``10**digits``, rounds to the nearest integer with ties to
    even and scales back, so 0.125 gives 0.12 and 1.015 gives 1.01 at two
    places. ``F.round`` rounds half up and ``F.bround`` rounds the decimal
    text form, and both give other answers for such values.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


WHITE_SPACE = " \t\n\x0b\f\r"
YMD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def ymd_text_status(c: ColumnOrName) -> tuple[Column, Column]:
    """Parse ``YYYY-MM-DD`` text after trimming white space.

    Returns ``(date, is_bad)``: blank text and NULL give a NULL date and are
    not bad; text of the form YYYY-MM-DD naming a real calendar date gives
    that date; anything else gives a NULL date and ``is_bad`` true.
    """
    t = F.btrim(col(c), F.lit(WHITE_SPACE))
    parsed = F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    is_bad = t.isNotNull() & (t != "") & parsed.isNull()
    return parsed, is_bad


def parse_ymd_strict(c: ColumnOrName, name: str = "date") -> Column:
    """Parse ``YYYY-MM-DD`` text into a date; fail the job on any other text.

    Blank text and NULL become NULL. A value that is not a real calendar date
    raises an error when the row is evaluated, so the whole job fails.
    """
    parsed, is_bad = ymd_text_status(c)
    return F.when(
        is_bad,
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), col(c))).cast("date"),
    ).otherwise(parsed)


TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?$"


def parse_timestamp_strict(c: ColumnOrName, name: str = "time") -> Column:
    """Parse date text with an optional time of day; fail the job on other text.

    White space around the text is ignored, blank text and NULL become NULL,
    a missing time of day is midnight and microseconds are kept.
    """
    t = F.btrim(col(c).cast("string"), F.lit(WHITE_SPACE))
    parsed = F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))
    bad = (t != "") & parsed.isNull()
    error = F.raise_error(F.concat(F.lit(f"unparseable {name}: "), t)).cast("timestamp_ntz")
    return F.when(bad, error).otherwise(parsed)


def decimal_overflows(c: ColumnOrName, precision: int, scale: int) -> Column:
    """True when a non-null number does not fit NUMERIC(precision, scale).

    The value is rounded half up to ``scale`` places first; it overflows
    when the rounded absolute value reaches ``10**(precision - scale)``.
    """
    x = col(c)
    return x.isNotNull() & x.try_cast(DecimalType(precision, scale)).isNull()


def text_too_long(c: ColumnOrName, limit: int) -> Column:
    """True when a non-null text has more than ``limit`` characters."""
    return F.coalesce(F.char_length(col(c)) > limit, F.lit(False))


def double_text(c: ColumnOrName) -> Column:
    """A double as its shortest round-trip text, in the usual Python form.

    Plain notation with at least one decimal for magnitudes from 1e-4 up to
    1e16 (``45.2``, ``10000000.0``), scientific otherwise (``1e+16``,
    ``1.5e-05``). Spark's own cast prints ``1.0E7`` for ten million, so the
    plain range is rebuilt from the exact decimal digits of the value.
    """
    x = col(c).cast("double")
    plain = F.regexp_replace(
        F.regexp_replace(x.cast(DecimalType(38, 21)).cast("string"), r"0+$", ""),
        r"\.$",
        ".0",
    )
    java = x.cast("string")
    mantissa = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exponent = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    exp_text = F.concat(
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exponent).cast("string"), 2, "0"),
    )
    scientific = F.concat(mantissa, F.lit("e"), exp_text)
    magnitude = F.abs(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(magnitude == 0, F.when(java.startswith("-"), "-0.0").otherwise("0.0"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), plain)
        .otherwise(scientific)
    )


def value_text(c: ColumnOrName, data_type: str) -> Column:
    """A raw value as text for reports: doubles in round-trip form."""
    if data_type == "double":
        return double_text(c)
    return col(c).cast("string")
