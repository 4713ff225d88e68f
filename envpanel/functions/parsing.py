"""Column expressions that turn raw delivered text into typed values.

All of them are native Catalyst expressions (regular expressions, ``try_*``
casts, date arithmetic), so they stay inside whole-stage code generation and
never fail a job under ANSI mode: unreadable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with dot decimals, optional exponent.
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# An ISO day, optionally followed by a time of day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"

# Money suffixes and their multipliers: thousands and millions.
MONEY_SUFFIXES = {"K": 1_000.0, "M": 1_000_000.0}

# Begin times of storm events, as delivered: day, upper-case month name, two-digit year.
EVENT_TIME_FORMAT = "dd-MMM-yy HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain number, else NULL.

    ``' 2.5 '`` and ``'2e-5'`` are numbers; ``'n/a'``, ``''`` and ``'1,5'`` are not.
    """
    t = F.trim(_c(c))
    return F.when(t.rlike(f"^{NUMBER_PATTERN}$"), t.try_cast("double"))


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a plain number (NULL text gives false)."""
    return F.coalesce(F.trim(_c(c)).rlike(f"^{NUMBER_PATTERN}$"), F.lit(False))


def parse_iso_day(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text, optionally followed by a time, as a DATE; else NULL."""
    s = _c(c)
    # A cast reads a day much faster than a parser with a format, and takes no other text that has this pattern.
    return F.when(s.rlike(ISO_DAY_PATTERN), F.substring(s, 1, 10).try_cast("date"))


def wall_clock_day(c: Column | str) -> Column:
    """The date written at the start of a local timestamp text; its UTC offset is dropped, not applied.

    ``2015-01-01T00:00:00.000+05:30`` gives 2015-01-01, whatever the session time zone.
    """
    return parse_iso_day(c)


def parse_event_day(c: Column | str, first_year: int = 1950) -> Column:
    """``dd-MMM-yy HH:mm:ss`` text as a DATE, two-digit years meaning ``first_year`` to ``first_year + 99``.

    Month names match in any case. The parser reads ``yy`` as 2000-2099, so years at or after
    ``first_year + 100`` move back a century.
    """
    day = F.to_date(F.try_to_timestamp(_c(c), F.lit(EVENT_TIME_FORMAT)))
    return F.when(F.year(day) >= first_year + 100, F.add_months(day, -1200)).otherwise(day)


def parse_amount(c: Column | str, suffixes: dict[str, float] | None = None) -> Column:
    """Money text as a double: a number, optionally followed by a suffix that multiplies it.

    With the default suffixes ``2.5K`` is 2500 and ``3M`` is 3,000,000; lower case, ``B``, a
    bare suffix, empty text and NULL give NULL.
    """
    suffixes = MONEY_SUFFIXES if suffixes is None else suffixes
    s = _c(c)
    out = F.when(s.rlike(f"^{NUMBER_PATTERN}$"), s.try_cast("double"))
    for suffix, factor in suffixes.items():
        number = F.substring(s, 1, F.length(s) - len(suffix))
        out = out.when(
            s.rlike(f"^{NUMBER_PATTERN}{suffix}$"),
            number.try_cast("double") * F.lit(factor),
        )
    return out


def is_amount(c: Column | str, suffixes: dict[str, float] | None = None) -> Column:
    """True when money text is NULL or readable by :func:`parse_amount`."""
    suffixes = MONEY_SUFFIXES if suffixes is None else suffixes
    s = _c(c)
    alternatives = "|".join(suffixes)
    pattern = f"^{NUMBER_PATTERN}({alternatives})?$" if alternatives else f"^{NUMBER_PATTERN}$"
    return s.isNull() | s.rlike(pattern)


def county_key(c: Column | str) -> Column:
    """County or state name as a join key: blanks trimmed, upper case (Unicode-aware)."""
    return F.upper(F.trim(_c(c)))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates skip it."""
    v = _c(c)
    return F.when(~F.isnan(v), v)


def round_half_even(c: Column | str, scale: int) -> Column:
    """Half-even rounding, after rounding to 9 places so that binary noise cannot tip a tie."""
    return F.bround(F.round(_c(c), 9), scale)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(c), "month")
