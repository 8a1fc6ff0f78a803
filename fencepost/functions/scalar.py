"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $: in Java regexes $ also matches before a final
# line break.
#
# Numbers as the feeds write them, matching what Python's float() accepts:
# an optional sign, digit runs with single underscores between digits, an
# optional point, an optional exponent; or nan / inf / infinity in any case.
# Underscores are checked first and then left out, so neither pattern repeats
# a group: Java's engine would need a stack frame for each repeat, and a line
# of thousands of digits would overflow the stack.
MISPLACED_UNDERSCORE = r"(^|[^0-9])_|_([^0-9]|\z)|[eE].*_"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SPECIAL_PATTERN = r"^[+-]?(?i:nan|inf|infinity)\z"

# White space trimmed around a feed value: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _is_plain_number(s: Column) -> Column:
    return ~s.rlike(MISPLACED_UNDERSCORE) & F.replace(s, F.lit("_"), F.lit("")).rlike(NUMBER_PATTERN)


def parse_float(c: Column) -> Column:
    """The text as a double when it is numeric, else NULL.

    NaN and the infinities are kept, as Python's float() keeps them.
    """
    s = _strip(c)
    low = F.lower(s)
    special = (
        F.when(low.rlike(r"^[+-]?nan\z"), F.lit(float("nan")))
        .when(low.rlike(r"^[+]?inf(inity)?\z"), F.lit(float("inf")))
        .when(low.rlike(r"^-inf(inity)?\z"), F.lit(float("-inf")))
    )
    plain = F.when(_is_plain_number(s), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))
    return F.coalesce(special, plain)


def digits_to_long(c: Column) -> Column:
    """ASCII-digit text as BIGINT, NULL when empty, not all digits, or too large."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


# Millisecond range that a Spark timestamp can hold.
_MAX_MILLIS = 9_223_372_036_854_775


def millis_to_timestamp(c: Column) -> Column:
    """The UTC instant ``c`` milliseconds after the epoch; NULL when out of range."""
    return F.when(c.between(-_MAX_MILLIS, _MAX_MILLIS), F.timestamp_millis(c))


def epoch_millis(ts: Column) -> Column:
    """A timestamp as whole seconds since the epoch, times 1000 (the feed's stamp)."""
    return F.unix_seconds(ts.cast("timestamp")) * 1000


# Clock time of the history export: H:M:S, each one or two ASCII digits.
CLOCK_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def clock_hour(c: Column) -> Column:
    """Hour of an ``H:M:S`` clock text, NULL unless H is 0-23 and M, S are 0-59."""
    ok = c.rlike(CLOCK_PATTERN)
    h = F.regexp_extract(c, CLOCK_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(c, CLOCK_PATTERN, 2).try_cast("int")
    s = F.regexp_extract(c, CLOCK_PATTERN, 3).try_cast("int")
    return F.when(ok & (h <= 23) & (m <= 59) & (s <= 59), h)


def daypart(hour: Column) -> Column:
    """Part of day: 0-11 morning, 12 noon, 13-15 evening, 16-23 night, else NULL."""
    return (
        F.when(hour.between(0, 11), "morning")
        .when(hour == 12, "noon")
        .when(hour.between(13, 15), "evening")
        .when(hour.between(16, 23), "night")
    )


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that counts and means skip it."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def l2_distance(a: Column, b: Column) -> Column:
    """Euclidean distance between two embeddings; NULL when either is NULL or
    their lengths differ."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), F.sqrt(total))


def with_once(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a filter on five fields of one parsed line would run the
    parse five more times.  A one-element ``inline`` is a generator, which
    filters on its output cannot be pushed through: the parse then runs once
    per row however many columns and filters read it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
