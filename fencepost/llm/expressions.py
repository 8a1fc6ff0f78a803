"""Column expressions over whole texts that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def columns(**named: Column) -> Column:
    """A generator of one row with these columns, each computed once for all later uses."""
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in named.items()])))


def word_windows(words: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` words, in order; empty if there are fewer words.

    Hashes of adjacent runs are joined, doubling their length, so a run of 8
    takes three passes.  ``size`` is a power of two, or one more.
    """
    def joined(runs: Column, others: Column, step: int) -> Column:
        count = F.greatest(F.size(others) - step, F.lit(0))
        return F.zip_with(F.slice(runs, 1, count), F.slice(others, step + 1, count), lambda a, b: F.xxhash64(a, b))

    def grown(runs: Column, first: Column, length: int) -> Column:
        if length == size:
            return runs
        if 2 * length <= size:
            return bind(joined(runs, runs, length), lambda longer: grown(longer, first, 2 * length))
        return joined(runs, first, length)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: grown(hashes, hashes, 1))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """The first 1, 2, 3, ... of ``values`` joined to one (an array of BIGINT, none below 0).

    ``join`` adds, or takes the greater of, two numbers.  Each pass joins the
    array with itself moved by 1, 2, 4, ... places, so long arrays take few
    passes.
    """
    def moved(sums: Column, k: Column) -> Column:
        shifted = F.concat(F.array_repeat(F.lit(0).cast("long"), F.pow(F.lit(2), k).cast("int")), sums)
        return F.zip_with(sums, F.slice(shifted, 1, F.size(sums)), join)

    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    return F.aggregate(F.sequence(F.lit(0), passes - 1), values, moved)


#: Code points in the pieces of a text from which parts are cut.
PIECE = 4096


def cut_up(text: Column) -> Column:
    """``text`` in pieces of ``PIECE`` code points, from which :func:`part` takes parts."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))


def part(pieces: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` (from 0) up to ``end`` of a text that :func:`cut_up` gave.

    Only the pieces around it are read, while a substring is counted off from
    the start of the text.
    """
    first = F.floor(start / PIECE)
    around = F.slice(pieces, (first + 1).cast("int"), (F.floor((end - 1) / PIECE) - first + 1).cast("int"))
    found = F.substr(F.array_join(around, ""), (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))
    return F.when(end > start, found).otherwise("")


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as ``value, start, end``: code points from 0, end exclusive.

    The texts between matches give the places.
    """
    none = F.array().cast("array<struct<value:string,start:bigint,end:bigint>>")

    def placed(values: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda piece: F.length(piece).cast("long"))
        before = F.concat(F.array(F.lit(0).cast("long")), F.transform(values, lambda v: F.length(v).cast("long")))
        starts = F.slice(running(F.zip_with(between, before, lambda a, b: a + b), lambda a, b: a + b), 1, F.size(values))
        return F.zip_with(values, starts, lambda v, s: F.struct(v.alias("value"), s.alias("start"), (s + F.length(v)).alias("end")))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda values: F.when(F.size(values) == 0, none).otherwise(placed(values)))
