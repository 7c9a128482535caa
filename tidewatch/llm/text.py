"""Column expressions over whole texts that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A plain reuse of an expression inside a lambda would compute it again for
    every array element; a lambda variable holds the computed value.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, LOWER)


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of the text are in the regex class body ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def total(values: Column) -> Column:
    """Sum of an array of longs."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, v: acc + v)


def broadcast_if_small(frame: DataFrame, most_rows: int) -> DataFrame:
    """The frame marked for broadcast if it is counted to have ``most_rows`` rows at most, else as it is."""
    return F.broadcast(frame) if frame.limit(most_rows + 1).count() <= most_rows else frame


def running_totals(values: Column, width: int = 64) -> Column:
    """Sums of an array of longs up to each element, itself included.

    Sums are taken in slices of ``width`` first, so long arrays cost little more than short ones.
    """
    n_slices = ((F.size(values) - 1) / width).cast("int")
    slices = F.transform(F.sequence(F.lit(0), n_slices), lambda k: F.slice(values, k * width + 1, F.lit(width)))

    def joined(parts: Column) -> Column:
        def within(part: Column, before: Column) -> Column:
            return F.transform(part, lambda _, i: before + total(F.slice(part, F.lit(1), i + 1)))

        return let(F.transform(parts, total), lambda sums: F.flatten(F.transform(parts, lambda p, k: let(total(F.slice(sums, F.lit(1), k)), lambda b: within(p, b)))))

    return let(slices, joined)


def find_matches(text: Column, pattern: str, group: int = 0, context: int = 0) -> Column:
    """Leftmost non-overlapping matches: an array of ``start, end, found, part, before, after``.

    Positions are code points, the end exclusive. ``part`` is the text of
    ``group``; ``before`` and ``after`` are up to ``context`` characters around
    the match, neighbouring matches included. The text is split at the matches, so the
    lengths of the pieces give all positions in one pass over the text.
    """

    def before(v: Column, i: Column) -> Column:
        # Every match has a character or more, so this many pieces are enough.
        earlier = F.slice(v["ending"], F.greatest(i - context, F.lit(0)) + 1, F.least(i, F.lit(context)))
        return F.right(F.concat(F.array_join(earlier, ""), F.get(v["gaps"], i)), F.lit(context))

    def after(v: Column, i: Column) -> Column:
        return F.left(F.concat(F.get(v["gaps"], i + 1), F.array_join(F.slice(v["starting"], i + 2, F.lit(context)), "")), F.lit(context))

    def with_neighbours(v: Column) -> Column:
        """Each match with the gap before it, cut to its end, and with the gap after it, cut to its start."""
        ending = F.transform(v["found"], lambda m, i: F.right(F.concat(F.get(v["gaps"], i), m), F.lit(context)))
        starting = F.transform(v["found"], lambda m, i: F.left(F.concat(m, F.get(v["gaps"], i + 1)), F.lit(context)))
        parts = [v["parts"].alias("parts")] if group else []
        return F.struct(v["gaps"].alias("gaps"), v["found"].alias("found"), *parts, ending.alias("ending"), starting.alias("starting"))

    def placed(v: Column) -> Column:
        steps = F.transform(v["found"], lambda m, i: (F.length(F.get(v["gaps"], i)) + F.length(m)).cast("long"))

        def match(ends: Column) -> Column:
            return F.transform(
                v["found"],
                lambda m, i: F.struct(
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    m.alias("found"),
                    (F.get(v["parts"], i) if group else m).alias("part"),
                    (before(v, i) if context else F.lit("")).alias("before"),
                    (after(v, i) if context else F.lit("")).alias("after"),
                ),
            )

        return let(running_totals(steps), match)

    pieces = [F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")]
    if group:
        pieces.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("parts"))
    none = F.array().cast("array<struct<start:long,end:long,found:string,part:string,before:string,after:string>>")
    found = let(F.struct(*pieces), lambda v: let(with_neighbours(v), placed) if context else placed(v))
    return F.when(text.rlike(pattern), found).otherwise(none)


def write_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in the order of the array."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
