"""Matches of a pattern in texts with their places, as SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start: int, kind: string, end: int>"
MATCH = "struct<start: int, end: int, match: string, gap: string>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _summed(numbers: Column) -> Column:
    """Running sums; each step copies what is done, so this is for short arrays."""
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
    return F.aggregate(numbers, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(last(done) + x)))


def running_sums(numbers: Column) -> Column:
    """Running sums of an int array, in parts of about the root of its length. ``numbers`` is computed many times: see ``let``."""
    def joined(parts: Column) -> Column:
        before = _summed(F.transform(parts, lambda p: F.element_at(p, -1)))
        shift = lambda sums, i: F.when(i > 0, F.get(sums, i - 1)).otherwise(0)
        return let(before, lambda sums: F.flatten(F.transform(parts, lambda p, i: let(shift(sums, i), lambda add: F.transform(p, lambda x: x + add)))))

    def parts(width: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), width)
        return F.transform(starts, lambda s: _summed(F.slice(numbers, s, width)))

    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    return F.when(F.size(numbers) > 0, let(let(width, parts), joined)).otherwise(F.array().cast("array<int>"))


def matches_with_gaps(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: an array of (start, end, match, gap), the gap being the text since the match before."""
    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["match"]))
        entry = lambda p, end: F.struct((end - F.length(p["match"])).alias("start"), end.alias("end"), p["match"].alias("match"), p["gap"].alias("gap"))
        return F.zip_with(pairs, let(lengths, running_sums), entry)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(found, lambda ms: F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(ms)), ms, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))))
    none = F.array().cast(f"array<{MATCH}>")
    return F.when(text.rlike(pattern), let(pairs, placed).cast(f"array<{MATCH}>")).otherwise(none)
