"""Running totals and cuts inside arrays and texts, in time that grows with their length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Numbers added up together, and characters cut out together.
BLOCK, CHUNK = 256, 8192


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every number, all numbers before it combined, 0 for the first.

    ``combine`` is a sum or a maximum of numbers from 0 up. Blocks are combined first,
    so no step looks at more than a block or the list of blocks.
    """

    def fold(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), combine)

    def earlier(part: Column) -> Column:
        return F.transform(part, lambda _, i: fold(F.slice(part, F.lit(1), i)))

    def over(blocks: Column) -> Column:
        heads = let(F.transform(blocks, fold), earlier)
        return F.flatten(F.zip_with(blocks, heads, lambda block, head: F.transform(earlier(block), lambda x: combine(head, x))))

    def cut(given: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(given), F.lit(1)), F.lit(BLOCK))
        return F.transform(begins, lambda at: F.slice(given, at, F.lit(BLOCK)))

    return let(let(numbers, cut), over)


def cuts(text: Column, spans: Column) -> Column:
    """The parts of a text at the given spans (``start`` from 0 and ``length``, in characters)."""
    begins = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(CHUNK))

    def part(chunks: Column, s: Column) -> Column:
        first = F.floor(s["start"] / CHUNK).cast("int")
        count = F.floor((s["start"] + s["length"]) / CHUNK).cast("int") - first + 1
        return F.substr(F.array_join(F.slice(chunks, first + 1, count), ""), s["start"] - first * CHUNK + 1, s["length"])

    return let(F.transform(begins, lambda at: F.substr(text, at, F.lit(CHUNK))), lambda chunks: F.transform(spans, lambda s: part(chunks, s)))
