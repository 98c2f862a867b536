"""Row-level column expressions that have no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima, using doubling to avoid quadratic time."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(exponents, lambda k: (2**k).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``(start, end, value)`` of a capture group for each leftmost, non-overlapping match.

    Offsets are in code points. The group must end where the match ends. Text with no match is
    scanned only once.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            regexp_extract_all(text, lit(pattern), group) if group else matches,
            prefix_scan(strides, lambda left, right: left + right),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)
