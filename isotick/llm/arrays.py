"""Column expression helpers for arrays of words, lines or spans within a single text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an integer array; 0 must be the identity of ``combine``.

    Appending to an accumulator would copy it for each element. Instead, each element is combined
    with the one 1, 2, 4, ... positions before it (a Hillis-Steele scan), which is ``O(n log n)``.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.ifnull(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(levels, array, scan_step)

    return bind_once(values, scan)
