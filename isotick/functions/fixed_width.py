"""Field extraction for fixed-width text lines."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Field(NamedTuple):
    """Unicode characters ``first`` to ``last`` (1-based, inclusive) of the ``line`` column."""

    first: int
    last: int

    @property
    def width(self) -> int:
        return self.last - self.first + 1

    @property
    def text(self) -> Column:
        """The untrimmed field value; truncated or empty if the line is too short."""
        return F.substring("line", self.first, self.width)

    @property
    def is_cut(self) -> Column:
        """Whether the field is truncated because the line is too short."""
        return F.length(self.text) < self.width
