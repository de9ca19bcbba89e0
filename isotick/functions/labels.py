"""Column expressions for labelling rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rollup_grain(*labels: str) -> Column:
    """Label a rollup row with its grain. Order ``labels`` from finest grain to grand total."""
    return F.get(F.lit(list(labels)), F.bit_count(F.grouping_id()))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )
