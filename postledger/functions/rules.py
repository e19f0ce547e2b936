"""Named row-level checks."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, when


def true_condition_names(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
