"""Column expressions for JSON, URLs, headers, responses and time. All of them run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(value))
