"""Integer arithmetic that rounds towards negative infinity, for grid and time bucketing."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to the nearest multiple of `step`."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Return floor(value / step), exact for every 64-bit integer."""
    return call_function("div", floor_to(value, step), lit(step))
