"""Sum and mean helpers. Money is summed as decimals; only the final mean is a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY_SUM


def money_sum(amount: Column | str, data_type: str = MONEY_SUM) -> Column:
    """Sum amounts exactly, returning 0 for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(data_type)


def count_sum(count: Column | str) -> Column:
    """Sum integer counts, returning 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_mean(total: Column, count: Column) -> Column:
    """Divide ``total`` by ``count``, returning null if the count is 0."""
    return F.try_divide(total.cast("double"), count)
