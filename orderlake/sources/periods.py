"""Granularity of time-partitioned tables: monthly, or daily for high data volumes."""

import calendar
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import DayRange, year_month_key

GRAIN_CONF_KEY = "spark.orderlake.grain"


class Grain(StrEnum):
    """Partition granularity, with keys such as 202506 for a month and 20250618 for a day."""

    MONTH = "month"
    DAY = "day"

    @classmethod
    def for_new_tables(cls, spark: SparkSession) -> "Grain":
        return cls(spark.conf.get(GRAIN_CONF_KEY, cls.MONTH.value))

    def number(self, day: date) -> int:
        """Return the key of the partition that contains ``day``."""
        month_key = day.year * 100 + day.month
        return month_key if self is Grain.MONTH else month_key * 100 + day.day

    def number_column(self, date_col: Column) -> Column:
        """Return the partition key expression for a date column, equivalent to ``number``."""
        month_key = year_month_key(date_col)
        return (
            month_key
            if self is Grain.MONTH
            else month_key * 100 + F.dayofmonth(date_col)
        )

    def period_of(self, day: date) -> DayRange:
        """Return the date range of the partition that contains ``day``."""
        if self is Grain.DAY:
            return DayRange(day, day)
        days_in_month = calendar.monthrange(day.year, day.month)[1]
        return DayRange(day.replace(day=1), day.replace(day=days_in_month))

    def overlaps(self, key: int, days: DayRange) -> bool:
        return (
            self.number(days.first or date.min)
            <= key
            <= self.number(days.last or date.max)
        )
