"""UTC days, hours and ranges, worked out from the epoch so that no session time zone moves them."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# The most ranges that a filter tests one by one; hundreds of them would not even compile.
MAX_FILTER_RANGES = 24


class DayRange(NamedTuple):
    """Whole UTC days from ``first`` to ``last``, both included; None leaves that side open."""

    first: date | None = None
    last: date | None = None


def to_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a time without a zone is taken to be UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def default_to_now(moment: datetime | None) -> datetime:
    """The given time, or else the clock's."""
    return moment or datetime.now(UTC)


def days_before(moment: datetime, days: int) -> date:
    """The UTC date that lies ``days`` before that of ``moment``."""
    return to_utc(moment).date() - timedelta(days=days)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return F.timestamp_micros(
        F.lit((to_utc(moment) - EPOCH) // timedelta(microseconds=1))
    )


def floor_time(moment: Column | str, seconds: int = 1) -> Column:
    """The start of the second, minute or hour that holds a timestamp."""
    epoch = F.unix_seconds(moment)
    return F.timestamp_seconds(
        epoch if seconds == 1 else epoch - F.pmod(epoch, F.lit(seconds))
    )


def utc_day(moment: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """The timestamp at which a UTC date begins."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def year_month_key(day: Column) -> Column:
    """A date's month as year * 100 + month."""
    return F.year(day) * 100 + F.month(day)


def merge_ranges(ranges: Iterable[DayRange]) -> list[DayRange]:
    """Join closed ranges that overlap or touch, and sort them."""
    merged: list[DayRange] = []
    for first, last in sorted(ranges):
        if merged and (first - merged[-1].last).days <= 1:
            merged[-1] = DayRange(merged[-1].first, max(last, merged[-1].last))
        else:
            merged.append(DayRange(first, last))
    return merged


def days_to_ranges(days: Iterable[date]) -> list[DayRange]:
    """Single days as the fewest ranges that hold exactly them."""
    return merge_ranges(DayRange(day, day) for day in days)


def in_date_ranges(column: str, kind: str, ranges: Sequence[DayRange]) -> Column:
    """Whether a ``date`` or ``timestamp`` column lies in one of the ranges.

    The bare column is compared with literals, which Parquet can check against its statistics. Many
    ranges are covered by a few for that purpose, and their days are looked up in a set.
    """
    if len(ranges) > MAX_FILTER_RANGES:
        numbered = ([(day - EPOCH.date()).days for day in days] for days in ranges)
        listed = ", ".join(
            str(n) for first, last in numbered for n in range(first, last + 1)
        )
        day = (
            f"unix_date({column})"
            if kind == "date"
            else f"floor(unix_seconds({column}) / {DAY})"
        )
        return in_date_ranges(column, kind, _get_covering_ranges(ranges)) & F.expr(
            f"{day} IN ({listed})"
        )

    start, end = ("", "") if kind == "date" else (" 00:00:00Z", " 23:59:59.999999Z")

    def condition(first: date | None, last: date | None) -> str:
        lower = f"{column} >= {kind} '{first}{start}'" if first else "true"
        upper = f"{column} <= {kind} '{last}{end}'" if last else "true"
        return f"({lower} AND {upper})"

    return F.expr(" OR ".join(condition(*days) for days in ranges) or "false")


def _get_covering_ranges(ranges: Sequence[DayRange]) -> list[DayRange]:
    """At most ``MAX_FILTER_RANGES`` ranges that hold these closed ones and skip the widest gaps."""
    merged = merge_ranges(ranges)
    gaps = [DayRange(before.last, after.first) for before, after in pairwise(merged)]
    gaps.sort(key=lambda gap: gap.last - gap.first, reverse=True)
    return merge_ranges(merged + gaps[MAX_FILTER_RANGES - 1 :])
