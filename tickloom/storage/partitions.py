"""Partition tables by UTC date, and also by hour when rows are updated in place."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, utc_date, window_index
from tickloom.storage.tables import Table

# UTC hours since the Unix epoch.
Hours = Collection[int]

HOUR_COLUMN = "hour_of_day"

_HOURS_PER_DAY = DAY // HOUR


def collect_hours(table: Table) -> Column:
    """Return an aggregate of the distinct epoch hours in rows for ``table``. Its size is bounded by the time range."""
    return F.collect_set(window_index(table.dated_by, HOUR))


def in_hours(table: Table, hours: Hours) -> Column:
    """Return a predicate matching rows for ``table`` that fall in one of ``hours``."""
    return _hour_predicate(window_index(table.dated_by, HOUR), hours)


def hours_of_day(day: date) -> set[int]:
    """Return the epoch hours of a UTC day."""
    return expand_to_full_days([(day - date(1970, 1, 1)) // HOUR])


def expand_to_full_days(hours: Hours) -> set[int]:
    """Return all epoch hours of the days that contain ``hours``."""
    return {
        day * _HOURS_PER_DAY + hour
        for day in {hour // _HOURS_PER_DAY for hour in hours}
        for hour in range(_HOURS_PER_DAY)
    }


@dataclass(frozen=True)
class PartitionLayout:
    """The partitioning scheme of one build of a table."""

    table: Table
    hourly: bool = False

    @property
    def time_columns(self) -> list[str]:
        """The partition columns derived from a row's timestamp."""
        return (
            [self.table.date_column, HOUR_COLUMN][: 1 + self.hourly]
            if self.table.dated_by
            else []
        )

    @property
    def columns(self) -> list[str]:
        """All partition columns."""
        return [self.table.split_by] if self.table.split_by else self.time_columns

    def with_time_columns(self, df: DataFrame) -> DataFrame:
        """Add the time-based partition columns."""
        if not (timestamp_column := self.table.dated_by):
            return df
        values = utc_date(timestamp_column), F.pmod(
            window_index(timestamp_column, HOUR), F.lit(_HOURS_PER_DAY)
        ).cast("int")
        return df.withColumns(dict(zip(self.time_columns, values)))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition for writing, by bucket column or else by hour.

        Rebalancing clusters each hour into a few files, which time filters can skip, while splitting skewed hours.
        """
        if self.table.bucketed_by:
            return df.repartition(self.table.bucketed_by)
        if not (timestamp_column := self.table.dated_by):
            return df
        return (
            df.withColumn("_hour", window_index(timestamp_column, HOUR))
            .hint("rebalance", "_hour")
            .drop("_hour")
        )

    def widened(self, hours: Hours) -> set[int]:
        """Expand ``hours`` to cover whole partitions."""
        return set(hours) if self.hourly else expand_to_full_days(hours)

    def holding(self, hours: Hours) -> Column:
        """Return a partition pruning predicate that selects the partitions containing ``hours``."""
        day = F.col(self.table.date_column)
        date_filter = day.isin(
            [
                F.lit(date_str).cast("date")
                for date_str in sorted(set(map(_format_date, hours)))
            ]
        )
        return (
            date_filter
            & _hour_predicate(
                F.unix_date(day) * _HOURS_PER_DAY + F.col(HOUR_COLUMN), hours
            )
            if self.hourly
            else date_filter
        )

    def partitions(self, hours: Hours) -> list[dict[str, str]]:
        """Return the partition specs that cover ``hours``."""
        partition_values = {
            (_format_date(hour), str(hour % _HOURS_PER_DAY))[: len(self.columns)]
            for hour in hours
        }
        return [dict(zip(self.columns, values)) for values in sorted(partition_values)]


def _hour_predicate(hour: Column, hours: Hours) -> Column:
    is_contiguous = hours and max(hours) - min(hours) + 1 == len(set(hours))
    return (
        hour.between(min(hours), max(hours))
        if is_contiguous
        else hour.isin(list(hours))
    )


def _format_date(hour: int) -> str:
    """Format an epoch hour as an ISO date. Uses NumPy because messages may contain year 0, which ``datetime`` rejects."""
    return str(np.datetime64(hour // _HOURS_PER_DAY, "D"))
