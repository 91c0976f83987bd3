"""Date ranges for model training and prediction."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.clock import DAYS_PER_WEEK


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the period {self.first} to {self.last} holds no day")

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def holds(self, day: Column) -> Column:
        """Return whether `day` falls within the period."""
        return day.between(self.first, self.last)

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per day of the period."""
        return F.explode(
            F.lit([self.first + timedelta(days=offset) for offset in range(self.days)])
        )

    def following(self, days: int = DAYS_PER_WEEK) -> Period:
        """Return the period of the given length that starts the day after this one ends."""
        return Period(self.last + timedelta(days=1), self.last + timedelta(days=days))

    def without_last(self, days: int) -> Period:
        """Return this period with the given number of days removed from its end."""
        return Period(self.first, self.last - timedelta(days=days))
