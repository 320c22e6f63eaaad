"""Business constants and types shared by all layers."""

from dataclasses import dataclass
from datetime import date, timedelta

STORE_HOUR = ["store_id", "trade_date", "hour"]

# Door counter values: the status that invalidates a reading, and the error code.
OFFLINE = "OFFLINE"
ERROR_CODE = "ERR"

# Bill validation outcomes.
ACCEPTED = "accepted"
REJECTED = "rejected"
UNKNOWN_STORE = "unknown_store"
OUTSIDE_TRADING_HOURS = "outside_trading_hours"


@dataclass(frozen=True)
class TradingHours:
    """The hours of the day when stores are open, including the whole of the last hour."""

    first: int = 10
    last: int = 21

    def __post_init__(self) -> None:
        if not 0 <= self.first <= self.last <= 23:
            raise ValueError(
                f"not a span of hours within one day: {self.first} to {self.last}"
            )

    @property
    def each(self) -> range:
        return range(self.first, self.last + 1)

    @property
    def per_day(self) -> int:
        return len(self.each)


@dataclass(frozen=True)
class Period:
    """A range of consecutive trading dates."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a period needs at least one day, got {self.days}")

    @classmethod
    def spanning(cls, first: date, last: date) -> "Period":
        return cls(first, (last - first).days + 1)

    @property
    def last(self) -> date:
        return self.start + timedelta(days=self.days - 1)

    @property
    def each(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]


TRADING_HOURS = TradingHours()

# Default date ranges for reports: five trading weeks, and the last of those weeks.
REPORTING_PERIOD = Period(date(2024, 2, 26), 35)
LATEST_WEEK = Period(date(2024, 3, 25), 7)
