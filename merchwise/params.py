"""Report parameters and the fixed values of the merchandising data model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Product kinds as stored in the master: apparel and accessories.
APPAREL_KIND = "의류"
ACCESSORY_KIND = "ACC"

# Order countries whose approved orders name a style's manufacturers.
ORDER_COUNTRIES = ("A", "KR")

# Net amounts are reported in whole millions of the currency unit.
AMOUNT_UNIT = 1_000_000

DEFAULT_BRAND = "M"
DEFAULT_AS_OF = dt.date(2023, 3, 19)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportParams:
    """Settings of the weekly best-seller report.

    ``history_weeks`` report weeks (both ends included) feed the sales
    history; ``average_weeks`` feed the trailing average, which is always
    divided by ``average_weeks`` however many of those weeks have rows;
    ranks move against the report week ``compare_weeks_ago`` weeks earlier.
    ``facets`` maps product-master facet columns to allowed values and
    ``seasons`` lists allowed ``<sesn>_<sesn_sub_nm>`` keys; both restrict
    the sales before aggregation and ranking.
    """

    top_n: int = 10
    history_weeks: int = 13
    compare_weeks_ago: int = 1
    average_weeks: int = 4
    amount_unit: int = AMOUNT_UNIT
    order_countries: tuple[str, ...] = ORDER_COUNTRIES
    apparel_kind: str = APPAREL_KIND
    accessory_kind: str = ACCESSORY_KIND
    facets: dict[str, tuple[str, ...]] = field(default_factory=dict)
    seasons: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.top_n < 1:
            raise ValueError("top_n must be at least 1")
        if self.history_weeks < 1 or self.average_weeks < 1:
            raise ValueError("history_weeks and average_weeks must be at least 1")
        if self.compare_weeks_ago < 1:
            raise ValueError("compare_weeks_ago must be at least 1")

    @property
    def history_days(self) -> int:
        return 7 * (self.history_weeks - 1)

    @property
    def average_days(self) -> int:
        return 7 * (self.average_weeks - 1)

    @property
    def compare_days(self) -> int:
        return 7 * self.compare_weeks_ago
