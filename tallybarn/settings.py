"""Run parameters. The library never reads the system clock, so every run is reproducible."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Dates, rates and cutoffs that are not defined in the rule table.

    Attributes:
        as_of: The logical date of the run.
        fx_rate: Canadian dollars per US dollar. Used as the spot rate by the finance jobs, and as the
            fallback by jobs that select a rate from quotes.
        first_fiscal_year: The first fiscal year that is reported against budgets.
        allocate_cattle: Whether monthly actuals, and the statements derived from them, split mixed cattle
            sites into cow-calf and feedlot.
        withdraw_missing: Whether a pull removed from the landing zone is also deleted from the incrementally
            loaded tables. Otherwise it is treated as archived.
        payroll_start: The first day of the pay calendar; earlier payroll and hours are excluded.
        default_pay_shift: Days between the work date and the posting date when no ``pay_shift`` rule matches.
        history_start: The first quarter requested from the accounting system in a full pull.
        light_pull_start: The first quarter requested in a light pull.
        retired_budget_locations: Locations dropped from the yearly budget sheets.
        retired_legacy_locations: Locations dropped from the legacy long-format budget.
    """

    as_of: date = date(2026, 3, 10)
    fx_rate: Decimal = Decimal("1.3567")
    first_fiscal_year: int = 2021
    allocate_cattle: bool = False
    withdraw_missing: bool = False
    payroll_start: date = date(2021, 12, 20)
    default_pay_shift: int = 5
    history_start: date = date(2018, 10, 1)
    light_pull_start: date = date(2024, 10, 1)
    retired_budget_locations: tuple[str, ...] = ("Ostwick",)
    retired_legacy_locations: tuple[str, ...] = ("Yarrowmere (grain)",)

    @property
    def month_start(self) -> date:
        """The first day of the as-of month."""
        return self.as_of.replace(day=1)

    @property
    def trailing_year_start(self) -> date:
        """The first day of the as-of month, one year earlier."""
        return self.month_start.replace(year=self.as_of.year - 1)


DEFAULT_SETTINGS = Settings()
