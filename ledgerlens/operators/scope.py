"""Ledger scope: which ledger rows feed the monthly actuals.

A row is in scope when it passes five exact-text tests, in this order: category, brand (or
no brand), reporting year, mass-market flag and a usable channel. A null in a tested column
fails that test, except the allowed null brand; in particular a null channel fails the
channel test, because ``NOT (NULL IN (...))`` is not true.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.functions.periods import in_years, month_look, period_start, year_look


@dataclass(frozen=True)
class LedgerScope:
    """Parameters of the five scope tests. ``years`` None takes every period that is not null."""

    category: str = rules.ACTUAL_CATEGORY
    brands: Sequence[str] = field(default=rules.HOUSE_BRANDS)
    years: Sequence[str] | None = field(default=rules.REPORTING_YEARS)
    flags: Sequence[str] = field(default=rules.MASS_FLAGS)
    excluded_channels: Sequence[str] = field(default=rules.EXCLUDED_CHANNELS)

    def with_category(self, category: str) -> LedgerScope:
        return replace(self, category=category)

    def tests(self) -> list[tuple[str, Column]]:
        """The named tests in order. Each is true when the row passes and false or null when
        it fails, so they are written as plain comparisons that Spark can push into scans."""
        period = F.col("YEARMONTH")
        in_period = period.isNotNull() if self.years is None else in_years(period, self.years, null_as_false=False)
        return [
            ("CATEGORY", F.col("CATEGORY") == F.lit(self.category)),
            ("BRAND", F.col("BRAND_NAME").isNull() | F.col("BRAND_NAME").isin(*self.brands)),
            ("PERIOD", in_period),
            ("FLAG", F.col("CUSTOMER_FLAG").isin(*self.flags)),
            ("CHANNEL", ~F.col("CHANNEL").isin(*self.excluded_channels)),
        ]

    def predicate(self) -> Column:
        test = None
        for _, t in self.tests():
            test = t if test is None else test & t
        return test

    def sql(self) -> str:
        """The same tests as a SQL condition, for a warehouse that selects the rows itself."""

        def one_of(value: str, options: Sequence[str]) -> str:
            quoted = ", ".join("'" + o.replace("'", "''") + "'" for o in options)
            return f"{value} IN ({quoted})" if options else "1 = 0"

        periods = "YEARMONTH IS NOT NULL" if self.years is None else one_of("LEFT(YEARMONTH, 4)", self.years)
        return " AND ".join([
            one_of("CATEGORY", [self.category]),
            f"(BRAND_NAME IS NULL OR {one_of('BRAND_NAME', self.brands)})",
            periods,
            one_of("CUSTOMER_FLAG", self.flags),
            f"NOT ({one_of('CHANNEL', self.excluded_channels)})",
        ])


DEFAULT_SCOPE = LedgerScope()
#: Every month the ledger holds, for models that learn from history.
WHOLE_HISTORY = LedgerScope(years=None)


def rows_in_scope(ledger: DataFrame, scope: LedgerScope = DEFAULT_SCOPE) -> DataFrame:
    """Ledger rows that pass every scope test; columns unchanged, repeats kept."""
    return ledger.where(scope.predicate())


def plausible_periods(ledger: DataFrame, years: int = 10) -> DataFrame:
    """Rows loaded after their month began and at most ``years`` years later.

    Other periods are mistyped. One of them would stretch a history with a value for each month by centuries.
    """
    year, month = year_look("YEARMONTH"), month_look("YEARMONTH")
    start = F.when(year.isNotNull() & month.between(1, 12), period_start(year, month))
    return ledger.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < start + F.make_ym_interval(F.lit(years))))


def exclusion_reason(scope: LedgerScope = DEFAULT_SCOPE) -> Column:
    """Name of the first scope test a row fails, or 'IN_SCOPE'."""
    expr = None
    for name, test in scope.tests():
        failed = ~F.coalesce(test, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit("IN_SCOPE"))
