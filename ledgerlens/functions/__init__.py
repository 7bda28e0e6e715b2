"""Column expressions: channel labels, contract types, periods and text checks.

All of them are built from Spark's own expressions, so they stay inside whole-stage code
generation and can be pushed into scans where Spark allows it.
"""

from ledgerlens.functions.channels import matrix_channel, scott_channel, swimlane, term_mtm
from ledgerlens.functions.periods import (
    in_years,
    month_index,
    month_look,
    period_format,
    period_start,
    year_look,
)

__all__ = [
    "in_years",
    "matrix_channel",
    "month_index",
    "month_look",
    "period_format",
    "period_start",
    "scott_channel",
    "swimlane",
    "term_mtm",
    "year_look",
]
