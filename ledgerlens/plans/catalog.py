"""Every report by name, for the command line and for scheduling tools."""

from __future__ import annotations

from ledgerlens.plans import (
    accounts,
    actuals,
    allocation,
    audit,
    extracts,
    meters,
    models,
    performance,
    quality,
    runs,
    streams,
    trends,
)

MODULES = (
    actuals, allocation, trends, quality, performance, accounts, audit, extracts, meters,
    runs, streams, models,
)


#: Modules whose reports write tables before they return.
WRITING_MODULES = (runs, streams)


def writes(name: str) -> bool:
    """Whether asking for the report already runs a job that writes outputs."""
    return any(name in module.REPORTS for module in WRITING_MODULES)


def reports() -> dict:
    """Report name -> function of (spark, data_dir) returning a DataFrame.

    A report is every public function of the plan modules whose name does not start with an
    underscore and that the module lists in its own ``REPORTS``.
    """
    out = {}
    for module in MODULES:
        for name in getattr(module, "REPORTS", ()):
            out[name] = getattr(module, name)
    return out
