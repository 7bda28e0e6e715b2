"""Channel and segment labels as native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matrix_channel(
    channel: Column | str = "CHANNEL",
    mapping: Mapping[str, str] = rules.MATRIX_CHANNEL_BY_SPELLING,
    null_label: str = rules.NULL_CHANNEL_LABEL,
    unknown_label: str = rules.UNKNOWN_CHANNEL,
    blank_as: str | None = None,
) -> Column:
    """Normalized channel of a raw spelling, by exact text match.

    A null channel gets ``null_label``; spellings missing from ``mapping`` get ``unknown_label``.
    ``blank_as`` relabels both the empty and the null channel (for example 'Unknown', which
    is what a pipeline that reads blanks back from text as missing values produces).
    Built as one CASE expression with an IN list per target, which code generation compiles
    into a switch over the string.
    """
    ch = _col(channel)
    if blank_as is not None:
        mapping = {**mapping, "": blank_as}
        null_label = blank_as
    targets: dict[str, list[str]] = {}
    for spelling, target in mapping.items():
        targets.setdefault(target, []).append(spelling)
    expr = F.when(ch.isNull(), F.lit(null_label))
    for target, spellings in targets.items():
        expr = expr.when(ch.isin(*spellings), F.lit(target))
    return expr.otherwise(F.lit(unknown_label))


def scott_channel(
    matrix: Column | str = "MatrixChannel",
    reactive: Iterable[str] = rules.REACTIVE_CHANNELS,
    reactive_label: str = rules.REACTIVE_LABEL,
) -> Column:
    """Consolidated channel: the reactive channels fold into one label, the rest pass through."""
    m = _col(matrix)
    return F.when(m.isin(*reactive), F.lit(reactive_label)).otherwise(m)


def term_mtm(flag: Column | str = "CUSTOMER_FLAG", term_flag: str = rules.TERM_FLAG) -> Column:
    """'TERM' for the exact fixed-term flag, 'MTM' for anything else, null included."""
    f = _col(flag)
    return F.when(f == F.lit(term_flag), F.lit("TERM")).otherwise(F.lit("MTM"))


def swimlane(
    premise: Column | str = "ESID_PREMISE",
    term: Column | str = "TermMTM",
    lanes: Iterable[str] = rules.SWIMLANES,
    unallocated: str = rules.UNALLOCATED_LANE,
) -> Column:
    """Premise, a hyphen and contract type when that is a configured lane, else unallocated.

    A null premise or contract type gives the unallocated lane.
    """
    label = F.concat(_col(premise), F.lit("-"), _col(term))
    return F.when(label.isin(*lanes), label).otherwise(F.lit(unallocated))
