"""Segment labels: normalized and consolidated channel, contract type and raw channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.channels import matrix_channel, scott_channel, term_mtm


def classify_segments(df: DataFrame) -> DataFrame:
    """Add MassActualChannel, MatrixChannel, ScottChannel and TermMTM; row count unchanged."""
    matrix = matrix_channel("CHANNEL")
    return df.withColumns(
        {
            "MassActualChannel": F.col("CHANNEL"),
            "MatrixChannel": matrix,
            "ScottChannel": scott_channel(matrix),
            "TermMTM": term_mtm("CUSTOMER_FLAG"),
        }
    )
