"""Reading per-warehouse extract files (headered CSV) by column name.

Each file is read with every column as text; columns are matched by name in any case and
order, and a column a file lacks comes out null. The file each row came from is kept, so
rows that fail to parse can be quarantined with their file name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import sinks
from ledgerlens.sources.tables import TABLE_SCHEMAS, conform

RAW_EXTRACT = TABLE_SCHEMAS["usage_extracts"]


def read_extract_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union of the extract files that exist among ``paths`` (name -> path), all as text.

    Paths that do not exist are skipped; when none exists a FileNotFoundError says so.
    """
    parts = []
    for name, path in paths.items():
        try:
            df = (
                spark.read.option("header", True)
                .option("inferSchema", False)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        except AnalysisException as error:
            if sinks.is_missing_path(error):
                continue
            raise
        parts.append(conform(df.withColumn("source_file", F.lit(name)), RAW_EXTRACT))
    if not parts:
        raise FileNotFoundError(
            "No extract files found among " + ", ".join(paths.values()) + "; run the extract first."
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
