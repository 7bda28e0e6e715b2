"""File sinks: flat headered CSV tables, JSON reports and published output sets.

A job writes all of its outputs into a folder of its own run, then writes a small marker
file naming that run. Readers follow the newest marker, so a stopped or failed run never
leaves half-replaced outputs: the previous run stays the published one until the new run's
marker exists. Nothing is deleted; earlier runs' folders stay until retention removes them.

Markers and outputs are written and read with Spark's own readers and writers, so the same
code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("ledgerlens")

PUBLISHED = "_published"


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that are not given an output location write under it. A local session without the
    setting gets a fresh temporary folder; a cluster session without it is an error, since a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def new_run_id() -> str:
    """Sortable run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


MARKER_SCHEMA = "marker_id string, payload string"


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because its path does not exist."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_marker(spark: SparkSession, folder: str, marker_id: str, payload: dict) -> None:
    """Record ``payload`` as the marker ``marker_id`` under ``folder``: a one-row JSON dataset
    written by Spark's committer, so a marker that failed half-way leaves no data behind."""
    row = [(marker_id, json.dumps(payload, sort_keys=True))]
    spark.createDataFrame(row, MARKER_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        f"{folder.rstrip('/')}/{marker_id}"
    )


def latest_marker(spark: SparkSession, folder: str) -> dict | None:
    """Payload of the marker with the greatest id under ``folder``, or None without one."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{folder.rstrip('/')}/*")
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise
    # One row per marker; only the newest comes back to the driver.
    newest = markers.orderBy(F.col("marker_id").desc()).limit(1).collect()
    return json.loads(newest[0]["payload"]) if newest else None


def read_small_text(spark: SparkSession, path: str) -> str:
    """Whole content of one small text file, such as a rule file."""
    return spark.read.text(path, wholetext=True).collect()[0][0]


def flatten_for_text(df: DataFrame) -> DataFrame:
    """Nested columns (arrays, maps, structs) as JSON text, so a table fits a flat file."""
    cols = [
        F.to_json(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write a headered CSV file set and return its row count.

    The count is observed in the write's final stage, whose per-partition results Spark
    applies once even when tasks are retried, so it needs no second pass over the data.

    Spaces are kept as written and an empty string stays distinct from a missing value;
    nested columns are written as JSON text.
    """
    obs = Observation()
    (
        flatten_for_text(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .partitionBy(*partition_by)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return int(obs.get["rows"])


def write_json(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write rows as JSON documents, one per line; returns the row count.

    ``single_file`` puts all rows in one file through one task, which is only for outputs
    known to be tiny, such as the one-record QC report.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.coalesce(1) if single_file else observed).write.mode("errorifexists").json(path)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return int(obs.get["rows"])


class OutputSet:
    """Outputs of one run under ``location``, published together by ``publish``.

    With ``carry_forward`` the run starts from the outputs of the newest published run, so
    a job that refreshes some outputs keeps the others; the marker lists every output's path.
    """

    def __init__(
        self, spark: SparkSession, location: str, run_id: str | None = None, carry_forward: bool = False
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.outputs: dict[str, dict] = {}
        if carry_forward:
            previous = published_run(spark, self.location)
            if previous:
                self.outputs.update(previous["outputs"])

    def path(self, name: str) -> str:
        return f"{self.location}/runs/{self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str = "csv") -> int:
        """Write one output; ``fmt`` 'json' writes a single file, for one-record reports."""
        if fmt == "json":
            rows = write_json(df, self.path(name), single_file=True)
        else:
            rows = {"csv": write_csv, "parquet": write_parquet}[fmt](df, self.path(name))
        self.outputs[name] = {"format": fmt, "rows": rows, "path": self.path(name)}
        log.info("wrote %s: %d rows (%s)", name, rows, self.path(name))
        return rows

    def register(self, name: str, path: str, fmt: str, rows: int) -> None:
        """List an output written under this run by other means (such as one partition folder
        of a partitioned write) under its own name."""
        self.outputs[name] = {"format": fmt, "rows": rows, "path": path}
        log.info("wrote %s: %d rows (%s)", name, rows, path)

    def publish(self) -> None:
        """Make this run's outputs the current ones; call after every write succeeded."""
        marker = {"run_id": self.run_id, "outputs": self.outputs}
        write_marker(self.spark, f"{self.location}/{PUBLISHED}", self.run_id, marker)
        log.info("published run %s with %d outputs", self.run_id, len(self.outputs))


def published_run(spark: SparkSession, location: str) -> dict | None:
    """The newest published run's marker under ``location``, or None."""
    return latest_marker(spark, f"{location.rstrip('/')}/{PUBLISHED}")


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one output of the newest published run."""
    marker = published_run(spark, location)
    if marker is None or name not in marker["outputs"]:
        raise FileNotFoundError(f"no published output {name!r} under {location}")
    fmt = marker["outputs"][name]["format"]
    path = marker["outputs"][name]["path"]
    if fmt == "csv":
        # Missing values are written as nothing and empty strings as quotes. A null value that no
        # text holds keeps the reader from taking both for missing.
        return spark.read.option("header", True).option("nullValue", "\0").csv(path)
    return spark.read.format(fmt).load(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For small intermediate results (such as the monthly rollup) that several branches of one
    report read: each branch then reads the stored rows instead of recomputing them from the
    ledger. Reliable checkpoints survive the loss of executors.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
