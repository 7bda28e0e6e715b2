"""Rule files: QC thresholds and expected channels, and the configured swimlanes.

QC settings come from YAML (``spike_threshold_pct``, ``min_rows_expected``,
``channels_expected``) or the same keys in JSON; swimlanes from JSON with a ``swimlanes``
list. Files are read with Spark's text reader, so they can live beside the data. Keys a file
leaves out keep their defaults.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ledgerlens import rules
from ledgerlens.sources import sinks

try:
    import yaml
except ImportError:
    yaml = None


@dataclass(frozen=True)
class QcSettings:
    spike_threshold_pct: float = rules.SPIKE_THRESHOLD_PCT
    min_rows_expected: int = rules.MIN_ROWS_EXPECTED
    channels_expected: tuple[str, ...] = rules.EXPECTED_CHANNELS


def _parse(text: str, path: str) -> dict:
    if path.endswith(".json"):
        return json.loads(text) or {}
    if yaml is None:
        raise RuntimeError("reading YAML rule files needs PyYAML; use the JSON form instead")
    return yaml.safe_load(text) or {}


def load_qc_settings(spark: SparkSession, path: str) -> QcSettings:
    """QC settings from a YAML or JSON rule file."""
    data = _parse(sinks.read_small_text(spark, path), path)
    default = QcSettings()
    return QcSettings(
        spike_threshold_pct=float(data.get("spike_threshold_pct", default.spike_threshold_pct)),
        min_rows_expected=int(data.get("min_rows_expected", default.min_rows_expected)),
        channels_expected=tuple(data.get("channels_expected", default.channels_expected)),
    )


def load_swimlanes(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Configured swimlane labels from a JSON rule file."""
    data = json.loads(sinks.read_small_text(spark, path))
    return tuple(data.get("swimlanes", rules.SWIMLANES))
