"""Rule files feed the QC settings and the swimlanes."""

import json

from ledgerlens.plans import allocation, quality
from ledgerlens.sources.rule_files import QcSettings, load_qc_settings, load_swimlanes

# Made-up rule files for the test.
QC_YAML = """spike_threshold_pct: 400
min_rows_expected: 100000
channels_expected:
  - Web Search
  - DM
  - Retail
"""


def test_qc_settings_from_yaml_drive_findings(spark, sf_small, tmp_path):
    path = tmp_path / "qc.yaml"
    path.write_text(QC_YAML)
    settings = load_qc_settings(spark, str(path))
    assert settings == QcSettings(400.0, 100000, ("Web Search", "DM", "Retail"))
    findings = quality.qc_discrepancies(spark, sf_small, settings)
    checks = {r["check"] for r in findings.collect()}
    assert "MIN_ROWS" in checks
    missing = {r["MatrixChannel"] for r in findings.where("check = 'MISSING_CHANNEL'").collect()}
    assert missing == {"Retail"}
    spikes = findings.where("check = 'MOM_SPIKE'").collect()
    assert all(r["observed"] > 400 and r["threshold"] == 400 for r in spikes)


def test_missing_keys_keep_defaults(spark, tmp_path):
    path = tmp_path / "qc.json"
    path.write_text(json.dumps({"min_rows_expected": 3}))
    assert load_qc_settings(spark, str(path)) == QcSettings(min_rows_expected=3)


def test_swimlanes_from_json(spark, sf_small, tmp_path):
    path = tmp_path / "lanes.json"
    path.write_text(json.dumps({"swimlanes": ["RES-MTM", "RES-TERM"]}))
    lanes = load_swimlanes(spark, str(path))
    totals = allocation.swimlane_lane_totals(spark, sf_small, lanes)
    assert {r[0] for r in totals.select("Swimlane").distinct().collect()} <= {"RES-MTM", "RES-TERM", "UNALLOCATED"}
