"""The command line lists every report and writes one report as CSV."""

import os
import subprocess
import sys

import ledgerlens
from ledgerlens.__main__ import main

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(ledgerlens.__file__)))
from ledgerlens.plans import catalog


def test_list_names_every_report():
    out = subprocess.run(
        [sys.executable, "-m", "ledgerlens", "list"], capture_output=True, text=True, check=True,
        cwd=PACKAGE_ROOT,
    ).stdout
    names = {line.split(":")[0] for line in out.splitlines()}
    assert names == set(catalog.reports())
    assert len(names) >= 65


def test_report_writes_csv(spark, sf_small, tmp_path, capsys):
    out = tmp_path / "rollup"
    assert main(["report", "publish_qc_report", "--data", sf_small, "--out", str(out)]) == 0
    assert "1 rows written" in capsys.readouterr().out
    back = spark.read.option("header", True).csv(str(out)).collect()
    assert len(back) == 1 and int(back[0]["rows"]) > 0


def test_refresh_without_rollup_says_so(spark, tmp_path, capsys):
    assert main(["refresh", "swimlanes", "--out", str(tmp_path / "none")]) == 0
    assert "no published rollup" in capsys.readouterr().out


def test_stream_once_builds_the_rollup(spark, sf_small, tmp_path):
    from ledgerlens.plans import actuals
    from ledgerlens.sources import tables
    from ledgerlens.streaming import jobs

    landing, state = tmp_path / "landing", tmp_path / "state"
    tables.ledger(spark, sf_small).write.parquet(str(landing / "batch_001"))
    assert main(["stream", "gain-rollup", "--source", f"{landing}/*", "--out", str(state), "--once"]) == 0
    got = sorted(map(tuple, jobs.current_gain_rollup(spark, str(state)).collect()), key=repr)
    assert got == sorted(map(tuple, actuals.consolidate_actual_rollup(spark, sf_small).collect()), key=repr)


def test_refresh_findings_with_rule_file(spark, sf_small, tmp_path, capsys):
    from ledgerlens.plans.runs import monthly_actuals
    from ledgerlens.sources import sinks, tables

    out = str(tmp_path / "monthly")
    monthly_actuals(spark, tables.ledger(spark, sf_small), out)
    rules_file = tmp_path / "qc.json"
    # Made-up rule file for the test: a row minimum no rollup reaches.
    rules_file.write_text('{"min_rows_expected": 1000000}')
    assert main(["refresh", "findings", "--out", out, "--rules", str(rules_file)]) == 0
    findings = sinks.read_published(spark, out, "qc_discrepancies")
    assert findings.where("check = 'MIN_ROWS'").count() == 1


def test_consolidate_extract_files(spark, tmp_path, capsys):
    import pandas as pd

    from ledgerlens.sources import sinks

    a = tmp_path / "mtm_usage_snowflake.csv"
    # Made-up extract rows for the test; the second has a count that does not parse.
    pd.DataFrame({
        "YearLook": ["2024", "2024"], "MonthLook": ["01", "02"], "CHANNEL": ["DM", "RAQ"],
        "ESID_PREMISE": ["RES", "BUS"], "CUSTOMER_FLAG": ["B_MASS_MTM", "B_MASS_TERM"],
        "BegCount": ["1", "1"], "Gains": ["5.0", "x"], "RollIn": ["0", "0"], "RollOut": ["0", "0"],
        "Loss": ["0", "0"], "EndCount": ["6", "1"],
    }).to_csv(a, index=False)
    out = str(tmp_path / "files")
    assert main(["consolidate", f"snowflake={a}", f"hana={tmp_path / 'absent.csv'}", "--out", out]) == 0
    printed = capsys.readouterr().out
    assert "mtm_rollup_actuals: 1 rows" in printed and "quarantined_rows: 1 rows" in printed
    rollup = sinks.read_published(spark, out, "mtm_rollup_actuals").collect()
    assert [(r["MatrixChannel"], r["GainCount"]) for r in rollup] == [("DM", "5")]
    assert main(["consolidate", f"hana={tmp_path / 'absent.csv'}", "--out", out]) == 1


def test_explain_prints_the_plan(spark, sf_small, capsys):
    assert main(["explain", "consolidate_actual_rollup", "--data", sf_small]) == 0
    plan = capsys.readouterr().out
    assert "PushedFilters" in plan and "HashAggregate" in plan


def test_explain_refuses_jobs_that_write(spark, sf_small, capsys):
    assert main(["explain", "monthly_actuals_run", "--data", sf_small]) == 2
    assert "writes its outputs" in capsys.readouterr().err
