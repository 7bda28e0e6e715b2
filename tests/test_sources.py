"""Warehouse presets, partitioned-read predicates, extract files and CSV round trips."""


import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import extract_files as file_ops
from ledgerlens.sources import extract_files, sinks, warehouses
from ledgerlens.sources.tables import TABLE_SCHEMAS

# Made-up connection settings for the test; no real account or password.
SETTINGS = {
    "SNOWFLAKE_USER": "report_user",
    "SNOWFLAKE_PASSWORD": "not-a-real-secret",
    "SNOWFLAKE_ACCOUNT": "example-account",
    "SNOWFLAKE_DATABASE": "ANALYTICS",
    "SQLSERVER_CONN": "Driver={ODBC Driver 18};Server=tcp:db.example.test,1433;Database=Mass;Uid=u1;Pwd=p1;Encrypt=yes",
    "HANA_HOST": "hana.example.test",
    "HANA_PORT": "30015",
    "HANA_USER": "h_user",
    "HANA_PASSWORD": "h_pass",
    "HANA_SCHEMA": "MIRROR",
}


def test_presets_keep_credentials_out_of_urls():
    sf = warehouses.snowflake_connection(SETTINGS)
    assert sf.url == "jdbc:snowflake://example-account.snowflakecomputing.com/?db=ANALYTICS"
    assert sf.properties == {"user": "report_user", "password": "not-a-real-secret"}
    ms = warehouses.sqlserver_connection(SETTINGS)
    assert ms.url == "jdbc:sqlserver://db.example.test:1433;databaseName=Mass"
    assert ms.properties["user"] == "u1" and ms.properties["password"] == "p1"
    hana = warehouses.hana_connection(SETTINGS)
    assert hana.url == "jdbc:sap://hana.example.test:30015/"
    assert hana.qualified("Mass_Plan_Proj_Actual") == "MIRROR.Mass_Plan_Proj_Actual"
    for conn in (sf, ms, hana):
        assert "secret" not in conn.url and "p1" not in conn.url and "h_pass" not in conn.url


def test_incomplete_settings_give_no_connection():
    assert warehouses.snowflake_connection({"SNOWFLAKE_USER": "x"}) is None
    assert warehouses.sqlserver_connection({}) is None
    assert warehouses.hana_connection({"HANA_HOST": "h", "HANA_PORT": "1"}) is None


def test_enable_flags():
    assert warehouses.enabled_warehouses({}) == ["snowflake"]
    flags = {"ENABLE_SNOWFLAKE": "no", "ENABLE_SQLSERVER": "YES", "ENABLE_HANA": "1"}
    assert warehouses.enabled_warehouses(flags) == ["sqlserver", "hana"]
    conns = warehouses.configured_connections({**SETTINGS, **flags})
    assert list(conns) == ["sqlserver", "hana"]
    assert warehouses.configured_connections({"ENABLE_HANA": "true"}) == {}


def test_no_configured_warehouse_gives_typed_empty_extract(spark):
    df = warehouses.multi_source_extract(spark, {"ENABLE_SNOWFLAKE": "false"})
    assert df.count() == 0
    assert df.columns[0] == "source_system" and "Gains" in df.columns


def test_period_predicates_cover_each_in_year_row_once(spark):
    # Made-up period spellings, in and out of the reporting years.
    periods = ["202401", "2024-01", "202412", "202413", "2024", "2025M03", "2024-0X", "202301", "2O2407", "", None]
    df = spark.createDataFrame([(p,) for p in periods], "YEARMONTH string")
    preds = warehouses.period_predicates()
    hits = df.select(
        "YEARMONTH",
        sum(F.coalesce(F.expr(p).cast("int"), F.lit(0)) for p in preds).alias("hits"),
        F.coalesce(F.left("YEARMONTH", F.lit(4)).isin("2024", "2025"), F.lit(False)).alias("in_years"),
    ).collect()
    for r in hits:
        assert r["hits"] == (1 if r["in_years"] else 0), r


def _write_csv(path, frame):
    frame.to_csv(path, index=False)


def test_extract_files_read_by_name_and_quarantine(spark, tmp_path):
    a = tmp_path / "mtm_usage_snowflake.csv"
    b = tmp_path / "mtm_usage_sqlserver.csv"
    # Made-up extract rows: upper-case and reordered headers, a file without RollIn,
    # months written '01' and '1', counts written '3.0' and ' 12', a missing token and a bad count.
    _write_csv(a, pd.DataFrame({
        "YEARLOOK": ["2024", "2024", "2024"], "MonthLook": ["01", "02", "02"],
        "CHANNEL": ["DM", "WEB SEARCH", "RAQ"], "ESID_PREMISE": ["RES", "BUS", "RES"],
        "CUSTOMER_FLAG": ["B_MASS_MTM", "B_MASS_TERM", "B_MASS_MTM"],
        "BegCount": ["10", "5", "1"], "Gains": ["3.0", " 12", "x1"], "RollIn": ["0", "NA", "0"],
        "RollOut": ["0", "0", "0"], "Loss": ["1", "0", "0"], "EndCount": ["12", "17", "1"],
    }))
    _write_csv(b, pd.DataFrame({
        "Gains": ["3"], "YearLook": ["2024"], "MonthLook": ["1"], "CHANNEL": ["DM"],
        "ESID_PREMISE": ["RES"], "CUSTOMER_FLAG": ["B_MASS_MTM"], "BegCount": ["10.0"],
        "RollOut": ["0"], "Loss": ["1"], "EndCount": ["12"],
    }))
    raw = extract_files.read_extract_files(
        spark, {"snowflake": str(a), "sqlserver": str(b), "hana": str(tmp_path / "absent.csv")}
    )
    parsed = file_ops.parse_extracts(raw)
    bad = file_ops.quarantined_rows(parsed).collect()
    assert [(r["source_file"], r["CHANNEL"], r["unparsed_columns"]) for r in bad] == [("snowflake", "RAQ", ["Gains"])]
    good = file_ops.valid_rows(parsed)
    row = good.where("CHANNEL = 'DM' AND source_file = 'snowflake'").collect()[0]
    assert (row["YearLook"], row["MonthLook"], row["Gains"], row["RollIn"]) == (2024, 1, 3, 0)
    other = good.where("source_file = 'sqlserver'").collect()[0]
    assert other["RollIn"] is None and other["BegCount"] == 10 and other["MonthLook"] == 1
    rollup = {(r["MatrixChannel"], r["MonthLook"]): r["GainCount"] for r in file_ops.consolidate(raw).collect()}
    # The two DM rows differ only in RollIn (0 against missing), so both count.
    assert rollup == {("DM", 1): 6, ("Web Search", 2): 12}


def test_no_extract_file_stops_with_message(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No extract files found"):
        extract_files.read_extract_files(spark, {"snowflake": str(tmp_path / "none.csv")})


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up text with commas, quotes, surrounding spaces, an empty string and a null.
    values = ["a,b", 'say "hi"', " lead", "trail ", "", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, text string")
    path = str(tmp_path / "t")
    assert sinks.write_csv(df, path) == len(values)
    back = spark.read.option("header", True).csv(path)
    got = {int(r["id"]): r["text"] for r in back.collect()}
    # Commas, quotes and surrounding spaces survive; by default the reader takes empty strings for missing.
    assert [got[i] for i in range(len(values))] == values[:4] + [None, None]


def test_published_csv_keeps_empty_strings_apart_from_missing_values(spark, tmp_path):
    rows = [("1", ""), ("2", None), ("3", "x")]
    out = sinks.OutputSet(spark, str(tmp_path))
    out.write("t", spark.createDataFrame(rows, "id string, text string"))
    out.publish()
    assert sorted(map(tuple, sinks.read_published(spark, str(tmp_path), "t").collect())) == rows


def test_warehouse_side_extract_round_trip(spark, sf_small):
    import duckdb

    from ledgerlens.operators import usage
    from ledgerlens.sources import tables

    # DuckDB stands in for the warehouse: it runs the extract statement over hana's rows.
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW hana_ledger AS SELECT * FROM read_parquet('{tables.table_path(sf_small, 'gain_ledger')}') "
        "WHERE source_system = 'hana'"
    )
    statement = warehouses.extract_statement("hana_ledger")
    measures = ", ".join(f"CAST({m} AS BIGINT)" for m in ("BEGINNING", "GAIN", "ROLL_IN", "ROLL_OUT", "LOSS", "ENDING"))
    sums = con.execute(
        f"SELECT YEARMONTH, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG, {measures} FROM ({statement}) AS s"
    ).fetchall()
    from_warehouse = spark.createDataFrame(
        sums, "YEARMONTH string, CHANNEL string, ESID_PREMISE string, CUSTOMER_FLAG string, "
        "BEGINNING bigint, GAIN bigint, ROLL_IN bigint, ROLL_OUT bigint, LOSS bigint, ENDING bigint",
    )
    got = usage.extract_usage_by_source(warehouses.extract_as_ledger_rows(from_warehouse, "hana"), ["hana"])
    expected = usage.extract_usage_by_source(tables.ledger(spark, sf_small), ["hana"])
    assert got.count() > 0
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_monthly_job_takes_its_extracts_from_the_warehouses(spark, sf_small, tmp_path):
    from ledgerlens.operators.scope import LedgerScope
    from ledgerlens.plans.runs import publish_actuals
    from ledgerlens.sources import tables

    asked = []

    def stand_in(spark, conn, scope):
        """The ledger's rows of that warehouse in place of a connection; SQL Server has none."""
        asked.append(conn.name)
        return tables.ledger(spark, sf_small).where(f"source_system = '{conn.name}' AND source_system <> 'sqlserver'")

    # Made-up settings, of which HANA's stay switched off.
    settings = {**SETTINGS, "ENABLE_SQLSERVER": "1", "ENABLE_HANA": "no"}
    extracts = warehouses.multi_source_extract(spark, settings, LedgerScope(years=("2023",)), stand_in)
    assert {r[0] for r in extracts.select("YearLook").distinct().collect()} == {2023}
    outputs = {r[0] for r in publish_actuals(spark, extracts, str(tmp_path / "out")).collect()}
    assert asked == ["snowflake", "sqlserver"]
    assert outputs == {"mtm_usage_snowflake", "mtm_rollup_actuals", "allocation_swimlanes", "qc_report"}


def test_extract_labels_are_not_trimmed_and_line_breaks_do_not_parse(spark):
    # Made-up extract rows: a padded label, a count followed by a line break, a padded count.
    rows = [("a.csv", "2025", "07", " DM", "RES", "B_MASS_MTM", "1", " 5", "0", "0", "0", "6.0"),
            ("b.csv", "2025", "7", "DM", "RES", "B_MASS_MTM", "1", "5", "0", "0", "0", "6"),
            ("b.csv", "2025", "7", "DM", "RES", "B_MASS_MTM", "1", "5\n", "0", "0", "0", "6")]
    raw = spark.createDataFrame(rows, TABLE_SCHEMAS["usage_extracts"])
    found = {(r["MassActualChannel"], r["MatrixChannel"], r["GainCount"]) for r in file_ops.consolidate(raw).collect()}
    assert found == {(" DM", "Unknown", 5), ("DM", "DM", 5)}
    assert [r["unparsed_columns"] for r in file_ops.quarantine_report(raw).collect()] == [["Gains"]]
