"""Lateness is measured against midnight UTC, whatever the session time zone."""

from ledgerlens.plans import actuals, meters, streams


def _results(spark, data_dir):
    return (
        sorted(map(tuple, meters.meter_read_quality(spark, data_dir).collect())),
        sorted(map(tuple, streams.stream_late_loads(spark, data_dir).collect()), key=repr),
        sorted(map(tuple, actuals.late_load_restatements(spark, data_dir).collect()), key=repr),
    )


def test_late_counts_do_not_depend_on_session_time_zone(spark, sf_small):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _results(spark, sf_small)
        for zone in ("America/Chicago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _results(spark, sf_small) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
