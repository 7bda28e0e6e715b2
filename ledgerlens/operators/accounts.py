"""Acquired accounts: current state, tax audit, usage annualization and bands.

Accounts and meter reads grow with the business. Every per-account step is a hash
aggregation (partial then final), so an account or read id holding a large share of the
rows is pre-aggregated inside each task instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.channels import matrix_channel, swimlane, term_mtm
from ledgerlens.functions.periods import utc_day
from ledgerlens.operators.sequence import next_in_key

ACCOUNT_COLUMNS = schemas.column_names(schemas.ACCOUNTS)

def latest_versions(rows: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``max_by`` over a struct is a partial aggregate, so a hot key is reduced within each task
    before the shuffle; a window ranking would send all of a key's rows to one task.
    """
    values = [c for c in columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col(version)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_accounts(accounts: DataFrame) -> DataFrame:
    """Each account's latest version by updated_at; exact repeats collapse."""
    return latest_versions(accounts, "AccountId", "updated_at", ACCOUNT_COLUMNS)


def merge_account_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Current account table after a new batch of versions: a version replaces the stored
    row only when its updated_at is later."""
    both = current.select(*ACCOUNT_COLUMNS).unionByName(batch.select(*ACCOUNT_COLUMNS))
    return current_accounts(both)


def tax_audit(current: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """Status of each account's (ProductType, AccountDetermination) pair against the rules.

    MISSING when either field is null, OK when the exact pair is listed, else MISMATCH.
    The rules are reduced to distinct pairs first so the lookup cannot duplicate accounts.
    """
    allowed = (
        tax_rules.select("ProductType", "AccountDetermination")
        .where(F.col("ProductType").isNotNull() & F.col("AccountDetermination").isNotNull())
        .distinct()
        .withColumn("_allowed", F.lit(True))
    )
    joined = current.join(allowed, ["ProductType", "AccountDetermination"], "left")
    status = (
        F.when(F.col("ProductType").isNull() | F.col("AccountDetermination").isNull(), F.lit("MISSING"))
        .when(F.col("_allowed"), F.lit("OK"))
        .otherwise(F.lit("MISMATCH"))
    )
    return joined.withColumn("Status", status).drop("_allowed")


def known_accounts(accounts: DataFrame) -> DataFrame:
    """The distinct account ids, to be joined by sorting: ids compress so well that Spark would take
    millions of them for a small table and send all of them to every task."""
    return accounts.select("AccountId").distinct().hint("merge")


def distinct_reads(reads: DataFrame) -> DataFrame:
    """One row per read_id; rows sharing a read id are copies of one read."""
    return reads.dropDuplicates(["read_id"])


def account_usage(reads: DataFrame) -> DataFrame:
    """Distinct reads, kWh and service days per account (sums null when all null)."""
    return distinct_reads(reads).groupBy("AccountId").agg(
        F.count(F.lit(1)).cast("bigint").alias("reads"),
        F.sum("UsageKWh").cast("bigint").alias("kwh"),
        F.sum("ServiceDays").cast("bigint").alias("days"),
    )


def annual_mwh(kwh="kwh", days="days"):
    """kWh x 365 / days / 1000; null when either is null or days is 0."""
    k, d = F.col(kwh), F.col(days)
    return F.when(d != 0, k * F.lit(365.0) / d / F.lit(1000.0))


def assign_bands(df: DataFrame, bands: DataFrame, value: str = "annual_mwh") -> DataFrame:
    """Band with low <= value < high (null high: no upper bound), else 'Unknown'.

    The bands travel as one sorted array, so each row keeps its place and gets one band, however
    many bands there are. Where bands overlap, the one with the highest lower bound counts.
    """
    band = F.struct(F.col("low_mwh").alias("low"), F.col("high_mwh").alias("high"), F.col("band").alias("name"))
    table = bands.agg(F.sort_array(F.collect_list(band), asc=False).alias("_bands"))
    v = F.col(value)
    fits = F.filter("_bands", lambda b: (v >= b["low"]) & (b["high"].isNull() | (v < b["high"])))
    # The aggregate has exactly one row.
    joined = df.crossJoin(F.broadcast(table))
    return joined.withColumn("band", F.coalesce(F.get(fits, F.lit(0))["name"], F.lit("Unknown"))).drop("_bands")


def usage_buckets(
    current: DataFrame, reads: DataFrame, bands: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Each current account's distinct reads, annualized MWh and usage band.

    Reads are aggregated per account before the join, so the join sees one row per account
    on each side. Reads of unknown accounts drop out of the left join. ``keep`` carries
    more account columns through, so reports on top need no second join.
    """
    usage = account_usage(reads)
    joined = current.select("AccountId", *keep).join(usage, "AccountId", "left")
    out = joined.select(
        "AccountId",
        F.coalesce(F.col("reads"), F.lit(0)).cast("bigint").alias("reads"),
        annual_mwh().alias("annual_mwh"),
        *keep,
    )
    return assign_bands(out, bands)


def band_mix_by_lane(buckets: DataFrame) -> DataFrame:
    """Accounts, gains and mean annual usage per swimlane and band; ``buckets`` carries the
    accounts' ESID_PREMISE, CUSTOMER_FLAG and GainCount."""
    joined = buckets.withColumn("Swimlane", swimlane("ESID_PREMISE", term_mtm("CUSTOMER_FLAG")))
    return joined.groupBy("Swimlane", "band").agg(
        F.count(F.lit(1)).cast("bigint").alias("Accounts"),
        F.sum("GainCount").cast("bigint").alias("GainCount"),
        F.avg("annual_mwh").alias("AvgAnnualMwh"),
    )


def usage_quantiles(buckets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 10th, 50th and 90th percentiles of annual MWh per premise;
    ``buckets`` carries the accounts' ESID_PREMISE.

    ``percentile_approx`` keeps a mergeable sketch per group; with ``accuracy`` 10,000 the
    rank error is at most n / 10,000.
    """
    values = buckets.where(F.col("annual_mwh").isNotNull())
    q = F.percentile_approx("annual_mwh", [0.1, 0.5, 0.9], accuracy)
    agg = values.groupBy("ESID_PREMISE").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")
    )
    return agg.select(
        "ESID_PREMISE", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_distinct_by_lane(accounts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per month and swimlane from mergeable HLL sketches.

    Spark's DataSketches HLL keeps small groups in an exact list mode and switches to a
    2^``lg_config_k``-register sketch (about 0.8% relative standard error at 14, a few
    kilobytes per group) as a group grows, so memory stays flat however many accounts a
    month holds.
    """
    lane = swimlane("ESID_PREMISE", term_mtm("CUSTOMER_FLAG"))
    sketch = F.hll_sketch_agg("AccountId", lg_config_k)
    return accounts.withColumn("Swimlane", lane).groupBy("YearLook", "MonthLook", "Swimlane").agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("ApproxAccounts")
    )


def tax_outcomes_by_channel(audit: DataFrame) -> DataFrame:
    """Counts of audit outcomes per acquisition month and normalized channel."""
    rows = audit.withColumn("MatrixChannel", matrix_channel("CHANNEL"))

    def n(status):
        return F.count(F.when(F.col("Status") == status, F.lit(1))).cast("bigint")

    out = rows.groupBy("YearLook", "MonthLook", "MatrixChannel").agg(
        n("OK").alias("ok"), n("MISMATCH").alias("mismatch"), n("MISSING").alias("missing")
    )
    total = F.col("ok") + F.col("mismatch") + F.col("missing")
    return out.withColumn("MismatchPct", F.lit(100.0) * F.col("mismatch") / total)


def determination_changes(accounts: DataFrame) -> DataFrame:
    """Consecutive versions of an account whose tax determination or contract class differ.

    Copies of a version collapse first; versions are paired in updated_at order. An account with a
    very large share of all versions is paired by day, so it is split across tasks.
    """
    versions = accounts.dropDuplicates(["AccountId", "updated_at"]).select(
        "AccountId", "updated_at", "AccountDetermination", "ContractClass"
    )
    paired = next_in_key(
        versions, "AccountId", ["updated_at"], ["updated_at", "AccountDetermination", "ContractClass"],
        utc_day("updated_at"), counted=accounts,
    ).where(F.col("next_updated_at").isNotNull())
    det = ~F.col("AccountDetermination").eqNullSafe(F.col("next_AccountDetermination"))
    cls = ~F.col("ContractClass").eqNullSafe(F.col("next_ContractClass"))
    return paired.where(det | cls).select(
        "AccountId",
        F.col("updated_at").alias("FromUpdatedAt"),
        F.col("next_updated_at").alias("ToUpdatedAt"),
        F.col("AccountDetermination").alias("FromDetermination"),
        F.col("next_AccountDetermination").alias("ToDetermination"),
        F.col("ContractClass").alias("FromContractClass"),
        F.col("next_ContractClass").alias("ToContractClass"),
        det.alias("DeterminationChanged"),
        cls.alias("ContractClassChanged"),
    )


def yearly_bands(reads: DataFrame, accounts: DataFrame, bands: DataFrame) -> DataFrame:
    """Usage band of each known account in each calendar year of its reads' end dates,
    annualized from that year's distinct reads. One row per account and year."""
    # Summed first, so that the join sees an account once a year, however many reads it has.
    per_year = (
        distinct_reads(reads)
        .groupBy("AccountId", F.year("read_end").alias("Year"))
        .agg(F.sum("UsageKWh").alias("kwh"), F.sum("ServiceDays").alias("days"))
        .join(known_accounts(accounts), "AccountId", "left_semi")
    )
    return assign_bands(per_year.select("AccountId", "Year", annual_mwh().alias("annual_mwh")), bands)


def band_migration(yearly: DataFrame) -> DataFrame:
    """Accounts per (year, next year, band, next band). Both sides of the year-to-year join
    hold one row per account and year, so the join cannot fan out."""
    a = yearly.select("AccountId", F.col("Year").alias("FromYear"), F.col("band").alias("FromBand"))
    b = yearly.select("AccountId", F.col("Year").alias("ToYear"), F.col("band").alias("ToBand"))
    pairs = a.join(b.hint("merge"), (a["AccountId"] == b["AccountId"]) & (b["ToYear"] == a["FromYear"] + 1))
    return pairs.groupBy("FromYear", "ToYear", "FromBand", "ToBand").agg(
        F.count(F.lit(1)).cast("bigint").alias("Accounts")
    )
