"""Business rules of the gain reporting: scope tests, channel labels, lanes and QC settings.

Every value here is a default; the operators take them as parameters so a team can
change a rule without touching code.
"""

from __future__ import annotations

# Ledger scope tests for the monthly actuals extract.
ACTUAL_CATEGORY = "MASS_PORTFOLIO_ACTUAL"
PROJECTED_CATEGORY = "MASS_PORTFOLIO_PROJ"
PLANNED_CATEGORY = "MASS_PORTFOLIO_PLAN"
HOUSE_BRANDS = ("TXU",)
REPORTING_YEARS = ("2024", "2025")
MASS_FLAGS = ("B_MASS_MTM", "B_MASS_TERM")
EXCLUDED_CHANNELS = ("BD_MASS",)

# Warehouses that mirror the ledger, in the order extracts are produced.
WAREHOUSES = ("snowflake", "sqlserver", "hana")

# Raw sales-channel spelling -> normalized (matrix) channel; exact text, no trimming or case folding.
# A null channel is treated like the empty spelling; anything unlisted becomes UNKNOWN_CHANNEL.
MATRIX_CHANNEL_BY_SPELLING = {
    "WEB PHONE REACTIVE": "CALL CENTER",
    "REACTIVE": "CALL CENTER",
    "CALL CENTER": "CALL CENTER",
    "WEB SEARCH": "Web Search",
    "WEB_SEARCH": "Web Search",
    "ONLINE PARTNER": "SOE",
    "RAQ": "RAQ",
    "REQUEST A QUOTE": "RAQ",
    "TEE.COM": "RAQ",
    "OUTBOUND": "Agile",
    "AGILE": "Agile",
    "OBTM": "Agile",
    "DIRECT MAIL": "DM",
    "DM": "DM",
    "BAAT": "BAAT",
    "PARTNERSHIPS/EVENTS": "Partnerships/Events",
    "BD_MASS - POLR": "POLR",
    "UNK": "Other",
    "BD_LBM": "Other",
    "LBM": "Other",
    "DOOR TO DOOR": "Other",
    "SPECIALTY_MKT": "Other",
    "": "Other",
}
NULL_CHANNEL_LABEL = "Other"
UNKNOWN_CHANNEL = "Unknown"

# Normalized channels that consolidate into the single "Reactive" channel.
REACTIVE_CHANNELS = ("CALL CENTER", "Partnerships/Events", "Other", "Unknown")
REACTIVE_LABEL = "Reactive"

# Contract type from the customer flag: only this exact flag is fixed-term.
TERM_FLAG = "B_MASS_TERM"

# Swimlanes: premise type, a hyphen and contract type.
SWIMLANES = ("RES-MTM", "RES-TERM", "BUS-MTM", "BUS-TERM")
UNALLOCATED_LANE = "UNALLOCATED"

# QC settings: month-over-month spike threshold (percent), minimum rollup rows, expected channels.
SPIKE_THRESHOLD_PCT = 150.0
MIN_ROWS_EXPECTED = 10
EXPECTED_CHANNELS = (
    "CALL CENTER",
    "Web Search",
    "SOE",
    "RAQ",
    "Agile",
    "DM",
    "BAAT",
    "Partnerships/Events",
    "POLR",
    "Other",
    "Unknown",
)
NEGATIVE_GAIN_ISSUE = "Negative GainCount detected."

# Keys of the monthly gain rollup and of the swimlane allocation table.
ROLLUP_KEYS = (
    "YearLook",
    "MonthLook",
    "MassActualChannel",
    "MatrixChannel",
    "ScottChannel",
    "ESID_PREMISE",
    "TermMTM",
)
SWIMLANE_KEYS = ("YearLook", "MonthLook", "ESID_PREMISE", "TermMTM", "MatrixChannel", "ScottChannel")

# Usage extract columns: group keys and the six movement measures.
USAGE_KEYS = ("YearLook", "MonthLook", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG")
USAGE_MEASURES = ("BegCount", "Gains", "RollIn", "RollOut", "Loss", "EndCount")
# Ledger measure -> usage measure name.
LEDGER_MEASURES = {
    "BEGINNING": "BegCount",
    "GAIN": "Gains",
    "ROLL_IN": "RollIn",
    "ROLL_OUT": "RollOut",
    "LOSS": "Loss",
    "ENDING": "EndCount",
}
