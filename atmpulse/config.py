"""Default parameters of the ATM transaction monitoring jobs.

Every job takes these as keyword arguments; the defaults describe the switch
the jobs were written for.
"""

from __future__ import annotations

# Width of a summary bucket in minutes. Buckets restart every hour, so the
# width must divide 60.
BUCKET_MINUTES = 30

# ISO 8583 message type of a financial response; the rollups count only these
# unless told otherwise.
FINANCIAL_RESPONSE = 210

# Outcome classes of a response code.
SUKSES = "sukses"
GAGAL_SISTEM = "gagal_sistem"
GAGAL_BISNIS = "gagal_bisnis"

# Response codes that mean the transaction was approved.
SUCCESS_CODES = ("00",)

# Response codes that mean the switch or the host failed (a system failure
# rather than a business decline).
SYSTEM_FAILURE_CODES = ("Q1", "Q2", "Q4", "Q6", "68", "91", "92")

# Measures a forecast job may ask for.
KNOWN_MEASURES = ("total_trx", "total_amount")

# Default point in time of a run, used when a job is not given one.
DEFAULT_AS_OF = "2026-03-01 14:47:13"

# Earliest and latest times a narrow SQL Server style target accepts.
MIN_LOADABLE_TIME = "1753-01-01 00:00:00"
MAX_LOADABLE_TIME = "9999-12-31 23:59:59.999999"
