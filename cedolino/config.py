"""Programme constants and defaults.

Money is in micro-units: 1,000,000 per currency unit.
"""

from __future__ import annotations

import datetime as _dt

MICRO = 1_000_000

# Reserve a voucher account must keep, and the fee allowance added to every
# student's funding transfer on top of the grant.
RESERVE = 100_000
FEE_ALLOWANCE = 10_000
FUNDING_EXTRA = RESERVE + FEE_ALLOWANCE  # 110,000 added to each grant

# Flat fee used for funding transfers and written into voucher payloads.
FLAT_FEE = 1_000
# Note written on the transfers that fund students.
FUNDING_NOTE = "Initial funding transfer"
TOP_UP_NOTE = "Funding top-up"
RETURN_NOTE = "Return of the voucher's balance"
# Activation transfer sent to every approved bookshop.
MERCHANT_ACTIVATION = 110_000
# Largest fee a voucher policy accepts.
POLICY_FEE_LIMIT = 10_000
# A submission counts as confirmed when it lands within this many rounds.
CONFIRM_ROUNDS = 4
# Trial payment used to probe each voucher.
PROBE_AMOUNT = 1_000
# Fixed amount field written into voucher payloads (ignored when read).
PAYLOAD_AMOUNT = 1_000_000

# Default school year label and reporting period (UTC, end exclusive).
SCHOOL_YEAR = 2627
PERIOD_START = "2026-09-01"
PERIOD_END = "2026-10-01"
YEAR_START = "2026-09-01"
YEAR_END = "2027-07-01"
CORRECTIONS_CUTOFF = "2026-10-05 00:00:00"
DORMANT_AS_OF = "2026-12-01"
# Exported searches are compared with the ledger for these months (end exclusive).
EXPORTS_START = "2026-09-01"
EXPORTS_END = "2027-01-01"

# A payment follows the scan behind it within this many seconds.
TRACE_SECONDS = 600
# Double payment window, seconds.
DOUBLE_PAYMENT_WINDOW = 600
# A ledger row landing more than this many seconds after its round is late.
LATE_LANDING = 86_400


def day(text: str) -> str:
    """A day given as ``YYYY-MM-DD``, or as ``M/D/YY`` in 2000-2099, in the first form."""
    if "/" in text:
        month, of_month, year = map(int, text.split("/"))
        if not 0 <= year <= 99:
            raise ValueError(text)
        return _dt.date(2000 + year, month, of_month).isoformat()
    return _dt.date.fromisoformat(text).isoformat()


def epoch_seconds(value: str) -> int:
    """``'YYYY-MM-DD'`` or ``'YYYY-MM-DD HH:MM:SS'`` in UTC to epoch seconds."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in value else "%Y-%m-%d"
    moment = _dt.datetime.strptime(value, fmt).replace(tzinfo=_dt.timezone.utc)
    return int(moment.timestamp())


def utc_datetime(value: str) -> _dt.datetime:
    """``'YYYY-MM-DD[ HH:MM:SS]'`` in UTC as an aware datetime."""
    return _dt.datetime.fromtimestamp(epoch_seconds(value), tz=_dt.timezone.utc)
