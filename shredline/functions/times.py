"""UTC date and time arithmetic that is independent of the session time zone."""

_MIN_EPOCH_SECONDS = -62_135_596_800  # 0001-01-01 00:00:00
_MAX_EPOCH_SECONDS = 253_402_300_799  # 9999-12-31 23:59:59
_MICROS_PER_HOUR = 3_600_000_000


def to_utc_ntz(timestamp: str) -> str:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    since_epoch = f"make_dt_interval(0, 0, 0, unix_micros({timestamp}) * 0.000001BD)"
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch})"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST({to_utc_ntz(timestamp)} AS date)"


def epoch_to_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date; null outside the years 1 to 9999."""
    return f"""CASE WHEN {epoch_seconds} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS}
        THEN {to_utc_date(f"timestamp_seconds({epoch_seconds})")} END"""


def hours_until(timestamp: str, epoch_seconds: str) -> str:
    """Compute the hours from ``timestamp`` to ``epoch_seconds``, rounded up."""
    diff_micros = f"(CAST({epoch_seconds} AS decimal(20, 0)) * 1000000 - unix_micros({timestamp}))"
    return f"(({diff_micros} + pmod(-{diff_micros}, {_MICROS_PER_HOUR})) div {_MICROS_PER_HOUR})"
