"""Rejection rates and the quality statuses derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, try_multiply, when

SUCCESS = "SUCCESS"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
FAILED = "FAILED"
PASSING_STATUSES = (SUCCESS, WARNING)
BLOCKING_STATUSES = (CRITICAL, FAILED)


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive upper bounds for the rejection rate (percent) and run duration (seconds)."""

    warning_rate: float = 5.0
    critical_rate: float = 30.0
    slow_seconds: float = 20.0

    def __post_init__(self):
        if self.warning_rate > self.critical_rate:
            raise ValueError("The warning rate must not be above the critical rate.")


DEFAULT_THRESHOLDS = QualityThresholds()


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or 0 if ``total`` is 0 or null."""
    # Multiply first so floating-point error does not push a rate like 7/100 over its threshold.
    return coalesce(try_divide(try_multiply(part, lit(100.0)), total), lit(0.0))


def rejection_rate() -> Column:
    """Return ``quarantined_rows`` as a percentage of ``input_rows``."""
    return percent("quarantined_rows", "input_rows")


def get_quality_status(
    rate: Column,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
    failed: Column | None = None,
) -> Column:
    """Return the status for a rejection rate. A ``failed`` check takes precedence over the rate."""
    rate_status = (
        when(rate > thresholds.critical_rate, CRITICAL)
        .when(rate > thresholds.warning_rate, WARNING)
        .otherwise(SUCCESS)
    )
    return (
        rate_status if failed is None else when(failed, FAILED).otherwise(rate_status)
    )
