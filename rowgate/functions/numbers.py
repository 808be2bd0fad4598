"""Column expressions for numeric amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p, signum
from pyspark.sql.types import DecimalType


def log_bucket(column: str, buckets_per_log_unit: float) -> Column:
    """Bucket values on a log scale. The bucket index is monotonically non-decreasing."""
    magnitude = F.abs(col(column).cast("double"))
    return floor(signum(column) * log1p(magnitude) * buckets_per_log_unit)


def to_minor_units(amount: Column, decimal_type: DecimalType) -> Column:
    """Convert a decimal with precision up to 18 to integer minor units, such as cents."""
    return (amount * 10**decimal_type.scale).cast("long")


def from_minor_units(minor_units: Column, decimal_type: DecimalType) -> Column:
    """Convert minor units back to a decimal. Inverse of ``to_minor_units``."""
    return (minor_units.cast("decimal(19,0)") / 10**decimal_type.scale).cast(
        decimal_type
    )
