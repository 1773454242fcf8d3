"""Column expressions built only from Spark built-ins: no Python runs per row."""

from eventflow.functions.numeric import half_up_ratio
from eventflow.functions.timecols import (
    floor_div,
    floor_millis,
    millis_to_date,
    millis_to_timestamp,
    utc_date,
)

__all__ = [
    "floor_div",
    "floor_millis",
    "millis_to_date",
    "millis_to_timestamp",
    "utc_date",
    "half_up_ratio",
]
