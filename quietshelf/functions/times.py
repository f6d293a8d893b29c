"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(instant)
    micros_per_day = lit(MICROS_PER_DAY)
    epoch_days = call_function(
        "div", micros - pmod(micros, micros_per_day), micros_per_day
    )
    return date_from_unix_date(epoch_days.cast("int"))
