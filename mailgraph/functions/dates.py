"""Time expressions. Texts are in UTC, whatever the session time zone is."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'xx"


def record_time(c) -> Column:
    """A record's sent_at text ('yyyy-MM-dd HH:mm:ss UTC') as a timestamp.

    Any other text, or null, gives null.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(F.concat(x, F.lit("+0000")), F.lit(RECORD_TIME_FORMAT))


def iso_millis(c) -> Column:
    """Timestamp as 'yyyy-MM-ddTHH:mm:ss.SSS+0000'."""
    x = F.col(c) if isinstance(c, str) else c
    # wall-clock time in UTC: the time since the epoch added to a zoneless one
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.unix_micros(x) / 1_000_000).cast("decimal(18,6)"))
    text = F.substring(F.concat(utc.cast("string"), F.lit("")), 1, 19)
    millis = F.lpad(F.floor(F.pmod(F.unix_micros(x), F.lit(1_000_000)) / 1000).cast("string"), 3, "0")
    return F.concat(F.translate(text, " ", "T"), F.lit("."), millis, F.lit("+0000"))
