"""Date parsing for year/month/day text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day separated by '/' or '-', with or without leading zeros.
YMD_PATTERN = r"^([0-9]{4})[/-]([0-9]{1,2})[/-]([0-9]{1,2})$"


def parse_ymd(c: str | Column) -> Column:
    """Parse year/month/day text to a date; NULL unless it names a real day."""
    col = F.col(c) if isinstance(c, str) else c
    y = F.regexp_extract(col, YMD_PATTERN, 1)
    m = F.regexp_extract(col, YMD_PATTERN, 2)
    d = F.regexp_extract(col, YMD_PATTERN, 3)
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(col.rlike(YMD_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))
