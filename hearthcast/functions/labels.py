"""Cold-season labels for daily rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut-offs of the fixed cold-season label: cold up to and including
# ON_UNTIL, and again from ON_FROM on.
ON_UNTIL = dt.date(2025, 4, 1)
ON_FROM = dt.date(2025, 10, 26)

# Recurring winter period (month * 100 + day, both ends included) and the
# special dates that are always cold.
WINTER_FROM_MMDD = 1101
WINTER_UNTIL_MMDD = 402
SPECIAL_DATES = (dt.date(2025, 10, 27),)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(day, on_until: dt.date = ON_UNTIL, on_from: dt.date = ON_FROM,
                 lead_days: int = 0) -> Column:
    """1 when ``day + lead_days`` is on or before ``on_until`` or on or after ``on_from``."""
    d = F.date_add(_col(day), lead_days) if lead_days else _col(day)
    return ((d <= F.lit(on_until)) | (d >= F.lit(on_from))).cast("bigint")


def recurring_season_label(day, winter_from_mmdd: int = WINTER_FROM_MMDD,
                           winter_until_mmdd: int = WINTER_UNTIL_MMDD,
                           special_dates: Sequence[dt.date] = SPECIAL_DATES) -> Column:
    """1 in a winter period recurring every year (it may wrap the new year) or on a special date."""
    d = _col(day)
    mmdd = F.month(d) * 100 + F.dayofmonth(d)
    if winter_from_mmdd > winter_until_mmdd:
        in_winter = (mmdd >= winter_from_mmdd) | (mmdd <= winter_until_mmdd)
    else:
        in_winter = (mmdd >= winter_from_mmdd) & (mmdd <= winter_until_mmdd)
    special = d.isin([F.lit(x) for x in special_dates]) if special_dates else F.lit(False)
    return (in_winter | special).cast("bigint")
