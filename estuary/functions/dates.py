"""Date parsing that never throws, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estuary.functions.text import as_column

# Exactly eight ASCII digits, from year 1 on; `\z` so that a trailing line break never matches.
_EIGHT_DIGITS = r"^(?!0000)[0-9]{8}\z"


def usable_date(col: Column | str) -> Column:
    """Parse text written as yyyyMMdd into a date.

    Only exactly eight ASCII digits naming a real calendar date parse; anything
    else (NULL, empty, '0', '00000000', '20230229', dashes, spaces, too few or
    too many digits) gives NULL instead of an error.
    """
    c = as_column(col)
    return F.when(c.rlike(_EIGHT_DIGITS), F.try_to_date(c, "yyyyMMdd"))
