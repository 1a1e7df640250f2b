"""Lap-time text parsing.

Lap times are stored twice: as text ``M:SS.mmm`` and as milliseconds.  The text
form is valid when it is digits, ``:``, two digits, ``.``, three digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes, two-digit seconds and three-digit thousandths, nothing else.
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"


def is_lap_time_text(text: Column) -> Column:
    """True when ``text`` has the ``M:SS.mmm`` shape (NULL for NULL text)."""
    return text.rlike(LAP_TIME_PATTERN)


def lap_time_text_ms(text: Column) -> Column:
    """Milliseconds written by a ``M:SS.mmm`` text; NULL when the text does not parse
    or its minutes overflow a 64-bit integer."""
    minutes = F.regexp_extract(text, LAP_TIME_PATTERN, 1).try_cast("long")
    seconds = F.regexp_extract(text, LAP_TIME_PATTERN, 2).try_cast("long")
    thousandths = F.regexp_extract(text, LAP_TIME_PATTERN, 3).try_cast("long")
    total = F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + thousandths)
    return F.when(is_lap_time_text(text), total)
