"""Key cleaning shared by every feed.

Feeds deliver VINs as their systems export them: lower case, padded with
spaces, tabs, CR or LF, blank, or null. A row's clean key is the trimmed,
upper-cased VIN; an empty result means the row has no key. No VIN format check
is applied, so a 16-character key is still a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters trimmed from both ends of a key: space, tab, CR, LF.
KEY_PAD = " \t\r\n"


def clean_key(raw: Column | str) -> Column:
    """Trimmed, upper-cased key; null when the raw value is null or blank."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    cleaned = F.upper(F.btrim(raw, F.lit(KEY_PAD)))
    return F.when(cleaned != F.lit(""), cleaned)


def clean_code(raw: Column | str) -> Column:
    """Store codes are cleaned like keys (trim, upper case; blank is null)."""
    return clean_key(raw)
