"""Column expressions for strings, arrays and maps."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def equals_ignore_case(text: Column | str, expected: str) -> Column:
    """Check whether ``text`` equals ``expected``, ignoring ASCII case, without trimming."""
    return F.regexp_like(text, F.lit(rf"(?i)\A{re.escape(expected)}\z"))


def mask_digits(text: Column | str) -> Column:
    """Replace each run of ASCII digits in ``text`` with a single ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def split_codes(text: Column | str) -> Column:
    """Split a comma-separated string into an array of trimmed, non-empty values."""
    return F.array_remove(
        F.transform(F.split(text, ","), lambda code: F.trim(code)), ""
    )


def map_lookup(map_col: Column | str, key: str) -> Column:
    """Return the value for ``key``, or null if the key is missing or the map is null."""
    return F.try_element_at(map_col, F.lit(key))
