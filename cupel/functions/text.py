"""String functions. Only spaces count as padding; tabs and other whitespace are preserved."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    ltrim,
    rtrim,
    trim,
    try_element_at,
    upper,
)

TrimMode = Literal["both", "leading"]


def map_codes(code: Column, labels: Mapping[str, str], default: Column | str) -> Column:
    """Map a code to its label, ignoring the code's case and padding. Null and unknown codes map to ``default``."""
    label_map = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(label_map, upper(trim(code))), lit(default))


def is_padded(text: Column, sides: TrimMode = "both") -> Column:
    """Check for leading or trailing spaces, or only for leading spaces if ``sides`` is ``leading``."""
    return text != (trim(text) if sides == "both" else ltrim(text))


def unpadded_length(value: Column) -> Column:
    """Return the string length excluding trailing spaces. For numbers, this counts the digits and the sign."""
    return length(rtrim(value.cast("string")))
