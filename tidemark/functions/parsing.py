"""Parsing of exported text cells into dates and numbers.

Both rules are single column expressions, so they run inside whole-stage
codegen and can be applied to any number of columns in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day and a four-digit year.
DATE_TEXT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Scale factors of the volume-style suffixes (thousand, million, billion, trillion).
SUFFIX_SCALE = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}

# Leading number taken before a scale suffix: optional minus, digits, optional point, digits.
SCALED_PATTERN = r"^(-?\d*\.?\d+)(?s:.*)[KMBT]\z"

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings of not-a-number and infinity accepted as numbers.
SPECIAL_PATTERN = r"^[+-]?((?i:nan|inf|infinity))\z"


def parse_mdy_date(text: Column) -> Column:
    """Month/day/year text to a date; anything else, or a day that does not exist, gives null.

    ``01/05/2024`` and ``1/5/2024`` both give 2024-01-05; ``02/30/2024``,
    ``2024-01-05``, ``01/05/24`` and text with blanks give null.
    """
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def parse_formatted_number(text: Column) -> Column:
    """A formatted number cell as a double.

    Removes every ``,`` and ``%`` (a percentage is not divided by 100). When
    the rest ends in an upper-case K, M, B or T and starts with a number,
    that leading number is scaled by a thousand, million, billion or trillion.
    Otherwise the whole rest must be a decimal number (``NaN`` and ``inf``
    included); anything else gives null.
    """
    digits = F.translate(text, ",%", "")
    special = F.create_map(*[F.lit(x) for x in ("nan", float("nan"), "inf", float("inf"), "infinity", float("inf"))])
    sign = F.when(digits.startswith("-"), -1.0).otherwise(1.0)
    scales = F.create_map(*[F.lit(x) for pair in SUFFIX_SCALE.items() for x in pair])
    return F.coalesce(
        F.when(digits.rlike(DECIMAL_PATTERN), digits.try_cast("double")),
        F.nullif(F.regexp_extract(digits, SCALED_PATTERN, 1), F.lit("")).cast("double") * F.try_element_at(scales, F.right(digits, F.lit(1))),
        sign * F.try_element_at(special, F.lower(F.regexp_extract(digits, SPECIAL_PATTERN, 1))),
    )
