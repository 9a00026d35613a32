"""Column expressions that pull numbers and units out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text, its last white-space character, then the rest.
_LAST_SPACE_SPLIT = r"^(.*)\s(\S*)$"
# The first run of at least two digits, optionally with dots and more digits.
_NUMBER = r"\d+\.*\d+"
# A plain decimal; a cast would also take NaN, Infinity and type suffixes such as 45d.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_at_last_space(c: Column | str) -> tuple[Column, Column]:
    """Split trimmed text at its last white-space character.

    Returns ``(number, unit)``: the part before read as a double (surrounding
    spaces ignored, null if it is not a number) and the part after. Text without
    white space, or null, gives two nulls. ``45  Years`` gives ``(45.0, 'Years')``.
    """
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    ok = t.rlike(_LAST_SPACE_SPLIT)
    before = F.regexp_replace(F.regexp_extract(t, _LAST_SPACE_SPLIT, 1), r"^\s+|\s+$", "")
    after = F.regexp_extract(t, _LAST_SPACE_SPLIT, 2)
    number = F.when(ok & before.rlike(_DECIMAL), before.try_cast("double"))
    unit = F.when(ok, after)
    return number, unit


def extract_number(c: Column | str) -> Column:
    """First run of two or more digits (with an optional decimal part) as a double.

    ``80.5 kg`` gives 80.5; ``5 kg`` and ``0 cm`` give null because one digit
    does not match.
    """
    found = F.regexp_extract(_col(c), _NUMBER, 0)
    return F.when(found != "", found.try_cast("double"))
