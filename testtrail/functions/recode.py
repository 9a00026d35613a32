"""Column expressions that clean and code raw test-record text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from testtrail import config

# White space trimmed from both ends of text fields.
_WHITE_SPACE = " \t\n\r\x0b\x0c"

# M/D/YYYY H:MM with optional :SS, followed by the UTC offset the parser appends.
_TIMESTAMP_PATTERN = "M/d/yyyy H:mm[:ss] Z"
_TIMESTAMP_LAYOUT = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, missing: tuple[str, ...] = ("", "NA")) -> Column:
    """Trim leading and trailing white space; the given tokens become null."""
    t = F.btrim(_col(c), F.lit(_WHITE_SPACE))
    if not missing:
        return t
    return F.when(~t.isin(*missing), t)


def parse_collection_time(c: Column | str, cleaned: bool = False) -> Column:
    """Parse ``M/D/YYYY H:MM[:SS]`` text as a UTC timestamp.

    Month, day and hour take one or two digits, minutes and seconds two. Text in
    any other layout, and impossible dates or times, give null. An explicit
    ``+0000`` offset is parsed with the text, so the result does not depend on
    the session time zone. Pass ``cleaned=True`` when the column is already
    trimmed with missing tokens nulled.
    """
    t = _col(c) if cleaned else clean_text(c)
    # The parser alone would take more digits than the layout has.
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(_TIMESTAMP_PATTERN))
    return F.when(t.rlike(_TIMESTAMP_LAYOUT), parsed)


def recode_values(c: Column | str, codes: dict[str, int]) -> Column:
    """Map exact (case-sensitive) texts to integer codes; anything else is null."""
    c = _col(c)
    out = None
    for text, code in codes.items():
        cond = c == F.lit(text)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.cast("int")


def recode_result_strict(c: Column | str) -> Column:
    """Strict result coding: negatives 0, a confirmed detection 1, else null."""
    codes = {t: 0 for t in config.NEGATIVE_RESULTS}
    codes.update({t: 1 for t in config.POSITIVE_RESULTS_STRICT})
    return recode_values(c, codes)


def recode_result_inclusive(c: Column | str) -> Column:
    """Inclusive result coding: as strict, with presumptive positives also 1."""
    codes = {t: 0 for t in config.NEGATIVE_RESULTS}
    codes.update({t: 1 for t in config.POSITIVE_RESULTS_INCLUSIVE})
    return recode_values(c, codes)


def recode_assay(c: Column | str) -> Column:
    """Assay name to its study code (1 main PCR, 2 rapid PCR, 3 MERS PCR), else null."""
    return recode_values(c, dict(config.ASSAY_CODES))


def digits_only(c: Column | str) -> Column:
    """Keep the digits of a text in order: ``c19_2.csv`` gives ``192``."""
    return F.regexp_replace(_col(c), r"\D+", "")


def is_part_file(c: Column | str, pattern: str = config.PART_FILE_PATTERN) -> Column:
    """True when a trimmed file name matches the part-file pattern."""
    return F.coalesce(clean_text(c, missing=()).rlike(pattern), F.lit(False))


def utc_day(c: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c).cast("timestamp")) / 86400).cast("int"))


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Elapsed days from ``start`` to ``end`` with the fraction kept."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return (micros / F.lit(86_400_000_000.0)).cast("double")
