"""Strict parsing of text fields.

Every check is a built-in Column expression, so it runs inside whole-stage codegen.
Patterns end in ``\\z`` (end of input): Java's ``$`` would also match before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
INT_PATTERN = r"^-?[0-9]+\z"
POLICY_NUMBER_PATTERN = r"^P[0-9]+\z"
FILE_DATE_PATTERN = r"_([0-9]{8})_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """The date written exactly ``yyyy-MM-dd`` as a real calendar date, else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_iso_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written exactly ``yyyy-MM-dd``; never null."""
    return F.coalesce(iso_date(c).isNotNull(), F.lit(False))


def flexible_date(c: Column | str) -> Column:
    """A real date written ``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyyMMdd``, else null."""
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
            .when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd")))


def int32_text(c: Column | str) -> Column:
    """ASCII digits with an optional leading minus that fit a 32-bit integer, else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def decimal_text_pattern(max_int_digits: int, max_frac_digits: int | None) -> str:
    """Plain decimal notation: optional minus, 1..max_int_digits digits, optional point and digits."""
    frac = "+" if max_frac_digits is None else "{1,%d}" % max_frac_digits
    return r"^-?[0-9]{1,%d}(\.[0-9]%s)?\z" % (max_int_digits, frac)


def is_boolean_text(c: Column | str) -> Column:
    """``true`` or ``false`` in any letter case."""
    return F.lower(_col(c)).isin("true", "false")


def file_business_date(file_name: Column | str) -> Column:
    """The business date a feed file covers: the ``yyyyMMdd`` part of its name."""
    digits = F.regexp_extract(_col(file_name), FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def policy_number(policy_id: Column | str) -> Column:
    """The integer after the leading ``P`` of a policy id as a text that sorts by its value, however long.

    It starts with the number of digits, without leading zeros. Ids of another form give null.
    """
    c = _col(policy_id)
    digits = F.regexp_replace(c, "^P0*", "")
    return F.when(c.rlike(POLICY_NUMBER_PATTERN), F.concat(F.format_string("%010d:", F.length(digits)), digits))


def policy_order(policy_id: Column | str) -> list[Column]:
    """Sort keys for policy-number order: numbered ids by number, then every other id in text order."""
    number = policy_number(policy_id)
    return [number.isNull().asc(), number.asc(), _col(policy_id).asc()]
