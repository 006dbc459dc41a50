"""Column types of text tables, from how many of their values each type fits.

A reader that infers types gives up on a column at the first value that doesn't fit. Here all misfits are counted in one
aggregation, and a few dirty values or repeated header lines don't turn a column of numbers into text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: From the narrowest type on; text fits always.
TYPES = ("int", "bigint", "double", "boolean", "date")
MISFIT_SHARE = 0.01
_INTEGER = r"[!-~&&[^0-9+-]]|[0-9][+-]"
#: What no text of a type holds. A cast that fails is slow, so these texts aren't cast.
RULED_OUT = {"int": _INTEGER, "bigint": _INTEGER, "boolean": r"(?i)[!-~&&[^truefalsyno01]]",
             "double": r"^(?i:[a-hj-mo-z]|n(?!an)|i(?!nf)|[0-9]+[-/:g-wyz])"}


def without_header_lines(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows without those that repeat the header: every value present is its column's name."""
    repeats = reduce(Column.__and__, (F.coalesce(F.col(c) == c, F.lit(True)) for c in columns))
    some = F.coalesce(*columns).isNotNull()
    return rows.where(~(repeats & some))


def _fits(column: str, kind: str) -> Column:
    """Whether a text can be cast to the type."""
    fits = F.col(column).try_cast(kind).isNotNull()
    return F.when(F.col(column).rlike(RULED_OUT[kind]), False).otherwise(fits) if kind in RULED_OUT else fits


def infer_types(rows: DataFrame, columns: list[str], misfit_share: float = MISFIT_SHARE) -> dict[str, str]:
    """For each text column the first type that fits all its values but ``misfit_share`` of them.

    Null and empty values fit every type. A column without any other value is text.
    """
    filled = {c: F.coalesce(F.col(c) != "", F.lit(False)) for c in columns}
    counts = rows.agg(*(F.count_if(filled[c]).alias(f"{c} filled") for c in columns),
                      *(F.count_if(filled[c] & ~_fits(c, t)).alias(f"{c} {t}") for c in columns for t in TYPES)).first()
    return {c: next((t for t in TYPES if counts[f"{c} {t}"] <= misfit_share * counts[f"{c} filled"]), "string")
            if counts[f"{c} filled"] else "string" for c in columns}


def typed(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows with their columns cast; a value that doesn't fit becomes null and stands in the map ``misfits``."""
    misfits = F.map_from_entries(F.array_compact(F.array(*(
        F.when(F.col(c).try_cast(t).isNull() & (F.col(c) != ""), F.struct(F.lit(c).alias("column"), F.col(c).alias("text"))) for c, t in types.items()))))
    others = [c for c in rows.columns if c not in types]
    return rows.select(*others, *(F.col(c).try_cast(t).alias(c) for c, t in types.items()), misfits.alias("misfits"))
