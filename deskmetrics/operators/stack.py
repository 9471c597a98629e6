"""Stacking several grouped tables into one long (section, key, measure, value) table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_COLUMNS = ["section", "key", "measure", "value"]


@dataclass(frozen=True)
class Section:
    """One grouped table and how its rows become long rows.

    ``key`` is the group value as text (None for an ungrouped table) and
    ``measures`` the numeric columns, each giving one long row per table row.
    """

    name: str
    table: DataFrame
    key: Column | None
    measures: tuple[str, ...]


def text_key(*parts: str, sep: str = "|") -> Column:
    """Group value as text; several parts are joined with ``sep``."""
    if len(parts) == 1:
        return F.col(parts[0]).cast("string")
    return F.concat_ws(sep, *[F.col(p).cast("string") for p in parts])


def long_rows(section: Section) -> DataFrame:
    """The section's rows as (section, key, measure, value) rows."""
    key = F.lit(None).cast("string") if section.key is None else section.key.cast("string")
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
        for m in section.measures
    ])
    return section.table.select(
        F.lit(section.name).alias("section"), key.alias("key"), F.inline(cells))


def stack(sections: list[Section]) -> DataFrame:
    """All sections' long rows in one table."""
    return reduce(DataFrame.unionAll, [long_rows(s) for s in sections])


def rounded(df: DataFrame, places: int = 2) -> DataFrame:
    """Every floating-point column rounded half up to ``places`` decimals, for display.

    Stored and returned figures stay unrounded; round only what a person reads.
    """
    return df.select(*[
        F.round(F.col(f.name), places).alias(f.name) if f.dataType.typeName() in ("double", "float")
        else F.col(f.name)
        for f in df.schema.fields
    ])
