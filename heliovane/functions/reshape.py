"""Turning columns into rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_columns(columns: Mapping[str, Column], label: str, value: str) -> Column:
    """Generator: a row per entry, with its name as ``label`` and its column as ``value``.

    Unlike after ``unpivot``, two uses of the result in one query share their scan and shuffle.
    """
    entries = [
        F.struct(F.lit(name).alias(label), column.alias(value))
        for name, column in columns.items()
    ]
    return F.inline(F.array(*entries))
