"""Column expressions shared by all jobs. They are built-ins only, so no row ever leaves the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """The column of that name, or the column itself."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]
