"""Schema validation and schema-driven DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType


class SchemaError(ValueError):
    """Raised when a table does not have the columns that a job requires."""


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame by scanning no files, which unlike an empty Python list needs no Python worker."""
    return spark.read.schema(schema).parquet()


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing all missing ``required_cols``."""
    missing_cols = sorted(set(required_cols) - set(df.columns))
    if missing_cols:
        raise SchemaError(f"{table_name} lacks the columns {', '.join(missing_cols)}")
    return df


def require_same_columns(stored_df: DataFrame, batch_df: DataFrame) -> None:
    """Raise :class:`SchemaError` unless both DataFrames have the same column names and types, in any order."""
    mismatched_cols = sorted(set(stored_df.dtypes) ^ set(batch_df.dtypes))
    if mismatched_cols:
        details = ", ".join(
            f"{name} {data_type}" for name, data_type in mismatched_cols
        )
        raise SchemaError(
            f"the batch and the stored table differ in the columns {details}"
        )


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested struct fields into top-level columns named like ``a_b_c``. Arrays and maps are unchanged."""

    def iter_leaves(col: Column, data_type: DataType, name: str) -> Iterator[Column]:
        if not isinstance(data_type, StructType):
            yield col.alias(name)
            return
        for field in data_type:
            yield from iter_leaves(
                col[field.name], field.dataType, f"{name}{separator}{field.name}"
            )

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in iter_leaves(df[f"`{field.name}`"], field.dataType, field.name)
        )
    )
