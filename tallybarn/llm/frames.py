"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybarn.operators.lineage import materialize

# ASCII whitespace characters used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing null text with an empty string."""
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_documents_by_id(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one full row per ``doc_id`` in ``ids``. If rows share an id, keep one whose text sorts last."""
    row_number_col = unique_column_name(documents, "position")
    return (
        documents.join(ids.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        .filter(F.col(row_number_col) == 1)
        .select(*quoted_columns(documents))
    )


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return the columns in order, quoted so that names containing dots or backticks resolve correctly."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and have Spark clean up the shuffle files used to compute it.

    Those files are never read again, but would otherwise occupy disk space until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
