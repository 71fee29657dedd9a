"""Intermediate tables and word rules shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Cuts the lineage of iterative steps and keeps costly results from being
    computed again; the files outlive any executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: Column | str = "text") -> Column:
    """The UTF-8 bytes of a text, so Python workers skip a decode; NULL is empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def text_key(text: Column | str = "text") -> Column:
    """A 128-bit digest that stands for a text in joins.

    Results that depend on the text alone are joined back by it, which keeps rows
    with missing or repeated ids apart from each other and whole.
    """
    return F.md5(text_bytes(text))


def with_position(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows``, stored, with ``position`` (from 0, without gaps, in ``order``) and ``part``.

    Rows are sorted across all tasks and only the tasks' row counts are added up in one
    place. ``part`` is the number of the task that held the row, so rows that follow each
    other share it. ``order`` should tell rows apart, or many equal ones share a task.
    """
    ordered = stored(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
                     .selectExpr("*", "shiftright(_id, 33) AS part"), name)
    starts = ordered.groupBy("part").count().selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS _start")
    return (ordered.join(F.broadcast(starts), "part")
            .selectExpr(*rows.columns, "part", "_start + (_id & 8589934591L) AS position"))
