"""Writing audit results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the table read back.

    The read-back frame has cut lineage: later steps start from the files,
    which survive the loss of any executor.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_matrix_csv(matrix: DataFrame, path: str, carriers, with_total: bool = True) -> DataFrame:
    """Write a filtered category matrix as one CSV file with a header.

    Columns are ``Overbilling Type``, the carriers in order and, optionally,
    ``Total``; rows keep the matrix order and the footer row is left out. A
    matrix has one row per category, so it is written as a single file. The
    written file is read back (as text columns) and returned.
    """
    cols = [F.col("overbilling_type").alias("Overbilling Type")]
    cols += [F.col(f"`{c}`").cast("string").alias(c) for c in carriers]
    if with_total:
        cols.append(F.col("Total").cast("string").alias("Total"))
    body = matrix.where(F.col("overbilling_type") != "Total Overbilling")
    out = body.orderBy("position", "overbilling_type").select(*cols)
    out.coalesce(1).write.mode("errorifexists").option("header", True).option("quoteAll", True).csv(path)
    return matrix.sparkSession.read.option("header", True).csv(path)
