"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeops.session import checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor never recomputes what lies
    before, and numbering that depends on the partitioning stays as it was.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/training-data/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The given columns (all by default) as one struct, out of the way of working columns."""
    return F.struct(*[df[f"`{c}`"] for c in columns or df.columns])


def unpacked(df: DataFrame, row: str, added: list[str]) -> DataFrame:
    """The struct's fields followed by ``added``; an added column replaces a field of its name."""
    fields = [f for f in df.schema[row].dataType.fieldNames() if f.lower() not in {a.lower() for a in added}]
    return df.select(*[F.col(row).getField(f).alias(f) for f in fields], *added)
