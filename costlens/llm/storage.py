"""Intermediate tables in the folder the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costlens.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    What follows reads finished files, so a lost executor costs a re-read and
    not the work before. Tables are small next to the texts they describe.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
