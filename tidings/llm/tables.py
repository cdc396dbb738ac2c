"""Reading tables and cutting lineage for the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidings.session import new_run_folder


def written(df: DataFrame, step: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the written rows instead of recomputing them, also after
    an executor is lost.
    """
    folder = new_run_folder(df.sparkSession, step)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
