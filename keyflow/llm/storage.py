"""Intermediate tables of a job, written once to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyflow.session import run_folder


def stored(df: DataFrame, job: str, **options: object) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, and read it back.

    This cuts the lineage, survives lost executors, and gives Spark the real
    size of the rows, so that it broadcasts only what is small.
    """
    path = f"{run_folder(df.sparkSession, job)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
