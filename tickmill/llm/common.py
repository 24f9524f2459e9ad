"""What the corpus operators share: reading tables and cutting a plan at a written table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickmill.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a folder of tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once under the cluster's shared folder and read it back.

    Later stages start from these files, so an executor lost afterwards costs a re-read and not
    the work that made them, and several readers of the frame don't repeat that work.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
