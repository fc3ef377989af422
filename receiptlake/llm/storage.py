"""What driver and executors share: lineage cuts in common storage, and this package's code."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlake.session import storage_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    The folder is the one the cluster names in ``spark.checkpoint.dir``; where
    it is unset, the session's warehouse folder is used.  Losing an executor
    afterwards costs reading the files again, not the work behind them.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table to the shared checkpoint folder and read from there.

    For tables with texts, which Parquet keeps small.  The table stays until the
    checkpoint folder is cleaned.
    """
    path = f"{storage_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``df`` with ``row_id``, which is never null and every row's own.

    Where ``doc_id`` is such an id already it is used.  Else ``df`` is stored
    with numbers, so that every later read finds the same ones.
    """
    rows, ids, different = df.agg(F.count("*"), F.count(doc_id), F.count_distinct(doc_id)).first()
    if rows == ids == different:
        return df.withColumn("row_id", F.col(doc_id))
    return stored(df.withColumn("row_id", F.monotonically_increasing_id()))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application, so that it need not be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
        context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
        _shipped.add(context.applicationId)
