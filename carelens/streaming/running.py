"""Running aggregates that survive restarts without loss or double counting.

A streaming ``groupBy`` keeps its state in the checkpoint folder and emits,
per micro-batch, only the groups that changed (update mode).  Each attempt
at a batch writes the changed groups to a new folder
``changes/batch=<id>/attempt=<uuid>``; nothing is ever overwritten or removed.  A
batch replayed after a failure carries the same values, so the current value
of a group - its row from the highest batch id - is the same whichever
attempts are present, and nothing is lost or counted twice.  Each run ends by
writing all current values to ``current/upto=<id>``, so a reader needs only the
latest of those and the batches after it, however long the stream has run; which they are
is told by the folders' names, without opening older files.  No watermark is
used: late rows are always counted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_arrivals(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_running_aggregate(
    stream: DataFrame, keys: list[str], aggregates: list[Column], out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Start a run that processes what has arrived and stops (available-now trigger)."""

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out_dir}/changes/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    return (
        stream.groupBy(*keys)
        .agg(*aggregates)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(
    stream: DataFrame, keys: list[str], aggregates: list[Column], out_dir: str, checkpoint: str
) -> None:
    """Run once over everything that has arrived; a later call resumes from the checkpoint."""
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.groupBy(*keys).agg(*aggregates).schema)
    for first in ("changes/batch=-1/attempt=none", "current/upto=-1/attempt=none"):
        empty.write.mode("ignore").parquet(f"{out_dir}/{first}")
    query = start_running_aggregate(stream, keys, aggregates, out_dir, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    newest = _newest(spark.read.schema(empty.schema).parquet(f"{out_dir}/changes"), "batch")
    if newest > _newest(spark.read.schema(empty.schema).parquet(f"{out_dir}/current"), "upto"):
        values = [c for c in empty.columns if c not in keys]
        current_values(spark, out_dir, keys, values).write.parquet(f"{out_dir}/current/upto={newest}/attempt=a{uuid.uuid4().hex}")


def _newest(written: DataFrame, number: str) -> int:
    """The highest ``number`` among the folders of a table partitioned by it, read from the names of its files."""
    return max(int(found[1]) for name in written.inputFiles() if (found := re.search(rf"/{number}=(-?\d+)/", name)))


def current_values(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest written value of each group."""
    snapshots = spark.read.parquet(f"{out_dir}/current")
    upto = _newest(snapshots, "upto")
    snapshot = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch")
    written = snapshot.unionByName(spark.read.parquet(f"{out_dir}/changes").where(F.col("batch") > upto))
    latest = written.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(F.col("batch"), F.col("attempt"))).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
