"""Stream sources, micro-batch output folders and run helpers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.schemas import schema_of
from stockwise.sources.store import complete_attempts, write_once

BATCH_COLUMN = "batch_id"


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one table's Parquet files with its declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output once; a replay of the batch after a
    restart finds it written and adds nothing, but still runs the batch to
    its end, because Spark commits a batch's state only then."""
    folder = batch_folder(root, batch_id)
    if complete_attempts(df.sparkSession, folder):
        df.write.format("noop").mode("overwrite").save()
    else:
        write_once(df, folder)


def _batch_of(unit: str) -> int:
    return int(unit.rsplit(f"{BATCH_COLUMN}=", 1)[1].split("/", 1)[0])


def latest_per_key(history: DataFrame, key: str) -> DataFrame:
    """For each key, the row written by the highest batch id.

    ``max_by`` is a partial aggregate, so a key updated in every batch is
    reduced before its shuffle.
    """
    cols = [c for c in history.columns if c not in (key, BATCH_COLUMN)]
    return (
        history.groupBy(key)
        .agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("__latest"))
        .select(key, *[F.col(f"__latest.{c}").alias(c) for c in cols])
    )


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batch(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame | None:
    """One micro-batch's output, or None when that batch wrote nothing."""
    if batch_id < 0:
        return None
    done = complete_attempts(spark, batch_folder(root, batch_id))
    if not done:
        return None
    return spark.read.schema(schema).parquet(next(iter(done.values())))


class ChangeLog(NamedTuple):
    """A table that triggers keep current: each stores the rows it changes, and
    every ``TOGETHER`` triggers the latest row of each key is stored once more
    with all others. So reading the table never goes back over more triggers
    than that, however long the stream has run.

    Rows are stored once per trigger. A trigger that runs again after a restart
    sees the table as it was before it, and changes nothing that it has stored.
    """

    root: str
    schema: str
    key: str

    TOGETHER = 20

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Each key's latest row, by default after the last trigger, else before
        trigger ``before``."""
        if before is None:
            done = [_batch_of(unit) for unit in complete_attempts(spark, f"{self.root}/changes")]
            before = max(done, default=-1) + 1
        return self._merge(spark, before // self.TOGETHER, before)

    def _merge(self, spark: SparkSession, whole: int, before: int) -> DataFrame:
        """The ``whole``-th full copy and the changes since, up to ``before``."""
        parts = [(-1, read_batch(spark, f"{self.root}/whole", self.schema, whole))] if whole else []
        changes = range(whole * self.TOGETHER, before)
        parts += [(k, read_batch(spark, f"{self.root}/changes", self.schema, k)) for k in changes]
        history = spark.createDataFrame([], f"{self.schema}, {BATCH_COLUMN} bigint")
        for batch_id, rows in parts:
            if rows is not None:
                history = history.unionByName(rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")))
        return latest_per_key(history, self.key)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows that a trigger has changed; returns them as stored."""
        spark, ended = rows.sparkSession, batch_id + 1
        write_batch(rows, f"{self.root}/changes", batch_id)
        if ended % self.TOGETHER == 0:
            whole = ended // self.TOGETHER
            write_once(self._merge(spark, whole - 1, ended), batch_folder(f"{self.root}/whole", whole))
        return read_batch(spark, f"{self.root}/changes", self.schema, batch_id)
