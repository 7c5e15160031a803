"""Where jobs write: run folders under the shared checkpoint folder,
write-once output folders, and append-only tables made of one folder per
load.

A cluster names a shared folder in ``spark.checkpoint.dir``; every job
output, lineage cut and streaming checkpoint goes below it. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockwise.schemas import schema_of
from stockwise.sources.tables import table_path

LOAD_COLUMN = "load_id"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes it the SparkContext checkpoint folder so that
    ``DataFrame.checkpoint()`` writes there. A local session without the
    setting gets a fresh temporary folder; a cluster session must set it.
    A remote (Spark Connect) session, which has no SparkContext here, uses
    the setting as it is.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="stockwise-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/stockwise/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared checkpoint folder
    and continue from the stored copy.

    Used between steps of iterative jobs so that a lost executor recomputes
    one step, not the whole history, and plans stay small. Writing and
    reading back computes the plan once, where an unpersisted
    ``checkpoint()`` would compute it twice (once to count, once to save).
    """
    spark = df.sparkSession
    path = f"{work_root(spark).rstrip('/')}/stockwise/lineage/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    _COPIES[copy] = path
    return copy


# Folders of the copies that this process made and has not removed.
_COPIES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def drop_copies(*copies: DataFrame) -> None:
    """Remove what ``cut_lineage`` stored for these DataFrames.

    For steps whose results are stored themselves, so that nothing will read
    the copies again. Other DataFrames are left alone, and so is everything in
    a remote session, which has no file system here."""
    for copy in copies:
        path = _COPIES.pop(copy, None)
        context = getattr(copy.sparkSession, "_jsc", None)
        if path and context:
            folder = copy.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context.hadoopConfiguration()).delete(folder, True)


ATTEMPT = "attempt"


# Attempts already seen finished. Attempts are written once and never
# removed, so a finished attempt stays finished and need not be checked
# again; long-running streams would otherwise re-check every earlier load
# on every trigger.
_FINISHED: set[str] = set()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished: Spark's output committer
    publishes a job's files and then its ``_SUCCESS`` marker."""
    if path in _FINISHED:
        return True
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    _FINISHED.add(path)
    return True


def complete_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """For every folder below ``root`` written through ``write_once``: the
    folder and its first finished attempt. Attempts without the commit
    marker (left by a failed try) are ignored, never deleted."""
    try:
        files = (
            spark.read.format("parquet")
            .schema("__listing int")
            .option("recursiveFileLookup", "true")
            .load(root)
            .inputFiles()
        )
    except AnalysisException:
        return {}
    marker = f"/{ATTEMPT}="
    attempts: dict[str, set[str]] = {}
    for f in files:
        if marker not in f:
            continue
        unit, rest = f.rsplit(marker, 1)
        attempts.setdefault(unit, set()).add(f"{unit}{marker}{rest.split('/', 1)[0]}")
    chosen = {}
    for unit, paths in attempts.items():
        for path in sorted(paths):
            if is_complete(spark, path):
                chosen[unit] = path
                break
    return chosen


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` below ``path`` once; returns the finished attempt.

    A rerun after a failure finds the finished attempt and writes nothing,
    so no row is stored twice; an unfinished attempt is left in place and
    a new one is written beside it. Nothing is ever overwritten.
    """
    spark = df.sparkSession
    done = complete_attempts(spark, path)
    if done:
        return next(iter(done.values()))
    attempt = f"{path.rstrip('/')}/{ATTEMPT}={uuid.uuid4().hex[:16]}"
    df.write.mode("errorifexists").parquet(attempt)
    return attempt


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result once and return it read back from storage.

    Callers then use the stored rows: later actions neither recompute the
    plan nor see different ids or timestamps.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_once(df, path))


@dataclass(frozen=True)
class Warehouse:
    """Append-only stored tables.

    ``base`` is an optional folder of ``<table>.parquet`` snapshots that the
    warehouse extends without changing; ``root`` receives appended rows as
    one folder per table, generation and load
    (``<root>/<table>/generation=<g>/load_id=<id>/``). A load is written
    once: rerunning it after a failure writes nothing twice. Emptying a
    table starts a new, empty generation; earlier generations (and the
    base, which is generation 0) stay on disk but are no longer read.
    """

    root: str
    base: str | None = None

    def loads_path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read_loads(self, spark: SparkSession, table: str, prefix: str) -> DataFrame:
        """The rows that loads whose id starts with ``prefix`` appended to
        the table's current generation."""
        loads = self._loads(spark, table)
        gen = max((g for g, _ in loads), default=0)
        paths = sorted(p for (g, load), p in loads.items() if g == gen and load.startswith(prefix))
        if not paths:
            return spark.createDataFrame([], schema_of(table))
        return spark.read.schema(schema_of(table)).parquet(*paths)

    def _loads(self, spark: SparkSession, table: str) -> dict[tuple[int, str], str]:
        out = {}
        for unit, attempt in complete_attempts(spark, self.loads_path(table)).items():
            gen = int(unit.split("/generation=", 1)[1].split("/", 1)[0])
            load = unit.split(f"/{LOAD_COLUMN}=", 1)[1].split("/", 1)[0]
            out[(gen, load)] = attempt
        return out

    def generation(self, spark: SparkSession, table: str) -> int:
        """The table's current generation (0 until it is first emptied)."""
        return max((g for g, _ in self._loads(spark, table)), default=0)

    def read(
        self, spark: SparkSession, table: str, exclude_load: str | None = None
    ) -> DataFrame:
        """The table as stored: the current generation's loads, plus the
        base snapshot while the table was never emptied.

        ``exclude_load`` leaves out one load, which is how a rerun of that
        load sees the table as it was before its first attempt.
        """
        ddl = schema_of(table)
        loads = self._loads(spark, table)
        gen = max((g for g, _ in loads), default=0)
        parts = []
        if self.base is not None and gen == 0:
            parts.append(spark.read.schema(ddl).parquet(table_path(self.base, table)))
        paths = sorted(p for (g, load), p in loads.items() if g == gen and load != exclude_load)
        if paths:
            parts.append(spark.read.schema(ddl).parquet(*paths))
        if not parts:
            return spark.createDataFrame([], ddl)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def append(self, df: DataFrame, table: str, load_id: str) -> None:
        """Write rows as one load of a table's current generation, once."""
        from stockwise.schemas import columns_of

        gen = self.generation(df.sparkSession, table)
        path = f"{self.loads_path(table)}/generation={gen}/{LOAD_COLUMN}={load_id}"
        write_once(df.select(*columns_of(table)), path)

    def empty(self, spark: SparkSession, table: str, purge_id: str) -> None:
        """Empty a table by starting a new generation with no rows.

        ``purge_id`` names one purge: repeating it after a failure empties
        nothing that has arrived since, so another purge needs another id.
        """
        from stockwise.schemas import columns_of

        loads = self._loads(spark, table)
        gen = max((g for g, _ in loads), default=0)
        if any(load == purge_id for _, load in loads):
            return
        path = f"{self.loads_path(table)}/generation={gen + 1}/{LOAD_COLUMN}={purge_id}"
        write_once(spark.createDataFrame([], schema_of(table)).select(*columns_of(table)), path)


class Run(NamedTuple):
    """One run of a writing job: its folder, the id of what it appends, and
    the warehouse it appends to."""

    folder: str
    load_id: str
    warehouse: Warehouse


def open_run(
    spark: SparkSession, source: str | Warehouse, label: str, run_dir: str | None = None
) -> Run:
    """Start a run of the job ``label``, or resume the one in ``run_dir``.

    Given a ``Warehouse``, the job writes where other jobs read. Given a data
    folder, which is never changed, it extends that folder in a warehouse of
    its own. Every run appends under an id of its own; a run started again
    with the same ``run_dir`` keeps its id, so nothing is appended twice.
    """
    folder = (run_dir or new_run_dir(spark, label)).rstrip("/")
    load_id = f"{label}-{sha256(folder.encode()).hexdigest()[:16]}"
    warehouse = Warehouse(f"{folder}/warehouse", source) if isinstance(source, str) else source
    return Run(folder, load_id, warehouse)
