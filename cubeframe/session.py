"""Session helpers: a local session for tests and command-line runs, and the
shared folder where jobs cut lineage or write their tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Folders written in each open block of ``intermediate_tables``, the innermost last.
_WRITTEN: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: About as many rows reach a task that sorts or groups them, at most and (in small tables) at least.
TASK_ROWS, FEW_ROWS = 500_000, 10_000
#: Tasks take up to this many rows if more tasks would make the shuffle sort its input.
MOST_ROWS = 3_000_000


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session with AQE on, the UI off and UTC as session time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cubeframe")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "12g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        # Only a local session gets a folder of its own; a cluster names a
        # shared one in spark.checkpoint.dir.
        folder = tempfile.mkdtemp(prefix="cubeframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
    return spark


def shared_folder(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A new folder for one run's output under the shared checkpoint folder.

    Every call names another folder, so a run never overwrites files that a
    result of an earlier run still reads.  ``source`` (the input folder) is
    hashed into the path to keep runs over one input together.  The folder is
    ``spark.checkpoint.dir`` as the session has it, scheme included.  Only a
    local session may go without that setting; on a cluster a machine-local
    folder would be invisible to the other machines, so that is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        base = tempfile.mkdtemp(prefix="cubeframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    parts = [base.rstrip("/"), "cubeframe", name]
    if source is not None:
        parts.append(hashlib.sha1(source.encode()).hexdigest()[:12])
    return "/".join([*parts, uuid.uuid4().hex])


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``saved`` writes in this block when it ends.

    Tables saved as ``lasting`` stay, so a result must read nothing else.  In
    nested blocks they end with the outer one.
    """
    folders: list[str] = []
    token = _WRITTEN.set((*_WRITTEN.get(), folders))
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def dealt(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Shuffle rows by ``keys`` over as many tasks as their number asks for.

    What a task must sort or group so stays the same size however large the
    table is; a scan's tasks grow with the files instead, and a few megabytes
    of well-compressed codes are millions of rows.  A shuffle to more tasks than
    ``spark.shuffle.sort.bypassMergeThreshold`` holds all that a scan's task
    reads in memory to sort it, so there are no more while ``MOST_ROWS`` allow it.
    ``rows`` is the number of rows if it is known.  Otherwise they are counted,
    which for whole Parquet tables reads only the files' footers.
    """
    rows = df.count() if rows is None else rows
    conf = df.sparkSession.conf
    unsorted = int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    tasks = max(min(int(conf.get("spark.sql.shuffle.partitions")), rows // FEW_ROWS + 1), -(-rows // TASK_ROWS))
    return df.repartition(min(tasks, max(unsorted, -(-rows // MOST_ROWS))), *keys)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write a frame to a new shared folder and read it back.

    This cuts the lineage: later jobs read files that survive a lost executor
    instead of computing the frame again.  The write's shuffle files are of no
    more use then, and Spark removes them at its end.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, name)
    blocks = _WRITTEN.get()[:-1] if lasting else _WRITTEN.get()
    if blocks:
        blocks[-1].append(folder)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(folder)
