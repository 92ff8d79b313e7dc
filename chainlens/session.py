"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable

from pyspark import SparkContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def build_session(app: str = "chainlens", master: str | None = None, partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution is on so that shuffle partitions are coalesced and skewed
    join partitions split at run time; the session zone is UTC so that dates
    derived from zone-free timestamps never shift.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be storage every executor can
    reach). Only a local-mode session without the setting gets a fresh folder
    of its own, which is then registered as the checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="chainlens-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "chainlens", job, run)


def _files(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has completed."""
    path, files = _files(spark, os.path.join(folder, "_SUCCESS"))
    return files.exists(path)


def open_run(spark: SparkSession, folder: str) -> str:
    """Name of the run under ``folder`` to work on: the last one if it was stopped, else a new one.

    Runs are numbered folders; ``finish_run`` marks one as complete.
    """
    path, files = _files(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
    last = max((int(name) for name in names if name.isdigit()), default=0)
    return str(last + committed(spark, os.path.join(folder, str(last))))


def finish_run(spark: SparkSession, folder: str) -> None:
    """Marks the run in ``folder`` as complete, so that the next call starts a new one."""
    path, files = _files(spark, os.path.join(folder, "_SUCCESS"))
    files.create(path, True).close()


def input_id(spark: SparkSession, root: str, tables: Iterable[str]) -> str:
    """Identifies the stored files of some tables: it changes when a file is added, removed or rewritten.

    Only names, sizes and times are read, by Spark, so a table may have any number of files.
    """
    paths = [f"{root.rstrip('/')}/{name}.parquet" for name in sorted(set(tables))]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    marks = files.select(F.xxhash64("path", "length", "modificationTime").alias("mark"))
    one = marks.agg(F.count("*").alias("n"), F.bit_xor("mark").alias("mark")).first()
    return f"{one.n}-{(one.mark or 0) & (1 << 64) - 1:016x}"


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (pandas UDFs, ``mapInArrow``) pickle
    references to functions of this package; the package is zipped once per
    application and distributed with ``addPyFile``.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    with _SHIPPING:  # jobs may start side by side
        if spark.sparkContext.applicationId not in _SHIPPED:
            _ship(spark.sparkContext)


def _ship(sc: SparkContext) -> None:
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="chainlens-pkg-")
    archive = os.path.join(folder, "chainlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.join("chainlens", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
