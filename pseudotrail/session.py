"""Session helpers: building a session, a shared work folder and lineage cuts.

Jobs never pick a machine-local scratch folder. Everything they write (checkpoints, published
tables, streaming state) goes below the shared folder the cluster names in ``spark.checkpoint.dir``;
only when that is unset do they fall back to the session's warehouse folder.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every session of this library should carry; a cluster config may override sizes.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Spark's setting that joined tables must be shuffled by all of the join's keys.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"

#: Spark's limit on the bytes of a batch for Python. It is tested for every row, which takes longer than handing a short row over.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "pseudotrail", extra: dict | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """A session with the settings above; ``checkpoint_dir`` is applied only when given.

    ``driver_memory`` matters in local mode, where the driver JVM also runs the tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, so that jobs run from any folder and on any node."""
    package = Path(__file__).resolve().parent
    if not any(path.endswith(f"{package.name}.zip") for path in spark.sparkContext.listFiles):
        archive = Path(tempfile.mkdtemp()) / package.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session: the context's checkpoint folder, else ``spark.checkpoint.dir``, else the
    warehouse folder. The result is also installed as the context's checkpoint folder so that
    ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pseudotrail"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job below the shared root; a fresh run id unless one is given."""
    return f"{shared_root(spark).rstrip('/')}/{name}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, dealt: bool = False) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it without its lineage.

    Iterative jobs call this once per round so plans stay short and a lost executor only
    recomputes from the last round. ``dealt``: tables that were dealt by some of a join's keys are joined where they
    are. By default Spark would shuffle them again by all keys. Batches for Python are then limited by their number of
    rows only, so a plan with ``dealt`` must hand over short rows, such as single counts.
    """
    spark = df.sparkSession
    shared_root(spark)
    if not dealt:
        return df.checkpoint(eager=True)
    before = {name: spark.conf.get(name) for name in (ALL_KEYS, BATCH_BYTES)}
    spark.conf.set(ALL_KEYS, "false")
    spark.conf.set(BATCH_BYTES, 2**31 - 1)
    try:
        return df.select("*").checkpoint(eager=True)    # planned and run with the settings
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several branches of one job read; spills to disk rather than failing."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
