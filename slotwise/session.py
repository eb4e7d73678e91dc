"""Session helpers.

On a cluster the session comes from the platform and already names a shared
`spark.checkpoint.dir`; slotwise reads it from there. Only when it is unset
(a laptop, a test) does `ensure_checkpoint_dir` pick a local folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "slotwise") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only when unset and Spark runs in one process."""
    root = checkpoint_root(spark)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="slotwise-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new scratch table and read back, so that what uses it doesn't work it out again.

    The table takes a fraction of a checkpoint's space, since it is compressed by column.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make slotwise importable in Python workers (pandas UDF code paths).

    Zips the installed package once per application and hands it to Spark,
    which distributes it to every executor, as `--py-files` would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    # Clusters that install slotwise on every executor set this to "false".
    if spark.conf.get("spark.slotwise.shipPackage", "true").lower() == "false":
        _SHIPPED.add(app)
        return
    import shutil

    import slotwise

    package_dir = os.path.dirname(os.path.abspath(slotwise.__file__))
    staging = tempfile.mkdtemp(prefix="slotwise-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "slotwise"), "zip", root_dir=os.path.dirname(package_dir), base_dir="slotwise"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
