"""Session settings the jobs rely on, and where they keep durable state."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Pandas UDFs and grouped maps refer to functions of this package, so the
    package is zipped and handed to ``addPyFile``, which copies it to every
    executor, as ``--py-files`` would.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    try:
        import importlib.util

        spec = importlib.util.find_spec("portolan")
        if spec is not None and spec.origin and "site-packages" in spec.origin:
            _SHIPPED.add(app)
            return
    except ImportError:
        pass
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="portolan-pyfiles-")
    archive = os.path.join(out_dir, "portolan.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC and ship this package to the workers.

    Log times are UTC instants and calendar dates (approval year, usage day,
    week start) must be UTC dates, so every job runs with a UTC session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state, saved models and run tables.

    This is the shared location named by ``spark.checkpoint.dir``, or else the one given to ``setCheckpointDir``. Only
    a session on one machine may lack both; it gets a private folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    given = spark.sparkContext.getCheckpointDir()
    if not root and given:
        root = given.rstrip("/").rpartition("/")[0]  # Spark adds a folder of its own for each session
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="portolan-state-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root.rstrip('/')}/rdd")
    return root.rstrip("/")


def materialize(df):
    """Cut a reused intermediate's lineage with a reliable checkpoint.

    The rows go to the shared checkpoint folder, so later branches read them
    instead of recomputing the plan, and a lost executor does not force a
    recomputation from the raw inputs.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def state_path(spark: SparkSession, job: str, *identity: str) -> str:
    """Stable per-job folder under the checkpoint root, keyed by the job's inputs.

    The same job over the same inputs finds its earlier state (so a restart
    resumes); different inputs or parameters get different folders.
    """
    key = hashlib.sha1("\x1f".join(identity).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/portolan/{job}/{key}"
