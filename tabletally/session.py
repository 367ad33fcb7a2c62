"""Session settings and the shared folder that jobs write their tables into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the reports rely on.  Adaptive execution re-plans joins and
# coalesces small shuffles at run time and splits skewed join partitions (the
# walk-in phone number is a skewed key); the session time zone does not affect
# results, because all times are zone-less, but is pinned for display.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoints that no DataFrame uses any more are removed; micro-batches make many.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "tabletally", conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``); there is no machine-local fallback,
    because executors on other hosts could not see it.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can reach"
        )
    return d.rstrip("/")


def new_table_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the shared folder for one job's output table."""
    return f"{shared_dir(spark)}/tabletally/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tabletally`` importable by the session's Python workers (once per application).

    Only the workbook decoder runs Python on executors.  On a cluster the
    package is expected to be installed on every node (or passed with
    ``--py-files``).  When the shared folder is a plain file-system path — a
    single host or a shared mount — a zip of the package is written there and
    added with ``SparkContext.addPyFile``, which also covers local sessions.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    target = shared_dir(spark)
    default_fs = sc._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:"
    if "://" not in target and not target.startswith("file:") and not default_fs.startswith("file:"):
        # A path without a scheme lies on the cluster's default file system.
        target = default_fs.rstrip("/") + target
    if target.startswith("file:"):
        target = target[len("file:"):]
    if "://" in target:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = f"{target}/tabletally/pyfiles"
    os.makedirs(target, exist_ok=True)
    path = f"{target}/tabletally-{app}-{uuid.uuid4().hex[:8]}.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(app)
