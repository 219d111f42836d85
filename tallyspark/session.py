"""Session settings and the shared work folder.

Jobs that write tables, workbooks or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``, which a cluster points at
shared storage.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Settings every session of this library should run with.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # A union of hash-partitioned inputs may report their partitioning and
    # skip a needed shuffle in a later join; keep unions plainly partitioned.
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tallyspark",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written outputs.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local session gets
    a fresh temporary folder, which is then recorded in the session so that
    later calls agree; a cluster session must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor")
    root = tempfile.mkdtemp(prefix="tallyspark-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the work root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks on every executor.

    Zips the package once per application and adds it with ``addPyFile``; Spark then copies it to each executor.  Calls after
    the first are free.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    # Spark's own folder for added files, from which it serves them to the executors
    target = os.path.join(SparkFiles.getRootDirectory(), f"tallyspark-{uuid.uuid4().hex[:8]}.zip")
    with open(target, "wb") as f:
        f.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                min_partitions: int = 200) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input.

    About one shuffle partition per ``partition_bytes`` of input as the
    starting count (adaptive execution then coalesces small ones and splits
    skewed ones), and scan splits of twice that size.  At 100 TB this gives
    roughly 400,000 initial shuffle partitions of 256 MB.
    """
    n = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(n),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
