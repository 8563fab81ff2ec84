"""Session settings and the shared work folder.

Jobs that write tables (staging, star tables, keyed tables, stream sinks and
checkpoints) put them under one shared folder: the one the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be on shared storage
so that any executor, and a restarted job, can read what was written.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for any timestamp text, adaptive execution
# to coalesce small shuffles and split skewed join partitions (one listener or
# one song can hold a large share of all plays).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "playlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    # Keep the default catalog folder next to the job's other tables.
    if "spark.checkpoint.dir" in conf and "spark.sql.warehouse.dir" not in conf:
        conf["spark.sql.warehouse.dir"] = conf["spark.checkpoint.dir"].rstrip("/") + "/warehouse"
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings of JOB_CONF to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    a cluster session without one is an error, because a machine-local
    folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="playlake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
    files, jpath = _file_system(spark, path)
    files.mkdirs(jpath)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def holds_files(spark: SparkSession, path: str) -> bool:
    """Whether there is a data file at ``path`` (a file, folder or pattern), at any depth."""
    files, jpath = _file_system(spark, path)
    for found in files.globStatus(jpath) or []:
        listing = files.listFiles(found.getPath(), True)
        while listing.hasNext():
            if not listing.next().getPath().getName().startswith(("_", ".")):
                return True
    return False


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a file or folder on a mounted file system; None for one on any other."""
    files, jpath = _file_system(spark, path)
    return files.makeQualified(jpath).toUri().getPath() if files.getScheme() == "file" else None


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` (the default one for a path without scheme), and the path for it."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath
