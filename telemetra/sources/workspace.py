"""Where jobs keep checkpoints and the tables they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so state and output survive the loss of an
executor. Only a local-mode session without that setting gets a private
folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def _setting(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    root = _setting(spark, "spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    master = _setting(spark, "spark.master") or ""
    if master.startswith("local"):
        if master not in _LOCAL_ROOT:
            _LOCAL_ROOT[master] = tempfile.mkdtemp(prefix="telemetra-")
        return _LOCAL_ROOT[master]
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/telemetra/{job}/{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, if missing, wherever Spark can write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def catalog_name(prefix: str) -> str:
    """A table name unique to one run, for jobs whose table is not given."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the context's checkpoint
    folder from the shared work folder when the session has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")
