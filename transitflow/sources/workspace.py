"""Run folders for jobs that write outputs, checkpoints and ledgers.

Jobs write under a shared root so that every executor sees the same files
and a lost executor loses nothing. The root is, in order:

1. the session setting ``spark.transitflow.workDir``;
2. the session setting ``spark.checkpoint.dir``, which names the cluster's
   shared checkpoint folder;
3. in local mode only, a fresh temporary folder, which is then also set as
   the checkpoint folder of the session.

On a cluster with neither setting, jobs refuse to run rather than write to
a machine-local folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WORK_DIR_SETTING = "spark.transitflow.workDir"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs create their run folders."""
    root = _setting(spark, WORK_DIR_SETTING) or _setting(spark, CHECKPOINT_SETTING)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="transitflow-")
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
        spark.conf.set(WORK_DIR_SETTING, root)
        return root
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} (or {WORK_DIR_SETTING}) to a folder shared by all executors"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, keeping a cluster's own setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = _setting(spark, CHECKPOINT_SETTING)
    sc.setCheckpointDir(configured or work_root(spark) + "/checkpoints")


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was ever written there.

    Any other failure to read is raised: a denied or broken read must not look
    like an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so reruns cannot collide."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
