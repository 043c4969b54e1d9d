"""Session settings and the shared work folder.

Jobs that write tables (splits, models, quarantines, stream state) write under
the folder that ``spark.checkpoint.dir`` names, so a cluster points every job at
one shared, fault-tolerant location.  Only a local session may leave it unset.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  The SparkContext's checkpoint folder is
    aligned with it so ``DataFrame.checkpoint()`` writes to the same place.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session with no shared folder configured: every
        # task runs on this machine, so a fresh local folder is shared enough.
        root = tempfile.mkdtemp(prefix="ratecraft-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running jobs that write"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


NAMESPACE_CONF = "spark.ratecraft.namespace"


# Raised whenever a stored result changes its content, so that results of an
# earlier release are not reused.
RESULTS_VERSION = 5


def namespace(spark: SparkSession) -> str:
    """Runs in different namespaces never share stored results (default 'default')."""
    return spark.conf.get(NAMESPACE_CONF, "default") or "default"


def job_folder(spark: SparkSession, job: str, *identity: object) -> str:
    """A folder for one job's output, keyed by what the output depends on.

    ``identity`` holds input paths and parameters; a different input,
    parameter or library version gets a different folder, so a rerun reuses
    only output that the same code made from the same inputs.
    """
    key = "\x1f".join(map(str, (RESULTS_VERSION,) + identity))
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/ratecraft/{namespace(spark)}/{job}/{digest}"


def scratch_folder(spark: SparkSession) -> str:
    """A fresh folder for intermediate tables of one run."""
    return f"{work_root(spark)}/ratecraft/{namespace(spark)}/_intermediate/{uuid.uuid4().hex}"
