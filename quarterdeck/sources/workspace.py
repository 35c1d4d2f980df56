"""Where jobs write their tables: a folder under the cluster's shared checkpoint directory.

Jobs that write (landing batches, the fact table, histories, stream checkpoints) put their
output under ``spark.checkpoint.dir`` so that every executor sees it and it survives the
loss of any one machine. Only a local-mode session without that setting gets a private
temporary folder, which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="quarterdeck-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of one job."""
    return f"{checkpoint_root(spark)}/quarterdeck/{name}-{uuid.uuid4().hex[:12]}"

