"""Where jobs keep the tables they write.

Jobs write into a shared folder so that written tables survive the loss of
any executor and can cut lineage. The folder comes from the session: the
configured ``spark.checkpoint.dir`` if there is one, else the SQL warehouse
folder. Each run takes a fresh sub-folder, so reruns never read and
overwrite the same files, and nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session for written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, empty folder for one run of ``job``."""
    base = (root or storage_root(spark)).rstrip("/")
    return f"{base}/strata-runs/{job}/{uuid.uuid4().hex}"


def run_database(folder: str) -> str:
    """A catalog database name unique to the run stored in ``folder``.

    Catalog tables of one run live in their own database, so two runs of a
    job in one session never replace each other's tables.
    """
    return "strata_" + hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:32]


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears as a whole, and raise if there is one already."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    fs = target.getFileSystem(conf)
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(target).toUri(), conf)
    context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
