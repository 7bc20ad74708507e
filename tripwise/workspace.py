"""Where jobs keep the tables and models they write, and small file-system helpers.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` (never a
machine-local temporary folder), or under the warehouse folder when no checkpoint folder is
named. The folder outlives the application, so the next one finds models, logs and checkpoints.
A caller can instead pass explicit paths to every job.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"
WORKSPACE_KEY = "spark.tripwise.workspace"


class WorkspaceNotConfigured(RuntimeError):
    """Raised when neither a workspace nor a checkpoint folder is configured."""


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Register the configured checkpoint folder with the SparkContext and return it.

    ``DataFrame.checkpoint()`` and MLlib's tree checkpointing use it to cut long lineages.
    Returns None, registering nothing, when the session names no checkpoint folder.
    """
    folder = checkpoint_dir(spark)
    if folder and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables and models that jobs write.

    In order: ``spark.tripwise.workspace``; else the shared checkpoint folder; else the
    session's warehouse folder.
    """
    explicit = spark.conf.get(WORKSPACE_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    root = ensure_checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise WorkspaceNotConfigured(
            f"set {WORKSPACE_KEY}, {CHECKPOINT_KEY} or spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/tripwise"


def dataset_key(data_dir: str) -> str:
    """Short stable name for a folder of input tables, used to separate their outputs."""
    folder = data_dir.rstrip("/")
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", folder.split("/")[-1])[-40:]
    digest = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location for the table or model ``name`` derived from the tables in ``data_dir``."""
    return f"{workspace(spark)}/{dataset_key(data_dir)}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in a folder (hidden and marker files left out)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The files under ``path``, as ``_metadata.file_path`` names them, with size and time.

    One Spark job lists them without reading their contents. The driver gets one short row for
    each file, as it does whenever Spark plans a scan of them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.select(F.col("_metadata.file_path").alias("file"), "length",
                         F.unix_micros("modificationTime").alias("changed")).collect()
    return {r["file"]: f"{r['length']}-{r['changed']}" for r in found}


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the caller made itself, under a name nothing else uses."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, whole."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file at once; False, changing nothing, if there is one already.

    The text is written under another name and then renamed, so no reader finds half of it.
    """
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    if not fs.exists(target) and fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False
