"""Writing result tables to a shared file system.

Tables are written with Spark's Parquet writer to paths under an output root
that the caller names (HDFS, S3, a mounted share ...).  Version switching uses
the Hadoop ``FileSystem`` of that path through the session's JVM, so it works
on any file system Spark can write to.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Optional

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> Optional[str]:
    """A small text file, read as it was written; None if there is none.

    Spark's own readers skip names that start with an underscore.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def files_key(spark: SparkSession, root: str) -> str:
    """A key of the files below ``root``: their names, sizes and times of change."""
    fs, p = _fs(spark, root)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one create call (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def default_output_root(spark: SparkSession) -> str:
    """Output root when the caller names none: ``caseflow.output.dir`` if set,
    else a folder under the session's warehouse directory."""
    root = spark.conf.get("caseflow.output.dir", None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/caseflow"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder (``spark.checkpoint.dir``).

    A session that runs in one process may leave it out and gets one under the
    output root. On a cluster executors would not see such a folder.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        d = default_output_root(spark) + "/_checkpoints"
        context.setCheckpointDir(d)
    return d


@contextmanager
def small_broadcasts(spark: SparkSession, most: str = "1MB") -> Iterator[None]:
    """Joins planned inside broadcast only a side measured to hold at most ``most``.

    Otherwise Spark goes by the size of the files. A few megabytes of compressed columns can be many
    times that as rows, and the driver holds the broadcasts of all joins of a plan at once.
    """
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": most}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def one_by_one(spark: SparkSession, parts: Iterable[DataFrame], schema: str) -> DataFrame:
    """The rows of all ``parts``, each computed and stored before the next is planned.

    The driver then holds the plan and the broadcasts of one part, however many there are.
    The rows are kept in a new folder under :func:`checkpoint_dir`.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/parts-{uuid.uuid4().hex}"
    empty = True
    with small_broadcasts(spark):
        for part in parts:
            part.write.mode("append").parquet(path)
            empty = False
    return spark.createDataFrame([], schema) if empty else spark.read.schema(schema).parquet(path)


def params_key(**params) -> str:
    """A short stable key for a set of run parameters."""
    text = json.dumps({k: str(v) for k, v in sorted(params.items())}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def write_versioned(spark: SparkSession, df: DataFrame, root: str, name: str, key: str) -> tuple[str, bool]:
    """Write ``df`` as a new complete version of table ``name`` and switch to it.

    The data goes to a new folder ``<root>/<name>/v=<key>-<run>``; only after
    Spark's writer has committed it does ``<root>/<name>/_current`` name that
    version, so a reader sees either the previous complete version or the new
    one.  When the current version already holds ``key`` the table is left as
    it is, so a rerun after a stop completes only what is missing.  Returns
    (path, written).
    """
    base = f"{root}/{name}"
    current = read_text(spark, f"{base}/_current")
    if current and current.startswith(f"{key}-") and exists(spark, f"{base}/v={current}/_SUCCESS"):
        return f"{base}/v={current}", False
    version = f"{key}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{base}/v={version}")
    write_text(spark, f"{base}/_current", version)
    return f"{base}/v={version}", True


def read_versioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    base = f"{root}/{name}"
    key = read_text(spark, f"{base}/_current")
    if not key:
        raise FileNotFoundError(f"no current version of {name} under {root}")
    return spark.read.parquet(f"{base}/v={key}")
