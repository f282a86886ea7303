"""Writers: snapshots at new locations and idempotent batch appends.

Parquet folders have no row delete, and overwriting a folder that the same
plan reads destroys it.  So removals produce a *new* snapshot folder, and
additions go to one folder per batch that is written once: a rerun of a
committed batch is a no-op, which makes reruns after a stop safe.  Every
folder is written under a fresh staging name and renamed into place when
complete; nothing here overwrites or deletes existing files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified, normalised URI (scheme and authority included)."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toUri().normalize().toString()).rstrip("/")


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether the plan of ``df`` reads ``path`` or anything beneath it."""
    spark = df.sparkSession
    target = qualified(spark, path)
    for f in df.inputFiles():
        src = qualified(spark, f)
        if src == target or src.startswith(target + "/"):
            return True
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_committed(spark: SparkSession, folder: str) -> list[str]:
    """Committed sub-folders of ``folder`` (staging folders excluded), in name order."""
    if not path_exists(spark, folder):
        return []
    fs, p = _fs_path(spark, folder)
    subdirs = sorted(
        str(s.getPath().toString()) for s in fs.listStatus(p)
        if s.isDirectory() and ".staging-" not in s.getPath().getName()
    )
    return [d for d in subdirs if committed(spark, d)]


def _publish(df: DataFrame, path: str) -> None:
    """Write ``df`` to a fresh staging folder, then rename it to ``path``.

    Nothing is ever overwritten or deleted: a write that dies leaves only
    its own staging folder behind, and the rename makes a finished write
    appear at ``path`` all at once.
    """
    spark = df.sparkSession
    target = path.rstrip("/")
    staging = f"{target}.staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _fs_path(spark, staging)
    _, dst = _fs_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {staging} as {target}: the target exists or the rename failed")


def delivery_id(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of some tables, from their files' names, sizes and times.

    Outputs named by it are written once for each delivery: a rerun finds
    them, and a changed table gets new ones.
    """
    files = []
    for path in paths:
        fs, p = _fs_path(spark, path)
        listing = fs.listFiles(p, True)
        while listing.hasNext():
            f = listing.next()
            files.append((path.rsplit("/", 1)[-1], f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:16]


def _content(df: DataFrame) -> tuple:
    """Row count and an order-free sum of row hashes."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(row)).first())


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet folder; refuse to touch an existing one.

    Writing the same rows again does nothing.  A folder that holds other
    rows raises ``FileExistsError``, so no result is silently lost.
    """
    spark = df.sparkSession
    if reads_from(df, path):
        raise ValueError(f"refusing to write {path}: the plan reads from it")
    if committed(spark, path):
        stored = spark.read.parquet(path)
        if stored.columns != df.columns or _content(stored) != _content(df):
            raise FileExistsError(f"{path} already holds different rows")
        return path
    _publish(df, path)
    return path


def write_once(df: DataFrame, path: str) -> str:
    """Write ``df`` unless ``path`` is committed; for paths that name their input (see :func:`delivery_id`)."""
    return path if committed(df.sparkSession, path) else write_snapshot(df, path)


def append_batch(df: DataFrame, table_dir: str, batch_id: str, skip_empty: bool = True) -> str | None:
    """Append ``df`` to a table folder as the batch ``batch_id``, once.

    The batch lands in ``table_dir/batch_id=<id>``.  If that batch was
    committed before, nothing is written.  With ``skip_empty`` an empty
    batch writes nothing at all.
    """
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
    if committed(spark, path):
        return path
    if skip_empty and df.isEmpty():
        return None
    _publish(df, path)
    return path


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType, exclude: str | None = None) -> DataFrame:
    """All committed batches of a table folder (optionally without one batch)."""
    dirs = [d for d in list_committed(spark, table_dir) if not (exclude and d.endswith(f"batch_id={exclude}"))]
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


def write_reservations(df: DataFrame, target: str, mode: str, batch_id: str | None = None) -> str | None:
    """Store booking or cancellation results.

    ``mode="append"`` adds ``df`` to the table folder ``target`` as batch
    ``batch_id`` (once); ``mode="snapshot"`` writes ``df`` as a new folder at
    ``target``, refusing any folder the plan reads.
    """
    if mode == "append":
        if not batch_id:
            raise ValueError("appending needs a batch id, so reruns can be recognised")
        return append_batch(df, target, batch_id)
    if mode == "snapshot":
        return write_snapshot(df, target)
    raise ValueError(f"unknown mode {mode!r}; use 'append' or 'snapshot'")
