"""File-system access shared by the driver and the executors.

Spark paths may be bare local paths, ``file:`` URIs or any store that
``pyarrow.fs`` understands (HDFS, S3, GCS).  Executors use the same helpers
to write manifests straight into bags.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def normalize_uri(path: str) -> str:
    """Turn Spark's ``file:/x`` form into ``file:///x``; leave others alone."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:") :]
    return path


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    path = normalize_uri(path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def has_data(path: str) -> bool:
    """Whether a path is, or holds at any depth, a file that Spark would read (not a hidden one)."""
    fs, p = filesystem(path)
    info = fs.get_file_info(p)
    if info.type != pafs.FileType.Directory:
        return info.type == pafs.FileType.File
    folders = [p]
    while folders:
        for found in fs.get_file_info(pafs.FileSelector(folders.pop())):
            if found.base_name.startswith(("_", ".")):
                continue
            if found.type == pafs.FileType.File:
                return True
            folders.append(found.path)
    return False


def subfolders(folder: str) -> list[str]:
    """Names of the folders directly below one."""
    fs, p = filesystem(folder)
    return sorted(i.base_name for i in fs.get_file_info(pafs.FileSelector(p)) if i.type == pafs.FileType.Directory)


def last_change(folder: str) -> int:
    """When a folder or anything in it last changed, in nanoseconds since 1970."""
    fs, p = filesystem(folder)
    found = [fs.get_file_info(p), *fs.get_file_info(pafs.FileSelector(p, recursive=True, allow_not_found=True))]
    return max(i.mtime_ns or 0 for i in found)


def make_dirs(path: str) -> None:
    fs, p = filesystem(path)
    fs.create_dir(p, recursive=True)


def write_text(path: str, text: str) -> None:
    fs, p = filesystem(path)
    with fs.open_output_stream(p) as out:
        out.write(text.encode("utf-8"))


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach.  Only
    a local session without one gets a private temporary folder, since
    there the driver and the executors share one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        root = sc.getCheckpointDir() or root
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="bagwatch-"))
            root = sc.getCheckpointDir()
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return normalize_uri(root).rstrip("/")


def parallelism(spark: SparkSession) -> int:
    """Tasks to spread file-system work over."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_made: ContextVar[list[str] | None] = ContextVar("folders that scratch_dir makes", default=None)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's intermediate tables, under the shared root."""
    path = f"{shared_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
    make_dirs(path)
    if _made.get() is not None:
        _made.get().append(path)
    return path


@contextmanager
def scratch_until_done() -> Iterator[None]:
    """Deletes, at the end of the block, every folder that ``scratch_dir`` made inside it."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            fs, p = filesystem(path)
            fs.delete_dir(p)


def rename(source: str, target: str) -> None:
    fs, src = filesystem(source)
    _, dst = filesystem(target)
    fs.move(src, dst)
