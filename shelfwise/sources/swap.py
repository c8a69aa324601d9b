"""Replace stored tables together or not at all.

New tables are first written in full to a staging folder beside the old ones.
Renaming that folder is the decision: before it nothing has changed, after it the
tables are moved into place, and a stop in between is completed by the next write
or by :func:`finish_swaps`; until then readers find the new tables through
:func:`current_path`. The tables replaced go to a folder ``<root>.replaced-...``
beside the root, for the owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _files(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    at, fs = _files(spark, path)
    return fs.exists(at)


def _move(spark: SparkSession, source: str, target: str) -> None:
    a, fs = _files(spark, source)
    b, _ = _files(spark, target)
    fs.mkdirs(b.getParent())
    if not fs.rename(a, b):
        raise OSError(f"could not move {source} to {target}")


def _decided(spark: SparkSession, root: str) -> list:
    """Folders of swaps under ``root`` that were decided but are not complete."""
    at, fs = _files(spark, root)
    return [x.getPath() for x in fs.listStatus(at) if x.getPath().getName().startswith("_ready-")] if fs.exists(at) else []


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Where the table file ``name`` of ``root`` is: in its place or, after a swap that stopped half-way, still waiting to be moved there."""
    for ready in _decided(spark, root):
        if exists(spark, f"{ready}/{name}"):
            return f"{ready}/{name}"
    return f"{root.rstrip('/')}/{name}"


def finish_swaps(spark: SparkSession, root: str, made: str | None = None) -> None:
    """Complete any swap under ``root`` that was decided but stopped half-way.

    ``made`` names the swap that the calling run itself prepared; its emptied folder is removed.
    """
    at, fs = _files(spark, root)
    for ready in _decided(spark, root):
        run = ready.getName().removeprefix("_ready-")
        whole = fs.makeQualified(at)
        aside = f"{whole}.replaced-{run}" if whole.getParent() else f"{whole}_replaced-{run}"
        for table in fs.listStatus(ready):
            name = table.getPath().getName()
            target = f"{root.rstrip('/')}/{name}"
            if exists(spark, target):
                _move(spark, target, f"{aside}/{name}")
            _move(spark, f"{ready}/{name}", target)
        if run == made:
            fs.delete(ready, False)
        else:
            _move(spark, str(ready), f"{aside}/_swap")


def replace_tables(spark: SparkSession, root: str, writers: dict[str, Callable[[str], None]]) -> None:
    """Run each writer on a staging path, then swap all its tables in under their file names."""
    finish_swaps(spark, root)
    run = uuid.uuid4().hex[:12]
    root = root.rstrip("/")
    for name, write in writers.items():
        write(f"{root}/_staged-{run}/{name}")
    _move(spark, f"{root}/_staged-{run}", f"{root}/_ready-{run}")
    finish_swaps(spark, root, run)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it does not exist."""
    at, fs = _files(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(at) if x.isDirectory()) if fs.exists(at) else []


def add_folders(spark: SparkSession, staged: str, target: str) -> None:
    """Move the folders of ``staged`` that ``target`` lacks into it, one by one in the order of their names.

    ``staged`` must have been written by the calling job; what is left of it is removed.
    """
    at, fs = _files(spark, target)
    fs.mkdirs(at)
    for name in folders(spark, staged):
        if not exists(spark, f"{target}/{name}"):
            _move(spark, f"{staged}/{name}", f"{target}/{name}")
    fs.delete(_files(spark, staged)[0], True)
