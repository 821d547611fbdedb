"""Saved tables with atomic replacement, on any Hadoop-compatible file system.

A saved table is a folder holding immutable data folders and a commit log::

    <table>/data-<version>-<uuid>/      Parquet files of one version
    <table>/_commits/<version>.json     {"version", "batch", "data"}

A writer first writes a new data folder, then creates the next commit file
with ``overwrite=false``; creating a file is atomic on HDFS, object-store
committers and local disks, so readers see the previous or the new version,
never a mix, and two writers cannot both win the same version.  The ``batch``
field records which input batch produced a version, which makes re-running a
committed batch a no-op and lets a restarted job resume after it.

Nothing here deletes files: superseded data folders stay until an operator
removes them.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for saved tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private temporary folder; a cluster session
    without one is an error, because a machine-local folder would not be
    seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        root = tempfile.mkdtemp(prefix="retailscope-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder for saved tables and checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job under :func:`work_root`."""
    return f"{work_root(spark)}/retailscope/{job}/{uuid.uuid4().hex}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _create_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_file(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files in a folder, hidden ones left out."""
    fs, p = _path(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return [name for name in found if not name.startswith((".", "_"))]


class SavedTable:
    """A table folder with versioned, atomically committed contents.

    A version holds one or more named parts (for example a list table and the
    catalogue it belongs to); all parts of a version are published by one
    commit, so readers never combine parts of different versions.  A part is
    a list of data folders, which lets a version append to its predecessor
    without rewriting it.
    """

    DEFAULT_PART = "data"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        names = _list_names(self.spark, f"{self.path}/_commits")
        return sorted((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), reverse=True)

    def _commits(self) -> Iterator[dict]:
        """Complete commits, newest first, each read only when asked for.

        A commit file that a crashed writer left empty or cut short published
        nothing and is passed over.
        """
        for version in self._versions():
            try:
                yield json.loads(_read_file(self.spark, f"{self.path}/_commits/{version:012d}.json"))
            except json.JSONDecodeError:
                continue

    def latest(self) -> dict | None:
        return next(self._commits(), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def committed_batches(self) -> list:
        return [c["batch"] for c in self._commits() if c.get("batch") is not None][::-1]

    def is_committed(self, batch) -> bool:
        """Whether ``batch`` or a later one is committed; batches are committed in ascending order."""
        head = self.latest()
        return head is not None and head.get("batch") is not None and head["batch"] >= batch

    def before(self, batch) -> dict | None:
        """Latest version produced by a batch ordered before ``batch`` (or without a batch)."""
        return next((c for c in self._commits() if c.get("batch") is None or c["batch"] < batch), None)

    def read(self, part: str = DEFAULT_PART, commit: dict | None = None) -> DataFrame:
        head = commit or self.latest()
        if head is None:
            raise FileNotFoundError(f"saved table has no committed version: {self.path}")
        if part not in head["parts"]:
            raise FileNotFoundError(f"saved table {self.path} has no part '{part}'")
        return self.spark.read.parquet(*[f"{self.path}/{d}" for d in head["parts"][part]])

    def commit_parts(
        self, parts: dict[str, DataFrame], batch=None, base: dict | None = None, append: bool | Collection[str] = False
    ) -> int:
        """Write the parts and publish them as the next version; returns the version.

        With ``append`` each part's folders are added to those of ``base``
        (default: the latest version) instead of replacing them; names of
        parts do this for those parts only.
        """
        head = self.latest()
        version = max(self._versions(), default=0) + 1
        base = base if base is not None else head
        written = {}
        for name, df in parts.items():
            folder = f"data-{version:012d}-{name}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self.path}/{folder}")
            added = append if isinstance(append, bool) else name in append
            previous = base["parts"].get(name, []) if (added and base) else []
            written[name] = previous + [folder]
        record = {"version": version, "batch": batch, "parts": written}
        _create_file(self.spark, f"{self.path}/_commits/{version:012d}.json", json.dumps(record))
        return version

    def commit(self, df: DataFrame, batch=None, base: dict | None = None, append: bool = False) -> int:
        return self.commit_parts({self.DEFAULT_PART: df}, batch=batch, base=base, append=append)
