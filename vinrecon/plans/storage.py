"""Locations and atomic file operations on any Hadoop-compatible file system.

Jobs write their outputs under a shared folder that every executor can reach.
That folder is the session's ``spark.checkpoint.dir``; only a local-mode
session without one gets a private temporary folder, since there the driver
and the executors share one machine.

Publishing never deletes: a new document is written to a staging file and then
takes the place of the published one in a single step (see ``replace_file``).
Versioned tables are folders next to a small ``_CURRENT`` pointer file that is
swapped the same way.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

POINTER = "_CURRENT"


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` or the context's
    checkpoint folder; a local-mode session without either gets a new
    temporary folder, which is also set as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="vinrecon-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lasting_root(spark: SparkSession) -> str:
    """The shared folder for what later runs must find again.

    Only the ``spark.checkpoint.dir`` setting names the same folder in every
    session (a context's own checkpoint folder is new each time), so a cluster
    must have it; a local-mode session may do with its temporary folder.
    """
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir, or name the locations to publish to")
    return shared_root(spark)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, location: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(location)


def _fs(spark: SparkSession, location: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, location).getFileSystem(conf)


def exists(spark: SparkSession, location: str) -> bool:
    return bool(_fs(spark, location).exists(_path(spark, location)))


def is_directory(spark: SparkSession, location: str) -> bool:
    path = _path(spark, location)
    fs = _fs(spark, location)
    return bool(fs.exists(path) and fs.getFileStatus(path).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries in ``folder``; empty when it does not exist."""
    if not exists(spark, folder):
        return []
    return sorted(s.getPath().getName() for s in _fs(spark, folder).listStatus(_path(spark, folder)))


def part_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Data files Spark wrote into ``folder`` (ignores markers and checksums)."""
    fs = _fs(spark, folder)
    out = []
    for status in fs.listStatus(_path(spark, folder)):
        name = status.getPath().getName()
        if name.startswith("part-") and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Put the finished file ``source`` in the place of ``target`` in one step.

    On a local disk that is a plain rename, on HDFS an overwriting one. Object
    stores show an object only once it is written whole, so there the content
    is written over the old object. Both must be on the same file system.
    """
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = _path(spark, source), _path(spark, target)
    fs = dst.getFileSystem(conf)
    fs.mkdirs(dst.getParent())
    scheme = fs.getUri().getScheme()
    if scheme == "file":
        os.replace(src.toUri().getPath(), dst.toUri().getPath())
    elif scheme == "hdfs":
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
        rename = jvm.org.apache.hadoop.fs.Options.Rename
        opts = spark.sparkContext._gateway.new_array(rename, 1)
        opts[0] = rename.OVERWRITE
        fc.rename(src, dst, opts)
    else:
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(fs.open(src), fs.create(dst, True), conf, True)


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file (a pointer) by staging it and renaming it in place."""
    staging = f"{location}.{uuid.uuid4().hex}.tmp"
    fs = _fs(spark, staging)
    out = fs.create(_path(spark, staging), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_file(spark, staging, location)


def read_text_file(spark: SparkSession, location: str) -> str:
    fs = _fs(spark, location)
    stream = fs.open(_path(spark, location))
    try:
        reader = _jvm(spark).java.io.BufferedReader(
            _jvm(spark).java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def current_version(spark: SparkSession, table_location: str) -> str:
    """Folder of the current version of a versioned table."""
    pointer = f"{table_location.rstrip('/')}/{POINTER}"
    if not exists(spark, pointer):
        raise FileNotFoundError(f"no current version recorded at {pointer}")
    return f"{table_location.rstrip('/')}/{read_text_file(spark, pointer).strip()}"


def new_version_folder(table_location: str) -> tuple[str, str]:
    """(version name, folder) for a new, not yet visible version. Names sort by the time of the call."""
    name = f"v-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    return name, f"{table_location.rstrip('/')}/{name}"


def older_versions(spark: SparkSession, table_location: str) -> list[str]:
    """Names of the versions older than the current one, the newest first.

    Newer ones are left out: another run may still be writing them.
    """
    current = current_version(spark, table_location).rsplit("/", 1)[1]
    names = [n for n in list_names(spark, table_location) if n.startswith("v-") and n < current]
    return sorted(names, reverse=True)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling run made under a name of its own."""
    _fs(spark, folder).delete(_path(spark, folder), True)


def commit_version(spark: SparkSession, table_location: str, version: str) -> None:
    """Make ``version`` the current one in a single pointer swap."""
    write_text_file(spark, f"{table_location.rstrip('/')}/{POINTER}", version)
