"""Fully qualified file-system paths and the output/input overlap guard."""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
#: Hidden-looking folders that Spark looks into all the same.
_KEPT_BY_SPARK = re.compile(r"/(_[^/]*=[^/]*|_metadata[^/]*|_common_metadata[^/]*)$")
_SCHEME_TRIPLE_SLASH = re.compile(r"^([A-Za-z][A-Za-z0-9+.-]*):///")


class OverlapError(ValueError):
    """The output path equals or contains an input: writing would destroy it."""


def qualify(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the session's default file system and working folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return canonical(p.getFileSystem(conf).makeQualified(p).toString())


def canonical(path: str) -> str:
    """One spelling per location: ``file:///x`` -> ``file:/x``, no trailing '/'."""
    path = _SCHEME_TRIPLE_SLASH.sub(r"\1:/", path)
    while len(path) > 1 and path.endswith("/") and not path.endswith(":/"):
        path = path[:-1]
    return path


def listed_path(uri: str) -> str:
    """A path as Spark lists it (URI-escaped) back to its stored spelling."""
    return canonical(unquote(uri))


def listed_path_col(uri: Column) -> Column:
    """Column form of :func:`listed_path` for ``_metadata.file_path`` values.

    A literal '+' is protected first because URL decoding would turn it into
    a space; escaped paths never contain a bare '+' meaning space. Paths
    without any escape (the usual case) skip decoding, which matters because
    the value is evaluated once per line.
    """
    return F.when(uri.contains("%"), F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))).otherwise(uri)


def top_level(spark: SparkSession, paths: Iterable[str], path: Column) -> Column:
    """Whether ``path`` is one of the input files or lies directly in an input folder.

    Globs are expanded by the file system; the result has one entry per input
    that was named, not per file in it.
    """
    found = [location for item in paths for location in matching(spark, item)]
    plain = F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")
    return plain.isin(found) | parent(path).isin(found)


def matching(spark: SparkSession, path: str) -> dict[str, bool]:
    """The files and folders that a path or glob names, each in its one spelling, and whether it is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    statuses = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p) or []
    return {canonical(s.getPath().toString()): s.isDirectory() for s in statuses}


def parent(path: Column) -> Column:
    """The folder that a listed file lies in, spelled as by :func:`matching`."""
    return F.regexp_replace(F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/"), "/[^/]*$", "")


def with_hidden_folders(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """``paths`` and every folder below them that Spark's own lookup passes over for its name.

    Spark skips whole folders whose names start with ``_`` or ``.``, visible
    files in them included. Named as inputs of their own, they are read. The file system
    matches the names depth by depth; only entries of such folders reach Python.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for item in paths:
        found.append(item)
        level = item.rstrip("/")
        file_system = jvm.org.apache.hadoop.fs.Path(item).getFileSystem(conf)

        def matches(pattern: str) -> list:
            return file_system.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []

        while len(matches(f"{level}/*")):
            folders = {status.getPath().getParent().toString() for status in matches(f"{level}/[_.]*/*")}
            found += [_GLOB_CHARACTERS.sub(r"\\\g<0>", f) for f in sorted(folders) if not _KEPT_BY_SPARK.search(f)]
            level += "/*"
    return found


def is_same_or_inside(path: str, folder: str) -> bool:
    return path == folder or path.startswith(folder.rstrip("/") + "/")


def guard_overlap(
    spark: SparkSession,
    inputs: Iterable[str],
    output: str,
    files: Iterable[str] = (),
    *,
    refuse_inside: bool = False,
) -> str:
    """Refuse an ``output`` that equals or contains any input.

    ``inputs`` are the input folders or globs as given: each is qualified
    against the file system (relative spellings, ``.``/``..`` segments and
    trailing slashes cannot slip past) and an input glob is also compared by
    its leading non-glob segments. ``files`` are the files a scan listed;
    Spark already lists them fully qualified, so they are compared as plain
    strings without a file-system call each. ``refuse_inside`` also refuses
    an output below an input, for recursive readers that would pick the
    output up on the next run; one that is an existing file there always is
    refused, as it may be an input. Returns the qualified output.
    """
    out = qualify(spark, output)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(output)
    file_system = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_file = file_system.exists(target) and file_system.getFileStatus(target).isFile()
    for item in inputs:
        src = qualify(spark, item)
        base = glob_base(src)
        contains = is_same_or_inside(src, out)
        inside = (refuse_inside or is_file) and is_same_or_inside(out, base)
        glob_overlap = base != src and (is_same_or_inside(base, out) or is_same_or_inside(out, base))
        if contains or inside or glob_overlap:
            raise OverlapError(f"output {out} overlaps input {item}")
    for f in files:
        if is_same_or_inside(listed_path(f), out):
            raise OverlapError(f"output {out} contains input file {f}")
    return out


def glob_base(path: str) -> str:
    """The leading segments of ``path`` before the first one holding a glob character."""
    parts = path.split("/")
    for i, seg in enumerate(parts):
        if any(ch in seg for ch in "*?[{"):
            return "/".join(parts[:i]) or "/"
    return path
