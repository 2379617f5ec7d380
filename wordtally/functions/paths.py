"""Column expressions that parse launch arguments and qualify paths.

Everything runs on the JVM through higher-order array functions
(``aggregate``, ``transform``, ``filter``), so validating millions of
launches costs one narrow pass with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPT = "array<struct<k:string,v:string>>"
_GLOB_CHARS = r"[*?\[{]"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*)://([^/]*)(.*)$"


def _option(spec: Column) -> Column:
    """``key=value`` -> struct(k, v): key before the first '=', value after it."""
    eq = F.instr(spec, "=")
    value = F.when(eq > 0, spec.substr(eq + 1, F.lit(1 << 30))).otherwise(F.lit(""))
    return F.struct(F.substring_index(spec, "=", 1).alias("k"), value.alias("v"))


def _add(opts: Column, spec: Column) -> Column:
    opt = _option(spec)
    return F.concat(F.filter(opts, lambda e: e["k"] != opt["k"]), F.array(opt))


def parse_launch_args(argv: Column) -> Column:
    """struct(options map<string,string>, args array<string>) from an argv array.

    ``-D key=value`` and ``-Dkey=value`` are options (a later repeat of a key
    wins); every other argument is positional, in order. A ``-D`` with nothing
    after it leaves ``args`` null: the launch is incomplete.
    """
    init = F.struct(
        F.lit(False).alias("pend"),
        F.array().cast(_OPT).alias("opts"),
        F.array().cast("array<string>").alias("rest"),
    )

    def step(acc: Column, x: Column) -> Column:
        pend, opts, rest = acc["pend"], acc["opts"], acc["rest"]
        inline = x.startswith("-D") & (F.length(x) > 2)
        return F.struct(
            (~pend & (x == "-D")).alias("pend"),
            F.when(pend, _add(opts, x))
            .when(inline, _add(opts, x.substr(F.lit(3), F.lit(1 << 30))))
            .otherwise(opts)
            .alias("opts"),
            F.when(pend | (x == "-D") | inline, rest).otherwise(F.concat(rest, F.array(x))).alias("rest"),
        )

    def finish(acc: Column) -> Column:
        rest = F.when(~acc["pend"], acc["rest"])
        return F.struct(F.map_from_entries(acc["opts"]).alias("options"), rest.alias("args"))

    return F.aggregate(F.coalesce(argv, F.array().cast("array<string>")), init, step, finish)


def _normalized_segments(path: Column) -> Column:
    """Path segments with '' and '.' dropped and '..' removing the one before."""
    init = F.array().cast("array<string>")

    def step(acc: Column, seg: Column) -> Column:
        return (
            F.when((seg == "") | (seg == "."), acc)
            .when(seg == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
            .otherwise(F.concat(acc, F.array(seg)))
        )

    return F.aggregate(F.split(path, "/"), init, step)


def qualify_path(path: Column, user: Column, default_fs: str) -> Column:
    """struct(root, segs) of a fully qualified path, or null when it cannot be.

    A path without scheme not starting with '/' is relative to
    ``/user/<user>`` (null when ``user`` is null); a path without scheme gets
    ``default_fs``; scheme and host are lowercased; '.' segments go, '..'
    drops the segment before it; repeated and trailing '/' go.
    """
    has_scheme = path.rlike(_SCHEME)
    fs = default_fs.rstrip("/")
    root = F.when(
        has_scheme,
        F.concat(
            F.lower(F.regexp_extract(path, _SCHEME, 1)),
            F.lit("://"),
            F.lower(F.regexp_extract(path, _SCHEME, 2)),
        ),
    ).otherwise(F.lit(fs.split("://")[0].lower() + "://" + fs.split("://", 1)[1].split("/")[0].lower()))
    body = (
        F.when(has_scheme, F.regexp_extract(path, _SCHEME, 3))
        .when(path.startswith("/"), path)
        .otherwise(F.concat(F.lit("/user/"), user, F.lit("/"), path))
    )
    resolved = F.struct(root.alias("root"), _normalized_segments(body).alias("segs"))
    return F.when(path.isNull() | body.isNull(), F.lit(None)).otherwise(resolved)


def path_string(q: Column) -> Column:
    return F.concat(q["root"], F.lit("/"), F.array_join(q["segs"], "/"))


def glob_base(q: Column) -> Column:
    """The qualified path's leading segments before the first glob segment (null if no glob)."""
    first = F.array_position(F.transform(q["segs"], lambda s: s.rlike(_GLOB_CHARS)), True)
    base = F.struct(q["root"].alias("root"), F.slice(q["segs"], 1, (first - 1).cast("int")).alias("segs"))
    return F.when(first > 0, path_string(base))


def same_or_inside(path: Column, folder: Column) -> Column:
    """``path`` equals ``folder`` or lies below it."""
    return (path == folder) | path.startswith(F.concat(F.regexp_replace(folder, "/$", ""), F.lit("/")))
