"""Validate submitted launches of the word-count job before anything runs.

For each request (``job_requests``: ``request_id, submitted_at, launcher,
user_name, argv``) parse ``-D`` options and paths, qualify both paths, and
decide: ``usage_error`` (not exactly two paths, or a relative path with no
user), ``overlap`` (deleting the output would destroy the input) or ``ok``.
The same rules guard the command-line entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.functions.paths import (
    glob_base,
    parse_launch_args,
    path_string,
    qualify_path,
    same_or_inside,
)
from wordtally.session import read_table, scratch_path

#: The name node that unqualified launch paths resolve against.
DEFAULT_FS = "hdfs://nn-alpha:8020"


def check_launches(requests: DataFrame, default_fs: str = DEFAULT_FS) -> DataFrame:
    """``request_id, input_path, output_path, options, status`` per request."""
    # Each stage is its own projection so the parsed argv and the qualified
    # paths are computed once per row and referenced, not re-inlined.
    parsed = requests.select(
        "request_id", "user_name", parse_launch_args(F.col("argv")).alias("p")
    )
    args = F.col("p.args")
    two = F.size(args) == 2
    qualified = parsed.select(
        "request_id",
        F.col("p.options").alias("options"),
        qualify_path(F.when(two, args[0]), F.col("user_name"), default_fs).alias("q_in"),
        qualify_path(F.when(two, args[1]), F.col("user_name"), default_fs).alias("q_out"),
    )
    q_in, q_out = F.col("q_in"), F.col("q_out")
    both = q_in.isNotNull() & q_out.isNotNull()
    staged = qualified.select(
        "request_id",
        "options",
        F.when(both, path_string(q_in)).alias("input_path"),
        F.when(both, path_string(q_out)).alias("output_path"),
        glob_base(q_in).alias("_base"),
    )
    inp, out, base = F.col("input_path"), F.col("output_path"), F.col("_base")
    overlap = same_or_inside(inp, out) | (
        base.isNotNull() & (same_or_inside(out, base) | same_or_inside(base, out))
    )
    status = F.when(inp.isNull(), "usage_error").when(overlap, "overlap").otherwise("ok")
    return staged.select("request_id", "input_path", "output_path", "options", status.alias("status"))


def launch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every request of the ``job_requests`` table."""
    return check_launches(read_table(spark, tables_dir, "job_requests"))


def _folders(path: Column) -> Column:
    """A qualified path and all folders above it, up to the root of its file system."""
    root = F.concat(F.regexp_extract(path, "^[^:/]+://[^/]*", 0), F.lit("/"))
    parts = F.filter(F.split(path.substr(F.length(root) + 1, F.length(path)), "/"), lambda part: part != "")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat(root, F.array_join(F.slice(parts, F.lit(1), n), "/"))
    )


def find_replacements(writes: DataFrame) -> DataFrame:
    """``request_id, output_path, replaced_by, replaced_at``: the first later write that deleted each output.

    ``writes`` has ``request_id, submitted_at, output_path`` and runs in the
    order of ``submitted_at``, then ``request_id``. A write deletes what was at
    its path and below it.

    Every write is listed under all folders that enclose its output and are written to
    themselves. There, its successor is looked for within the same day
    first, and then among the first writes of the later days, so even a folder that
    encloses every output gives no task more than one day's writes.
    """
    listed = writes.select(
        "request_id", F.struct("submitted_at", "request_id").alias("write"), "output_path",
        F.explode(_folders(F.col("output_path"))).alias("folder"),
    ).join(writes.select(F.col("output_path").alias("folder")).distinct(), "folder", "left_semi")
    listed = listed.withColumns({
        "day": F.to_date("write.submitted_at"),
        "here": F.when(F.col("folder") == F.col("output_path"), F.col("write")),
    })
    days = listed.groupBy("folder", "day").agg(F.min("here").alias("first"))
    # From the latest back, so that each frame grows by one row.
    after = lambda *keys, by: Window.partitionBy(*keys).orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
    later_days = days.select(
        "folder", "day", F.last("first", ignorenulls=True).over(after("folder", by="day")).alias("later")
    )
    same_day = listed.withColumn("next", F.last("here", ignorenulls=True).over(after("folder", "day", by="write")))
    found = same_day.join(later_days, ["folder", "day"]).groupBy("request_id", "output_path").agg(
        F.min(F.coalesce("next", "later")).alias("by")
    )
    return found.select(
        "request_id", "output_path", F.col("by.request_id").alias("replaced_by"), F.col("by.submitted_at").alias("replaced_at")
    )


def _checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, submitted_at, launcher, output_path, status`` of every request.

    Written and read again, since filters on the status would otherwise repeat the whole parsing.
    """
    requests = read_table(spark, tables_dir, "job_requests")
    path = scratch_path(spark, "launches")
    checked = check_launches(requests).select("request_id", "output_path", "status")
    requests.select("request_id", "submitted_at", "launcher").join(checked, "request_id").write.parquet(path)
    return spark.read.parquet(path)


def replaced_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every accepted launch, whether its output still stands or which later launch deleted it."""
    return find_replacements(_checked_requests(spark, tables_dir).where("status = 'ok'"))


def launch_check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many launches each launcher submitted with each check status."""
    return _checked_requests(spark, tables_dir).groupBy("launcher", "status").agg(F.count(F.lit(1)).alias("n_requests"))
