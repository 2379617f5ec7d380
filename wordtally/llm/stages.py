"""What operators and pipeline stages share: results saved on the way, and dropping documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.operators.joins import sized
from wordtally.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder beside the checkpoints and read back.

    What is read several times is then made once, and losing an executor
    doesn't bring back the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def without_documents(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs``, all columns unchanged, without the ids in the one column of ``dropped``.

    The dropped ids are broadcast if they measure small, so that texts stay
    where they are; otherwise both sides are shuffled by id. Rows without an
    id can't be named and always stay.
    """
    gone = saved(dropped.toDF("_dropped_id").where(F.col("_dropped_id").isNotNull()).distinct(), "dropped")
    return docs.join(sized(gone), docs[id_col] == gone["_dropped_id"], "left_anti")
