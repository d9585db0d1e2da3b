"""Written intermediate tables and row selection shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareline.functions.joins import broadcast_bounded
from fareline.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written copy cuts the lineage: a lost executor costs no recomputation,
    and readers see the same rows however often they read.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not in the stored table ``ids``, with the columns of ``docs``.

    A short list is broadcast, so the texts stay where they are.
    """
    return docs.join(broadcast_bounded(ids), key, "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
