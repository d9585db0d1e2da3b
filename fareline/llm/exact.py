"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, an anti-join with the index finds the digests it does
not hold, and these are appended.  The index side of that join is never
shuffled, so the cost of a load follows its own size and not that of the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.tables import stored
from fareline.session import scratch_path


class DigestIndex:
    """Digests of all texts seen so far, with the document that stands for each.

    ``path`` is a folder on shared storage; an index that is already there is
    opened; give the number of buckets it was made with.  A new one gets as
    many as the session has shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"""CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT)
                      USING parquet OPTIONS (path '{path}')
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS""")

    def rows(self) -> DataFrame:
        """(digest, keep_id), one row per distinct text."""
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (digest, keep_id) that the index lacks."""
        fresh = groups.select("digest", "keep_id").join(
            self.rows().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex | None = None,
                text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tell for each document which one stands for its text, and add new texts to the index.

    Returns (``key``, keep_id, group_size, kept, text_sha256), one row per row
    of ``docs``.  Of equal texts in one load the largest id stays, unless the
    index already holds the text: then ``keep_id`` is the document of that
    earlier load and none of this one is kept.  ``group_size`` counts the rows
    of this load.  Null is an empty text; rows that repeat an id and its text
    get equal results.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, scratch_path(spark, "digest-index"))
    digests = stored(docs.select(
        F.col(key).alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)).alias("digest")),
        "digests")
    groups = stored(digests.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    known = stored(groups.select("digest").join(index.rows().hint("merge"), "digest"),
                   "known-digests")
    index.append(groups)
    # One row per digest on this side, so only the documents' side can be skewed,
    # and adaptive execution splits it.
    found = groups.join(known.withColumnRenamed("keep_id", "old_id"), "digest", "left")
    return digests.join(stored(found, "digest-owners"), "digest").select(
        F.col("id").alias(key),
        F.coalesce("old_id", "keep_id").alias("keep_id"),
        "group_size",
        (F.col("old_id").isNull() & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex | None = None,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that stay, with all columns of ``docs``; one row for each text."""
    def digest(column) -> Column:
        return F.unhex(F.sha2(F.coalesce(column, F.lit("")).cast("binary"), 256))

    def known(column) -> Column:
        return F.coalesce(column, F.lit(-1 << 63))

    kept = deduplicate(docs, index, text, key).where("kept").select(
        known(F.col(key)).alias("id"), F.unhex("text_sha256").alias("digest"))
    # In a struct, no column of the documents can clash with the names used here.
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"),
                       known(docs[key]).alias("id"), digest(docs[text]).alias("digest"))
    return rows.join(kept, ["id", "digest"], "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
