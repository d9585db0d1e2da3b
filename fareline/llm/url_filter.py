"""Filter web captures by dated URL lists, as they stood when each page was fetched.

List changes ("added", "removed") become intervals in which an entry holds.
An as-of join then finds, for each capture, the entries for its host or a
parent domain that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and a trailing dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domain_and_parents(host: Column) -> Column:
    """The host and its parent domains of two labels or more."""
    labels = F.split(host, r"\.")
    last = F.greatest(F.size(labels) - 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_to) from dated list changes.

    ``changes`` has domain, category, changed_at and action ("added" or
    "removed").  An entry holds from the change that added it until the next
    change of the same domain and category; ``valid_to`` is null while it still
    holds.  Of changes at the same time a removal counts; rows without a domain
    or a time count for nothing.
    """
    at = (changes.where("domain IS NOT NULL AND changed_at IS NOT NULL")
          .groupBy(F.lower("domain").alias("domain"), "category", "changed_at")
          .agg(F.max("action").alias("action")))
    order = Window.partitionBy("domain", "category").orderBy("changed_at")
    return (at.withColumn("valid_to", F.lead("changed_at").over(order)).where("action = 'added'")
            .select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, changes: DataFrame, key: str = "page_id", url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """(``key``, url, fetched_at, blocked, categories, matched_domain) of each capture.

    ``categories`` lists those of all entries active at the fetch time, sorted;
    ``matched_domain`` is the longest domain among them.  A capture without a
    host or a fetch time is not blocked.  Captures equal in all three columns
    give one row.  Page contents are not read.
    """
    rows = captures.select(F.col(key).alias("k"), F.col(url).alias("u"), F.col(fetched_at).alias("t")).distinct()
    rows = rows.withColumn("domain", F.explode_outer(domain_and_parents(url_host(F.col("u")))))
    active = (F.col("t") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("t") < F.col("valid_to")))
    entries = entry_intervals(changes).withColumnRenamed("domain", "entry")
    hits = rows.join(entries, (F.col("domain") == F.col("entry")) & active, "left")
    return hits.groupBy("k", "u", "t").agg(
        F.count("entry").alias("n"), F.sort_array(F.collect_set("category")).alias("categories"),
        F.max(F.struct(F.length("entry").alias("n"), "entry")).alias("longest")).select(
            F.col("k").alias(key), F.col("u").alias(url), F.col("t").alias(fetched_at),
            (F.col("n") > 0).alias("blocked"), "categories", F.col("longest.entry").alias("matched_domain"))
