"""Corpus jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.llm import (alignment, backoff, byte_bpe, centroids, exact, jaccard, packing, passages, quality,
                          simhash, token_counts, token_files)
from fareline.llm.chunks import tokenizer_file
from fareline.llm.tables import stored
from fareline.session import scratch_path, table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of each document is in the corpus, by trigram backoff scores."""
    return backoff.backoff_scores(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact.deduplicate(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of each document, and whether it is kept."""
    return quality.quality_metrics(read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_documents(read_documents(spark, data_dir), ranks)
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicate_groups(read_documents(spark, data_dir), shingle=4, max_distance=4)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and tell what each document has there."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_documents(spark, data_dir), path,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048 tokens."""
    pieces = stored(packing.token_pieces(read_documents(spark, data_dir),
                                         tokenizer_file("byte_bpe_50k.json")), "token-pieces")
    return packing.place_pieces(pieces.withColumn("ids", F.crc32("ids"))
                                .withColumnRenamed("ids", "ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(read_documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding among 40, with its distance and the summed distances."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    found = stored(centroids.cluster_vectors(vectors), "vector-clusters")
    # One row per cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(1))))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four in five of their five-word shingles."""
    return jaccard.similar_documents(read_documents(spark, data_dir))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies cover each document, with a digest of the groups."""
    found = alignment.align_tokenizers(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
                                       tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
