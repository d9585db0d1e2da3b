"""Stupid-backoff language-model scores of documents, from counts over the same corpus.

Every block of texts sends its distinct n-grams with their local counts to the
tasks that hold the count tables, partitioned by hash, and gets the counts of
the corpus back.  A word scores the relative frequency of the longest n-gram
that ends with it and is in the tables, times a factor for each step back; the
logarithms are summed by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import blocks as B
from fareline.llm import text as T

ORDER = 3
BACKOFF = 0.4
# Longer n-grams that occur only once in the corpus are not evidence for themselves.
MIN_COUNT = 2
BLOCK_BYTES = 8 << 20


def _pack_hashes(sorted_hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes as differences."""
    return B.byte_planes(np.diff(sorted_hashes, prepend=np.uint64(0)))


def _unpack_hashes(planes: np.ndarray) -> np.ndarray:
    return np.cumsum(B.from_planes(planes, np.uint64), dtype=np.uint64)


def _pack(**planes: np.ndarray) -> bytes:
    return B.pack_columns(**{name: pa.array([x], pa.large_list(pa.uint8())) for name, x in planes.items()})


def _counts(packed: pa.RecordBatch, dtype: type) -> np.ndarray:
    return B.from_planes(packed.column("counts")[0].values.to_numpy(), dtype)


def _words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, number of words of each text), a slice of the block at a time."""
    hashes, n_words = [], []
    for _, texts in T.text_slices(block):
        words = T.Words(texts)
        hashes.append(words.hashes())
        n_words.append(np.diff(words.first))
    return np.concatenate(hashes), np.concatenate(n_words)


def _grams(hashes: np.ndarray, doc: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: (first word, hash) of the n-grams inside one text."""
    for n in range(1, order + 1):
        at = np.flatnonzero(T.within(doc, n))
        yield at, T.ngram_hashes(hashes, n)[at]


def backoff_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF,
                   min_count: int = MIN_COUNT, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, n_words, log_score, mean_log_score) of each row.

    ``log_score`` is the sum of the natural logarithms of the words' scores: 0
    without words, where the mean is null.  All rows count, repeated ones too.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = B.bounds(parts)
    blocks = B.text_blocks(docs, BLOCK_BYTES, text, key)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [len(T.Words(B.unpack_columns(x.as_buffer()).column("text")).start) for x in batch.column("texts")]
            yield pa.RecordBatch.from_pydict({"n": pa.array(n, pa.int64())})

    total = blocks.select("texts").mapInArrow(count_words, "n long").agg(F.sum("n")).first()[0] or 0

    # Each n-gram length has its own ``parts`` parts, so a task holds one length at a time.
    def question(block: pa.RecordBatch) -> list[bytes | None]:
        asked, (hashes, n_words) = [], _words(block)
        for _, grams in _grams(hashes, np.repeat(np.arange(len(n_words)), n_words), order):
            distinct, counts = np.unique(grams, return_counts=True)
            cuts = [0, *np.searchsorted(distinct, bounds), len(distinct)]
            asked += [_pack(hashes=_pack_hashes(distinct[a:b]), counts=B.byte_planes(counts[a:b].astype(np.uint32)))
                      for a, b in zip(cuts, cuts[1:])]
        return asked

    def answer(asked: list[pa.RecordBatch]) -> list[bytes]:
        hashes = [_unpack_hashes(x.column("hashes")[0].values.to_numpy()) for x in asked]
        ends, hashes = np.cumsum([len(x) for x in hashes]), np.concatenate(hashes)
        rank = np.argsort(hashes)
        hashes = hashes[rank]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
        found = np.zeros(len(hashes), np.int64)
        if len(found):
            counts = np.concatenate([_counts(x, np.uint32) for x in asked])[rank]
            sums = np.add.reduceat(counts, first, dtype=np.int64)
            found[rank] = np.repeat(sums, np.diff(first, append=len(found)))
        return [_pack(counts=B.byte_planes(x)) for x in np.split(found, ends[:-1])]

    def finish(block: pa.RecordBatch, answers: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n_words = _words(block)
        size, doc = len(hashes), np.repeat(np.arange(len(n_words)), n_words)
        place = np.arange(size) - (np.cumsum(n_words) - n_words)[doc]
        score, open_ = np.zeros(size), np.ones(size, bool)
        counts = []
        for n, (at, grams) in enumerate(_grams(hashes, doc, order)):
            found = np.concatenate([_counts(x, np.int64) for x in answers[n * parts:(n + 1) * parts]])
            counts.append(np.zeros(size))
            counts[n][at] = found[np.unique(grams, return_inverse=True)[1]]
        for n in range(order, 0, -1):
            # An n-gram stands at its first word and scores its last one.
            first = np.flatnonzero(counts[n - 1] >= (min_count if n > 1 else 1))
            first = first[open_[first + n - 1]]
            last = first + n - 1
            context = counts[n - 2][first] if n > 1 else total
            steps = np.minimum(place[last] + 1, order) - n
            score[last] = np.log(counts[n - 1][first] / context) + steps * np.log(backoff)
            open_[last] = False
        sums = np.bincount(doc, score, len(n_words))
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        yield pa.RecordBatch.from_arrays(
            [block.column("key"), pa.array(n_words), pa.array(sums), mean],
            [key, "n_words", "log_score", "mean_log_score"])

    kind = docs.schema[key].dataType.simpleString()
    return B.ask(blocks, parts, question, answer, finish,
                 f"`{key}` {kind}, n_words long, log_score double, mean_log_score double")
