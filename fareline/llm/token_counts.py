"""Token counts of documents under a SentencePiece model, without moving a word.

Two tiers answer what a chunk of text costs: a compact table of the most
frequent chunks of the corpus, sent to every task, and a cache in each Python
worker that encodes what the table lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import text as T
from fareline.llm.chunks import split_chunks

TABLE_SIZE = 1 << 15
CONTEXT_LIMIT = 4096
_CACHE_SIZE = 400_000
_workers: dict[str, tuple] = {}


def _worker(path: str) -> tuple:
    """The model and the cache of this Python worker."""
    if path not in _workers:
        import sentencepiece

        _workers[path] = sentencepiece.SentencePieceProcessor(model_file=path), {}
    return _workers[path]


def count_tokens(model, words: list[str]) -> list[int]:
    """Tokens of each chunk.  The blank a chunk begins with is the one the model puts before a text."""
    return [len(x) for x in model.encode([w.removeprefix(" ") for w in words], num_threads=1)]


def frequent_chunks(docs: DataFrame, size: int, text: str) -> list[str]:
    """The chunks met most often in all texts.

    Each task keeps a summary of at most ``2 * size`` chunks; only these are added up.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, texts in T.text_slices(batch, text, 8 << 20):
                counts = split_chunks(texts)[0].value_counts()
                part = pa.table({"chunk": counts.field(0), "n": counts.field(1)})
                part = part.filter(pc.greater(part["n"], 1))
                if total is not None:
                    part = pa.concat_tables([total, part]).group_by("chunk").aggregate([("n", "sum")]) \
                        .rename_columns(["chunk", "n"])
                total = part.take(pc.select_k_unstable(part, 2 * size, [("n", "descending")]))
        if total is not None:
            yield from total.cast(pa.schema([("chunk", pa.string()), ("n", pa.int64())])).to_batches()

    rows = (docs.select(text).mapInArrow(summarize, "chunk string, n long")
            .groupBy("chunk").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "chunk").limit(size))
    return [r.chunk for r in rows.collect()]


def token_counts(docs: DataFrame, model_path: str, limit: int = CONTEXT_LIMIT,
                 table_size: int = TABLE_SIZE, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, n_bytes, n_tokens, over_limit) of each row; null is an empty text."""
    frequent = frequent_chunks(docs, table_size, text)
    counts = count_tokens(_worker(model_path)[0], frequent) if frequent else []
    table = docs.sparkSession.sparkContext.broadcast(
        (pa.array(frequent, pa.large_string()), np.array([*counts, 0], np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache = _worker(model_path)
        chunks_known, counts_known = table.value
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                chunks, first = split_chunks(texts)
                coded = chunks.dictionary_encode()
                at = pc.fill_null(pc.index_in(coded.dictionary, chunks_known), -1).to_numpy()
                sizes = counts_known[at]
                rare = coded.dictionary.filter(pa.array(at < 0)).to_pylist()
                if len(cache) > _CACHE_SIZE:
                    cache.clear()
                if missing := [w for w in rare if w not in cache]:
                    cache.update(zip(missing, count_tokens(model, missing)))
                sizes[at < 0] = np.fromiter(map(cache.__getitem__, rare), np.int64, len(rare))
                sums = np.concatenate(([0], np.cumsum(sizes[coded.indices.to_numpy()])))
                n = np.diff(sums[first])
                # The model puts a blank before these too, in addition to their own.
                for i in np.flatnonzero(pc.starts_with(texts, " ").to_numpy(zero_copy_only=False)):
                    n[i] = len(model.encode(texts[int(i)].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(pc.binary_length(texts).cast(pa.int64())),
                     pa.array(n), pa.array(n > limit)], [key, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
