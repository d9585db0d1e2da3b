"""Token files: ids of a corpus in patched frame-of-reference blocks.

Ids are stored in blocks of 128.  Each block keeps its minimum and the
differences to it, packed at the width that fits nine in ten of them; the
others stand in an exception list behind the packed bits.  An index of block
starts allows reading any block alone.

The files are Parquet, so that every store Spark writes to can hold them.  A
row is a segment of whole documents: ``shard``, ``segment``, ``doc_ids``,
``sizes`` (ids of each document), ``n_tokens``, ``blocks`` and ``block_starts``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareline.functions.joins import broadcast_bounded
from fareline.llm import text as T
from fareline.llm.chunks import json_encoder, ragged

BLOCK = 128
PACKED_SHARE = 0.9
SEGMENT_TOKENS = 1 << 20
# Of each block: minimum (4 bytes), width in bits and number of exceptions.
_HEADER = 6


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, byte position of each block and the end) of unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    rows = np.zeros((n, BLOCK), np.uint32)
    rows.reshape(-1)[:len(ids)] = ids
    if n:
        rows.reshape(-1)[len(ids):] = ids[-1]
    least = rows.min(axis=1, initial=0xFFFFFFFF)
    rows -= least[:, None]
    bits = np.ceil(np.log2(rows.astype(np.float64) + 1)).astype(np.uint8)
    width = np.sort(bits, axis=1)[:, int(BLOCK * PACKED_SHARE)]
    outside = bits > width[:, None]
    extra = outside.sum(axis=1)
    sizes = _HEADER + width.astype(np.int64) * (BLOCK // 8) + 5 * extra
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(starts[-1], np.uint8)
    head = starts[:-1, None] + np.arange(_HEADER)
    out[head[:, :4]] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[head[:, 4]], out[head[:, 5]] = width, extra
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        planes = np.unpackbits(rows[chosen].astype("<u4").view(np.uint8).reshape(-1, 4),
                               axis=1, bitorder="little")[:, :w]
        packed = np.packbits(planes.reshape(len(chosen), -1), axis=1, bitorder="little")
        out[starts[chosen, None] + _HEADER + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(outside)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(extra) - extra, extra)
    at = (starts[1:] - 5 * extra)[block] + 5 * nth
    out[at] = place
    out[at[:, None] + np.arange(1, 5)] = rows[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, starts


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` (the last one is the end)."""
    starts, ends = starts[:-1], starts[1:]
    head = data[starts[:, None] + np.arange(_HEADER)]
    least = np.ascontiguousarray(head[:, :4]).view("<u4").reshape(-1)
    width, extra = head[:, 4], head[:, 5].astype(np.int64)
    rows = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == w)
        packed = data[starts[chosen, None] + _HEADER + np.arange(int(w) * BLOCK // 8)]
        planes = np.zeros((len(chosen) * BLOCK, 32), np.uint8)
        planes[:, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, w)
        rows[chosen] = np.packbits(planes, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(starts)), extra)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(extra) - extra, extra)
    at = (ends - 5 * extra)[block] + 5 * nth
    rows[block, data[at]] = np.ascontiguousarray(data[at[:, None] + np.arange(1, 5)]).view("<u4").reshape(-1)
    return (rows + least[:, None]).reshape(-1)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      text: str = "text", key: str = "doc_id") -> None:
    """Encode all texts and write their ids in ascending order of ``key`` to ``path``.

    Each document ends with ``end_id``; null is an empty text.  Rows with equal
    keys follow each other in order of their texts.
    """

    def segment(rows: list[tuple], task: int, nth: int) -> pa.RecordBatch:
        ids = np.concatenate([r[1] for r in rows])
        blocks, starts = pack_blocks(ids)
        return pa.RecordBatch.from_pylist([{
            "shard": task, "segment": nth, "doc_ids": [d for r in rows for d in r[0]],
            "sizes": np.concatenate([r[2] for r in rows]).tolist(), "n_tokens": len(ids),
            "blocks": blocks.tobytes(), "block_starts": starts.astype("<u4").tobytes()}], pa.schema([
                ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("blocks", pa.binary()),
                ("block_starts", pa.binary())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = json_encoder(tokenizer), TaskContext.get().partitionId()
        held, nth = [], 0
        for batch in batches:
            for rows, texts in T.text_slices(batch, text, 4 << 20):
                ids, sizes = encoder.texts(texts)
                held.append((rows.column(key).to_pylist(), np.insert(ids, np.cumsum(sizes), end_id), sizes + 1))
                if sum(len(r[1]) for r in held) >= SEGMENT_TOKENS:
                    yield segment(held, task, nth)
                    held, nth = [], nth + 1
        if held:
            yield segment(held, task, nth)

    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
     .mapInArrow(encode, "shard int, segment int, doc_ids array<long>, sizes array<long>, "
                         "n_tokens long, blocks binary, block_starts binary")
     .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(``key``, start, n_tokens, ids) of each document, read from the files.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    ahead = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("ahead"))
    inner = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("segment")) - F.col("n_tokens")
    before = (files.select("shard", "segment", inner.alias("inner_before")).join(ahead, "shard")
              .select("shard", "segment", (F.col("ahead") + F.col("inner_before")).alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_blocks(np.frombuffer(row["blocks"], np.uint8),
                                    np.frombuffer(row["block_starts"], "<u4").astype(np.int64))
                sizes = np.array(row["sizes"], np.int64)
                ends = np.concatenate(([0], np.cumsum(sizes)))
                blob = pa.Array.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(ends * 4), pa.py_buffer(ids[:ends[-1]].astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + ends[:-1]),
                     pa.array(sizes), blob.cast(pa.binary())], [key, "start", "n_tokens", "ids"])

    # Segments hold a million ids, so their table is short; beyond the bound of a
    # broadcast the packed blocks are shuffled, and never the ids.
    placed = files.drop("n_tokens").join(broadcast_bounded(before), ["shard", "segment"])
    return placed.mapInArrow(decode, f"`{key}` long, start long, n_tokens long, ids binary")
