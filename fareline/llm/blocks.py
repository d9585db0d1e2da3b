"""Ask a question about the distinct parts of many texts, and bring the answers back.

Texts are stored in compressed blocks, in a table bucketed by block.  Every
block sends each of its distinct parts (words, n-grams) once to the task that
answers for it, however often it occurs there, so frequent parts cause no hot
partition.  The answers return to the block, where the texts are waiting in
place: only distinct parts are shuffled and never the texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fareline.llm import text as T
from fareline.session import scratch_path


def byte_planes(values: np.ndarray) -> np.ndarray:
    """The first byte of every number, then every second byte, and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).reshape(-1)


def from_planes(planes: np.ndarray, dtype: type) -> np.ndarray:
    """The numbers that :func:`byte_planes` took apart."""
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def pack_columns(level: int = 3, /, **columns) -> bytes:
    """Arrays of equal length as one value, compressed at ``level``."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    codec = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=level))
    with pa.ipc.new_stream(sink, batch.schema, options=codec) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_columns(value: bytes) -> pa.RecordBatch:
    """The arrays that :func:`pack_columns` stored."""
    return next(iter(pa.ipc.open_stream(value)))


def text_blocks(docs: DataFrame, block_bytes: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Store (``key``, ``text``) of all rows as (block, texts) with about ``block_bytes`` of text each."""
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, block = [], 0, TaskContext.get().partitionId() << 32

        def flush() -> pa.RecordBatch:
            rows = pa.concat_tables(held).combine_chunks()
            value = pack_columns(6, key=rows["key"].chunk(0), text=rows["text"].chunk(0))
            return pa.RecordBatch.from_pydict({"block": pa.array([block]), "texts": pa.array([value], pa.binary())})

        for batch in batches:
            for rows, texts in T.text_slices(batch, text, block_bytes // 2):
                held.append(pa.table({"key": rows.column(key), "text": texts}))
                size += texts.nbytes
                if size >= block_bytes:
                    yield flush()
                    held, size, block = [], 0, block + 1
        if held:
            yield flush()

    table = f"text_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(key, text).mapInArrow(pack, "block long, texts binary").write
     .option("compression", "none").option("path", scratch_path(spark, "text-blocks"))
     .bucketBy(buckets, "block").format("parquet").saveAsTable(table))
    return spark.table(table)


def ask(blocks: DataFrame, parts: int, question, answer, finish, schema: str) -> DataFrame:
    """Run one exchange of questions and answers for all blocks.

    ``question(batch)`` gives a packed value for each of ``parts`` parts (None:
    nothing to ask); ``answer(values)`` answers the questions of all blocks for
    one part, in order; ``finish(batch, answers)`` gets a block with its answers
    in order of part and gives record batches of ``schema``.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                asked = [(i, v) for i, v in enumerate(question(unpack_columns(texts.as_buffer()))) if v is not None]
                if asked:
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([i for i, _ in asked], pa.int32()),
                        "block": pa.array([block] * len(asked)),
                        "value": pa.array([v for _, v in asked], pa.binary())})

    def reply(rows: pa.Table) -> pa.Table:
        found = answer([unpack_columns(v.as_buffer()) for v in rows["value"]])
        return pa.table({"part": rows["part"], "block": rows["block"], "value": pa.array(found, pa.binary())})

    def close(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = [unpack_columns(v.as_buffer()) for v in answers.sort_by("part")["value"]]
        return pa.Table.from_batches([b for texts in block["texts"]
                                      for b in finish(unpack_columns(texts.as_buffer()), answers)])

    kinds = "part int, block long, value binary"
    replies = blocks.mapInArrow(send, kinds).groupBy("part").applyInArrow(reply, kinds)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(close, schema)


def bounds(parts: int) -> np.ndarray:
    """The hashes at which parts 1, 2, ... begin, for equal ranges of 64-bit hashes."""
    return np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
