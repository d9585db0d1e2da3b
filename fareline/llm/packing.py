"""Pack documents into token sequences of fixed length, by Best-two-fit.

Only lengths matter for packing, and there are at most as many lengths as a
sequence has tokens.  So the plan is made once from the number of pieces of
each length: it fills a sequence greedily with the longest pieces that fit,
then replaces the shortest of them by the two unpacked pieces that fill the
gap more tightly, and repeats that pattern as often as the numbers allow.
Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm import text as T
from fareline.llm.chunks import json_encoder
from fareline.llm.tables import stored

SEQUENCE_LENGTH = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode each text, append ``end_id`` and cut what is longer than a sequence.

    One row per piece: ``key``, piece, start, length, ids (little-endian
    unsigned 32-bit numbers), and its writing task with its rank among the
    task's pieces of that length.  The first piece takes what is left over, so
    that all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = json_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                ids, sizes = encoder.texts(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = (sizes - (pieces - 1) * capacity)[doc]
                start = np.where(nth, head + (nth - 1) * capacity, 0)
                length = np.where(nth, capacity, head)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(doc), np.int64)
                rank[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
                rank += seen[length]
                seen += counts
                ends = np.concatenate(([0], np.cumsum(length))) * 4
                blob = pa.Array.from_buffers(pa.large_binary(), len(doc), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key).take(pa.array(doc)), pa.array(nth, pa.int32()), pa.array(start),
                     pa.array(length), blob.cast(pa.binary()),
                     pa.array(np.full(len(doc), task, np.int32)), pa.array(rank)],
                    [key, "piece", "start", "length", "ids", "task", "task_rank"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary, task int, task_rank long")


def packing_plan(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts[n]`` is the number of pieces of ``n`` tokens; its last index is
    the capacity.  Rows of the plan, in order of length and rank: (length,
    first rank, pieces per sequence, first sequence, offset in the sequence).
    """
    capacity, left = len(counts) - 1, [int(n) for n in counts]
    sizes = [n for n in range(1, capacity + 1) if left[n]]
    used, sequence, plan = [0] * (capacity + 1), 0, []

    def take(n: int) -> None:
        left[n] -= 1
        if not left[n]:
            sizes.pop(bisect_right(sizes, n) - 1)

    def put_back(n: int) -> None:
        if not left[n]:
            sizes.insert(bisect_right(sizes, n), n)
        left[n] += 1

    def best_two(room: int) -> tuple[int, int]:
        """The two unpacked lengths with the largest sum up to ``room``."""
        best, low, high = (0, 0), 0, bisect_right(sizes, room) - 1
        while low <= high:
            total = sizes[low] + sizes[high]
            if total > room or low == high and left[sizes[low]] < 2:
                high -= 1
                continue
            if total > sum(best):
                best = sizes[high], sizes[low]
                if total == room:
                    break
            low += 1
        return best

    while sizes:
        pattern, gap = [], capacity
        while gap and (i := bisect_right(sizes, gap)):
            pattern.append(sizes[i - 1])
            take(pattern[-1])
            gap -= pattern[-1]
        if gap and len(pattern) > 1:
            two = best_two(gap + pattern[-1])
            if sum(two) > pattern[-1]:
                put_back(pattern.pop())
                for n in two:
                    take(n)
                pattern += two
        for n in pattern:
            put_back(n)
        pattern.sort(reverse=True)
        each = {n: pattern.count(n) for n in pattern}
        times = min(left[n] // m for n, m in each.items())
        offset = 0
        for n, m in each.items():
            plan.append((n, used[n], m, sequence, offset))
            used[n] += m * times
            offset += n * m
            left[n] -= m * times
            if not left[n]:
                sizes.pop(bisect_right(sizes, n) - 1)
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a stored table from :func:`token_pieces`, of which columns may
    have been replaced; ``task`` and ``task_rank`` are dropped from the result.
    """
    numbers = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in numbers.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    plan = packing_plan(counts)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranks = numbers.select("task", "length", before.alias("before"))
    keep = [c for c in pieces.columns if c not in ("task", "task_rank")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.int64(48)
        keys = (plan[:, 0] << bits) + plan[:, 1]
        for batch in batches:
            rank = batch.column("task_rank").to_numpy() + batch.column("before").to_numpy()
            length = batch.column("length").to_numpy()
            row = plan[np.searchsorted(keys, (length << bits) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(row[:, 3] + nth // row[:, 2]),
                 pa.array(row[:, 4] + nth % row[:, 2] * length)], [*keep, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*keep).schema)
    return pieces.join(ranks, ["task", "length"]).mapInArrow(
        place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pack all texts into as few sequences of ``capacity`` tokens as the method finds.

    One row per piece: ``key``, piece, start, length, ids, sequence_id, offset.
    Null and empty texts are one piece that holds ``end_id``; repeated rows are
    packed each.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, text, key), "token-pieces")
    return place_pieces(pieces, capacity)
