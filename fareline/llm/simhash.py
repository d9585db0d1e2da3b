"""SimHash near-deduplication: link documents whose fingerprints differ in few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so fingerprints within ``max_distance`` bits have close embeddings.  The
segments are dealt into ``max_distance + 3`` blocks: with at most
``max_distance`` differences, three blocks at least have equal counts.  Each
fingerprint therefore enters one grid cell per choice of three blocks, and
linked fingerprints meet in some cell, where the bits are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import text as T
from fareline.llm.components import component_roots
from fareline.llm.tables import stored, without_ids

SEED = 42
EQUAL_BLOCKS = 3
# Cells with more fingerprints are split and compared part by part.
CELL_ROWS = 40_000
# Cells up to this size are compared all at once with their neighbours in the sort.
SMALL_CELL = 16
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle: int) -> np.ndarray:
    """XXH64 of each run of ``shingle`` words, or of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)),
                       np.uint64, len(last))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of hashes, the bits set in over half of each group."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    ends = np.cumsum(sizes[filled])
    starts = ends - sizes[filled]
    # Byte-wide counters hold up to 255, so longer groups are summed in parts.
    parts = -(-sizes[filled] // 255)
    first = np.cumsum(parts) - parts
    nth = np.arange(parts.sum()) - np.repeat(first, parts)
    cuts = np.repeat(starts, parts) + 255 * nth
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & _LANES, cuts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
        on = 2 * counts > sizes[filled][:, None]
        for byte in range(8):
            out[filled] |= on[:, byte].astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """(``key``, fingerprint as a signed 64-bit number) of each row; no words give zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                hashes = [fingerprint(x, shingle) for x in texts.cast(pa.large_binary()).to_pylist()]
                sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
                bits = majority_bits(np.concatenate(hashes), sizes)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(bits.view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(compute, f"`{key}` {kind}, fingerprint long")


def grid_cells(prints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """The cell keys of each fingerprint, one array per choice of blocks."""
    pairs = np.uint64(0x5555555555555555)
    counts = (prints & pairs) + ((prints >> np.uint64(1)) & pairs)
    n = max_distance + EQUAL_BLOCKS
    bounds = [2 * (32 * i // n) for i in range(n + 1)]
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(bounds, bounds[1:])]
    for i, chosen in enumerate(combinations(masks, EQUAL_BLOCKS)):
        mask = np.bitwise_or.reduce(np.array(chosen))
        yield T.mix((counts & mask) + np.uint64(i * 0x9E3779B97F4A7C15 % (1 << 64)))


def spanning_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what any links within ``max_distance`` bits would connect.

    A fingerprint reached once is not compared again, so a group of near copies
    gives one link for each member and not one for each pair.
    """
    left, ends = prints, ([], [])
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                found = left[near]
                ends[0].append(np.full(len(found), at))
                ends[1].append(found)
                queue.extend(found)
                left = left[~near]
    empty = [np.zeros(0, np.uint64)]
    return np.concatenate(ends[0] or empty), np.concatenate(ends[1] or empty)


def _compare_cells(max_distance: int, most: int):
    """Compare the fingerprints of each cell in a stream sorted by cell.

    Gives links (cell null), and the rows of cells with over ``most``
    fingerprints as they came, to be split.
    """

    def links(cells: np.ndarray, prints: np.ndarray) -> Iterator[tuple]:
        cuts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        sizes = np.diff(cuts)
        small = np.repeat(sizes <= SMALL_CELL, sizes)
        at = np.flatnonzero(small)
        for step in range(1, SMALL_CELL):
            at = at[at + step < len(cells)]
            at = at[cells[at] == cells[at + step]]
            if not len(at):
                break
            hit = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
            yield prints[hit], prints[hit + step]
        for i in np.flatnonzero(sizes > SMALL_CELL):
            yield spanning_links(prints[cuts[i]:cuts[i + 1]], max_distance)

    def batch_of(cell, a, b) -> pa.RecordBatch:
        cells = pa.nulls(len(a), pa.int64()) if cell is None else pa.array(cell)
        return pa.RecordBatch.from_arrays(
            [cells, pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["cell", "a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, passing = (np.zeros(0, np.int64), np.zeros(0, np.uint64)), None
        for batch in batches:
            cells = np.concatenate((held[0], batch.column(0).to_numpy()))
            prints = np.concatenate((held[1], batch.column(1).to_numpy().view(np.uint64)))
            if passing is not None:  # the rest of a cell that is already being passed on
                n = np.searchsorted(cells, passing, side="right")
                if n:
                    yield batch_of(cells[:n], prints[:n], prints[:n])
                    cells, prints = cells[n:], prints[n:]
            if not len(cells):
                held = cells, prints
                continue
            passing = None
            last = int(np.searchsorted(cells, cells[-1]))
            for a, b in links(cells[:last], prints[:last]) if last else ():
                if len(a):
                    yield batch_of(None, a, b)
            cells, prints = cells[last:], prints[last:]
            if len(cells) > most:
                yield batch_of(cells, prints, prints)
                passing, cells, prints = cells[0], cells[:0], prints[:0]
            held = cells, prints
        if len(held[0]):
            for a, b in links(*held):
                if len(a):
                    yield batch_of(None, a, b)

    return compare


def fingerprint_links(prints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``max_distance`` bits."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0)
            for cells in grid_cells(values.to_numpy().view(np.uint64), max_distance):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cells.view(np.int64)), values], ["cell", "print"])

    schema = "cell long, a long, b long"
    cells = prints.select("fingerprint").mapInArrow(place, "cell long, print long")
    first = stored(cells.repartition("cell").sortWithinPartitions("cell")
                   .mapInArrow(_compare_cells(max_distance, cell_rows), schema), "simhash-links")
    # Parts of a large cell meet two by two, so every pair of its fingerprints
    # still comes together in one group of bounded size.
    large = first.where("cell IS NOT NULL")
    parts = large.groupBy("cell").agg(F.ceil(F.count("*") * 2 / cell_rows).cast("int").alias("n"))
    part = F.pmod(F.xxhash64("a"), F.col("n")).cast("int")
    groups = (large.join(parts, "cell")
              .select("cell", "a", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
              .select(F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
                      .alias("cell"), F.col("a").alias("print")))
    second = (groups.repartition("cell").sortWithinPartitions("cell")
              .mapInArrow(_compare_cells(max_distance, 1 << 62), schema))
    return first.where("cell IS NULL").unionByName(second).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                          text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, fingerprint, component_id) of each row.

    ``component_id`` is the smallest key among all documents reachable by
    links of at most ``max_distance`` differing bits.  Documents without words
    share the fingerprint zero and are linked like any others; repeated rows
    get equal results.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16 bits")
    prints = stored(fingerprints(docs, shingle, text, key), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("least")),
                      "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct, max_distance))
    member = stored(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")),
                    "fingerprint-roots")
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    owner = stored(member.join(least, "root").select("fingerprint", "component_id"),
                   "fingerprint-components")
    return prints.join(owner, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                         text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that stand for their group (the smallest key), with all columns of ``docs``.

    Rows that share a key are kept or dropped together; rows without a key stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_distance, text, key)
    return without_ids(docs, stored(groups.where(F.col(key) != F.col("component_id")).select(key).distinct(),
                                    "near-duplicates"), key)
