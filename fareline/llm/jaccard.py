"""Link documents whose sets of word shingles have a high Jaccard similarity.

Shingles have one order for the whole corpus, frequent ones last.  Two linked sets
share one of their first shingles, so a set is sent only to the segments of these:
a segment is a shingle and a band of set sizes.  The sets of a segment are grouped
under its smallest one, which brings the many segments of near copies together.

In each group, parity sketches tell which sets may be linked.  Every shingle flips
one bit of a sketch, so two sketches differ in at most as many bits as the sets have
different shingles.  Sets connected that way form a family, and the shingles of its
members are compared.  Both comparisons return one row for each set that they connect,
not one for each pair, and large groups are dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.joins import broadcast_bounded
from fareline.llm import text as T
from fareline.llm.components import component_roots
from fareline.llm.tables import stored

SHINGLE = 5
SIMILARITY_PCT = 80
SKETCH_WORDS = 32
# The order of shingles changes how much is compared, not what is found, so the list of frequent ones may be short.
FREQUENT = 50_000
# Larger groups are dealt to several tasks.
GROUP_SETS = 20_000
GROUP_SHINGLES = 2_000_000
_COUNTED = 1 << 20
_REMEMBERED = 1 << 20
_EMPTY = np.uint64(0x2545F4914F6CDD1D)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, n): the distinct shingles of each text in ascending order, and how many it has.

    A text with fewer words than ``size`` has all of them as its only shingle.
    """
    words = T.Words(pc.ascii_lower(texts))
    hashes, n_words = words.hashes(), np.diff(words.first)
    at = np.flatnonzero(T.within(words.doc, size))
    found, doc = [T.ngram_hashes(hashes, size)[at]], [words.doc[at]]
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        found.append(T.ngram_hashes_at(hashes, words.first[short], n))
        doc.append(short)
    found, doc = np.concatenate(found), np.concatenate(doc)
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.bincount(doc[new], minlength=len(texts))


def set_ids(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set; equal sets have equal names."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(T.mix(hashes ^ _EMPTY), dtype=np.uint64)))
    cuts = np.concatenate(([0], np.cumsum(n)))
    return T.mix(np.diff(sums[cuts]) + n.astype(np.uint64)).view(np.int64)


def dense_sketches(hashes: np.ndarray, n: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """Parity sketches of 64 * ``words`` bits, as one row of 64-bit words for each set."""
    bits = (hashes >> np.uint64(20)) % np.uint64(64 * words)
    place = np.repeat(np.arange(len(n)), n) * (64 * words) + bits.astype(np.int64)
    odd = np.bincount(place, minlength=len(n) * 64 * words).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<i8").reshape(len(n), words)


def sketch_words(n: np.ndarray) -> np.ndarray:
    """Words of a sketch with at least two bits for each of ``n`` shingles: ``SKETCH_WORDS`` times a power of two."""
    return SKETCH_WORDS << np.ceil(np.log2(np.maximum(1, n / (32 * SKETCH_WORDS)))).astype(np.int64)


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of several widths as rows of the smallest width."""
    words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.int64).reshape(-1, words)) for s in sketches])


class Bands:
    """Size bands: linked sets lie in one band or in neighbouring ones."""

    def __init__(self, largest: int, pct: int = SIMILARITY_PCT):
        ends = [1]
        while ends[-1] < largest:
            ends.append(max(ends[-1] + 1, ends[-1] * 100 // pct))
        self.ends, self.pct = np.array(ends), pct

    def first_shingles(self, n: np.ndarray, band: np.ndarray) -> np.ndarray:
        """How many first shingles of a set hold one of every linked set, if the smaller of the two is in ``band``."""
        least = np.maximum(-(-self.pct * n // 100), np.where(band > 0, self.ends[band - 1] + 1, 1))
        shared = -(-self.pct * (n + least) // (100 + self.pct))
        return np.where((n > 0) & (band >= 0) & (least <= self.ends[band]), n - shared + 1, 0)


def frequent_shingles(docs: DataFrame, size: int, text: str) -> np.ndarray:
    """Shingles that many texts share, the rarest first."""

    def top(found: list[tuple[np.ndarray, np.ndarray]], most: int) -> tuple[np.ndarray, np.ndarray]:
        shingles, place = np.unique(np.concatenate([s for s, _ in found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([c for _, c in found]), len(shingles)).astype(np.int64)
        kept = np.argsort(-counts, kind="stable")[:most]
        return shingles[kept], counts[kept]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
        for batch in batches:
            for _, texts in T.text_slices(batch, text):
                shingles, counts = np.unique(shingle_sets(texts, size)[0], return_counts=True)
                found.append((shingles[counts > 1], counts[counts > 1]))
                held += len(found[-1][0])
                if held > 2 * _COUNTED:
                    found = [top(found, _COUNTED)]
                    held = len(found[0][0])
        shingles, counts = top(found, FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])

    counted = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return rows["shingle"].to_numpy().view(np.uint64)[::-1]


def segment_keys(hashes: np.ndarray, n: np.ndarray, bands: Bands,
                 frequent: np.ndarray = np.zeros(0, np.uint64)) -> tuple[np.ndarray, np.ndarray]:
    """(key of a segment, number of its set), for every set's own band and the one below."""
    owner = np.repeat(np.arange(len(n)), n)
    if len(frequent):
        by_hash = np.argsort(frequent)
        at = np.searchsorted(frequent[by_hash], hashes).clip(max=len(frequent) - 1)
        late = np.where(frequent[by_hash][at] == hashes, by_hash[at] + 1, 0)
        hashes = hashes[np.argsort(owner * (len(frequent) + 1) + late, kind="stable")]
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n)
    own = np.searchsorted(bands.ends, n)
    keys, owners = [], []
    for band in (own, own - 1):
        sent = place < np.repeat(bands.first_shingles(n, band), n)
        keys.append(T.mix(hashes[sent] + T.mix(band.astype(np.uint64) + _EMPTY)[owner[sent]]))
        owners.append(owner[sent])
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def described(docs: DataFrame, size: int, text: str, key: str) -> DataFrame:
    """(id, n, set, sketch): size, name and parity sketch of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                hashes, n = shingle_sets(texts, size)
                width, sketches = sketch_words(n), np.empty(len(n), object)
                for words in np.unique(width):
                    same = width == words
                    sketches[same] = [s.tobytes() for s in dense_sketches(hashes[np.repeat(same, n)], n[same], int(words))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), pa.array(n), pa.array(set_ids(hashes, n)), pa.array(sketches, pa.binary())],
                    ["id", "n", "set", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"id {kind}, n long, set long, sketch binary")


def shared_segments(docs: DataFrame, bands: Bands, frequent: np.ndarray, size: int, text: str) -> DataFrame:
    """(least, set): each set with the smallest set of every segment that it shares with others."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, texts in T.text_slices(batch, text):
                hashes, n = shingle_sets(texts, size)
                names = set_ids(hashes, n)
                # Copies in one task send their segments once.
                fresh = np.array([name not in seen and not seen.add(name) for name in names.tolist()], bool)
                if len(seen) > _REMEMBERED:
                    seen.clear()
                keys, owners = segment_keys(hashes[np.repeat(fresh, n)], n[fresh], bands, frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(names[fresh][owners])], ["segment", "set"])

    ordered = Window.partitionBy("segment").orderBy("set")
    return (docs.select(text).mapInArrow(send, "segment long, set long")
            .select("set", F.first("set").over(ordered).alias("least")).where("set <> least").select("least", "set").distinct())


def in_blocks(rows: DataFrame, groups: DataFrame, weight: str, most: int) -> DataFrame:
    """``rows`` with the blocks in which a set meets all others of its group.

    A group whose ``weight`` in ``groups`` adds up to ``most`` or more is cut into
    parts, with a block for every two of them.
    """
    # Few enough to broadcast: each stands for ``most`` of the whole weight.
    large = F.broadcast(groups.groupBy("group").agg(F.expr(f"1 + sum({weight}) div {most} AS parts")).where("parts > 1"))
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    return (rows.join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
            .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("block", F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other")))
            .drop("group", "parts", "part", "other"))


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches that are ordered by block into one batch for each block."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if held is None else pa.concat_batches([held, batch])
        blocks = rows.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:]):
            yield rows.slice(start, end - start)
        held = rows.slice(cuts[-1])
    if held is not None:
        yield held


def connected(n: np.ndarray, sketches: np.ndarray, pct: int, shingles: list[np.ndarray] | None = None) -> np.ndarray:
    """The first set of each set's group, by sketches that allow a link and, if given, by the ``shingles`` themselves."""
    first, left = np.arange(len(n)), np.arange(len(n))
    sketches = sketches.view(np.uint64)  # bitwise_count drops the sign of a number
    while len(left) > 1:
        name, left = left[0], left[1:]
        reached = [name]
        while reached and len(left):
            a = reached.pop()
            at = np.flatnonzero(100 * np.minimum(n[left], n[a]) >= pct * np.maximum(n[left], n[a]))
            differing = np.bitwise_count(sketches[left[at]] ^ sketches[a]).sum(1, dtype=np.int64)
            at = at[(100 + pct) * differing <= (100 - pct) * (n[left[at]] + n[a])]
            if shingles is not None:
                shared = np.array([len(np.intersect1d(shingles[a], shingles[b], True)) for b in left[at]], np.int64)
                at = at[100 * shared >= pct * (n[left[at]] + n[a] - shared)]
            if len(at):
                first[left[at]] = name
                reached.extend(left[at].tolist())
                left = np.delete(left, at)
    return first


def connections(rows: DataFrame, pct: int) -> DataFrame:
    """(a, b): each set b of a block with the set a that stands for its group.

    ``rows`` have a block, a set and either its size n and sketch or its shingles.
    """
    by_shingles = "shingles" in rows.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for block in whole_blocks(batches):
            sets, at = np.unique(block.column("set").to_numpy(), return_index=True)
            if len(sets) < 2:
                continue
            block = block.take(pa.array(at))
            if by_shingles:
                shingles = [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()]
                n = np.array([len(s) for s in shingles])
                sketches = dense_sketches(np.concatenate(shingles), n, int(sketch_words(n).max()))
                first = connected(n, sketches, pct, shingles)
            else:
                first = connected(block.column("n").to_numpy(), folded(block.column("sketch").to_pylist()), pct)
            joined = np.flatnonzero(first != np.arange(len(first)))
            found.append((sets[first[joined]], sets[joined]))
            held += len(joined)
            if held > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def likely_links(shared: DataFrame, owners: DataFrame, pct: int) -> DataFrame:
    """Sets (a, b) that sketches connect among those grouped under one smallest set."""
    grouped = shared.union(shared.select("least", "least").distinct()).toDF("group", "set")
    blocks = in_blocks(grouped, grouped, "1", GROUP_SETS)
    return connections(blocks.join(owners.select("set", "n", "sketch"), "set"), pct)


def linked_sets(families: DataFrame, docs: DataFrame, owners: DataFrame, size: int, pct: int,
                text: str, key: str) -> DataFrame:
    """Sets (a, b) that links connect within the ``families`` (node, root), compared shingle by shingle.

    One document of each set computes the shingles again, so only sets that may have links travel.
    """
    members = families.union(families.select("root", "root").distinct()).toDF("set", "group")
    chosen = stored(members.join(owners.select("set", "id", "n"), "set").select(
        F.col("id").alias("chosen"), F.col("set").alias("name"), "group", "n"), "compared-documents")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, "text"):
                hashes, n = shingle_sets(texts, size)
                ends = np.concatenate(([0], np.cumsum(8 * n))).astype(np.int32)
                shingles = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(hashes)])
                # Rows that share a key may have other texts.
                yield pa.RecordBatch.from_arrays(
                    [rows.column("name"), rows.column("group"), shingles], ["set", "group", "shingles"]) \
                    .filter(pc.equal(rows.column("name"), pa.array(set_ids(hashes, n))))

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sets = (texts.join(broadcast_bounded(chosen), F.col("id").eqNullSafe(F.col("chosen")))
            .select("name", "group", "text").mapInArrow(collect, "set long, group long, shingles binary"))
    return connections(in_blocks(sets, chosen, "n", GROUP_SHINGLES), pct)


def similar_documents(docs: DataFrame, size: int = SHINGLE, pct: int = SIMILARITY_PCT,
                      text: str = "text", key: str = "doc_id") -> DataFrame:
    """Groups of documents connected by shared shingles: 100 * shared >= ``pct`` * all of two sets.

    One row per row of ``docs``: ``key``, n_shingles and component_id, the
    smallest key that links reach, its own included.  Letters A-Z count as
    lower case.  Null, empty and blank texts have no shingles and no links.
    """
    rows = stored(described(docs, size, text, key), "shingle-sets")
    owners = stored(rows.where("n > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    bands = Bands(owners.agg(F.max("n")).first()[0] or 1, pct)
    shared = stored(shared_segments(docs, bands, frequent_shingles(docs, size, text), size, text), "shared-segments")
    families = stored(component_roots(likely_links(shared, owners, pct)), "set-families")
    roots = stored(component_roots(linked_sets(families, docs, owners, size, pct, text, key)), "set-roots")
    members = roots.union(roots.select("root", "root")).distinct().withColumnRenamed("node", "set")
    least = members.join(owners.select("set", "id"), "set").groupBy("root").agg(F.min("id").alias("component"))
    reached = members.join(least, "root").select("set", "component")
    groups = stored(owners.select("set", "id").join(reached, "set", "left").select(
        "set", F.coalesce("component", "id").alias("component")), "set-groups")
    return rows.join(groups, "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
