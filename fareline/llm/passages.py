"""Substring deduplication: find long passages that documents share, also with small changes.

1. Every text gives seeds: of each 4 successive runs of five words, the one
   with the smallest hash.  Texts that share 8 words share a seed.
2. A seed is matched with one occurrence in an earlier document, so a passage
   in thousands of documents gives one match for each and not all pairs.
3. Matches between two documents are joined along diagonals and chained in
   order, with costs for the gaps, through a Fenwick tree.
4. The words of both sides of a chain are fetched and aligned, as far as the
   seeds around it all have matches in some document.  Each part with enough equal
   words is a match, so text between two passages is not one.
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
from fareline.llm.tables import stored

MIN_WORDS = 50
SIMILARITY = 0.8
SEED_WORDS = 5
WINDOW = 4
# Farthest apart that two matches of one passage are, in words.
MAX_GAP = 32
# Words compared around a chain, so that changed words near an edge do not end a passage.
MARGIN = MAX_GAP
GAP_COST = 0.25
# Largest table, in bits, that an alignment keeps at once.
ALIGN_BITS = 1 << 24
# Words of each side that are aligned at a time, if they have a long equal run.
ALIGN_WORDS = 256
# Seeds that a task holds at once to match them before the shuffle.
TASK_SEEDS = 1_000_000


def seed_words(words: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of the seeds of a run of texts."""
    grams = T.ngram_hashes(words.hashes(), SEED_WORDS)
    if len(grams) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW)
    at = np.flatnonzero(T.within(words.doc, SEED_WORDS + WINDOW - 1))
    chosen = np.zeros(len(grams), bool)
    for i in range(0, len(at), 1 << 16):
        part = at[i:i + (1 << 16)]
        chosen[part + windows[part].argmin(axis=1)] = True
    first = np.flatnonzero(chosen)
    return first, grams[first]


def _columns(names: list[str], *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names)


def _source_rows(seed: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For rows sorted by seed and document, the last row of the seed's document before; else -1."""
    begins = np.flatnonzero(np.concatenate(([True], (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1]))))
    before = np.repeat(begins - 1, np.diff(np.append(begins, len(seed))))
    return np.where((before >= 0) & (seed[before] == seed), before, -1)


_LINK = ["seed", "doc", "pos", "ref", "ref_pos"]


def _find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of all texts.  What occurs in several documents of one task is matched there.

    Only the first document with a seed sends it on, so a passage in a large
    share of all documents does not gather in one partition.  Rows that are
    matched already have ``ref`` and travel under a key of their own.
    """

    def rows(held: list[tuple]) -> pa.RecordBatch:
        seed, doc, pos = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((pos, doc, seed))
        seed, doc, pos = seed[order], doc[order], pos[order]
        source = _source_rows(seed, doc)
        new = source < 0
        key = np.where(new, seed, T.mix((doc.view(np.uint64) << np.uint64(20)) + pos.astype(np.uint64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(doc), pa.array(pos),
             pa.array(doc[source], mask=new), pa.array(pos[source], mask=new)], _LINK)

    held, size = [], 0
    for batch in batches:
        for part, texts in T.text_slices(batch):
            words = T.Words(texts)
            first, hashes = seed_words(words)
            doc = words.doc[first]
            held.append((hashes, part.column("id").to_numpy()[doc], first - words.first[doc]))
            size += len(first)
            if size > TASK_SEEDS:
                yield rows(held)
                held, size = [], 0
    if size:
        yield rows(held)


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each seed with one of an earlier document, in a stream sorted by seed and document."""
    held, skip = [np.zeros(0, np.int64)] * 3, 0

    def links(seed, doc, pos, start: int, stop: int) -> Iterator[pa.RecordBatch]:
        source = _source_rows(seed, doc)
        at = np.arange(start, stop)
        at = at[source[at] >= 0]
        if len(at):
            yield _columns(_LINK[1:], doc[at], pos[at], doc[source[at]], pos[source[at]])

    for batch in batches:
        matched = pc.is_valid(batch.column("ref"))
        yield batch.filter(matched).select(_LINK[1:])
        batch = batch.filter(pc.invert(matched)).select(_LINK[:3])
        seed, doc, pos = (np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns))
        if not len(seed):
            continue
        other = np.flatnonzero((seed != seed[-1]) | (doc != doc[-1]))
        last = int(other[-1]) + 1 if len(other) else 0
        yield from links(seed, doc, pos, skip, max(last, skip))
        keep = max(last - 1, 0)
        held, skip = [seed[keep:], doc[keep:], pos[keep:]], last - keep
    if len(held[0]):
        yield from links(*held, skip, len(held[0]))


def chain(segments: list[tuple[int, int, int]]) -> list[list[int]]:
    """Chains of (start, start in the other text, words) segments, best first.

    A segment may follow those that end before it in both texts; its score is
    its words plus the best earlier score, less the cost of the gap.  The best
    earlier score by end in the other text is a prefix maximum in a Fenwick tree.
    """
    ends = sorted({y + n for _, y, n in segments})
    rank = {y: i + 1 for i, y in enumerate(ends)}
    tree = [(-1e18, -1)] * (len(ends) + 1)
    score, previous = [0.0] * len(segments), [-1] * len(segments)
    events = sorted([(x, 1, i) for i, (x, _, _) in enumerate(segments)]
                    + [(x + n, 0, i) for i, (x, _, n) in enumerate(segments)])
    for _, is_start, i in events:
        x, y, n = segments[i]
        if is_start:
            at, best = int(np.searchsorted(ends, y, side="right")), (-1e18, -1)
            while at:
                best = max(best, tree[at])
                at -= at & -at
            gain = best[0] - GAP_COST * (x + y)
            score[i], previous[i] = (n + gain, best[1]) if gain > 0 else (n, -1)
        else:
            entry, at = (score[i] + GAP_COST * (x + y + 2 * n), i), rank[y + n]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
    chains, used = [], set()
    for i in sorted(range(len(segments)), key=lambda i: -score[i]):
        links = []
        while i >= 0 and i not in used:
            used.add(i)
            links.append(i)
            i = previous[i]
        if links:
            chains.append(links[::-1])
    return chains


def _areas(doc: np.ndarray, ref: np.ndarray, diagonal: np.ndarray, pos: np.ndarray,
           min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, first word, end) of the matches to compare, with the area around each.

    Runs of matches along one diagonal that are long enough for a passage are
    areas of their own.  Matches inside such a run that point elsewhere add
    nothing.  Where all seeds of a passage's length have matches, whatever their
    sources, the area is that whole stretch.
    """
    begins = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (ref[1:] != ref[:-1])
                                            | (diagonal[1:] != diagonal[:-1]) | (pos[1:] - pos[:-1] > MAX_GAP))))
    count = np.diff(np.append(begins, len(doc)))
    low, high = np.repeat(pos[begins], count), np.repeat(pos[begins + count - 1] + SEED_WORDS, count)
    long = high - low >= min_words
    # One axis for all documents, with room between them.
    size = int(high.max(initial=0)) + MAX_GAP + 1
    base = np.concatenate(([0], np.cumsum(doc[1:] != doc[:-1])))[:len(doc)] * size
    runs = begins[long[begins]]
    runs = runs[np.argsort((base + low)[runs])]
    reached = np.concatenate(([-1], np.maximum.accumulate((base + high)[runs])))
    inside = reached[np.searchsorted((base + low)[runs], base + pos, side="right")] >= base + pos + SEED_WORDS
    left = np.flatnonzero(~inside)
    left = left[np.argsort((base + pos)[left])]
    at = (base + pos)[left]
    first = np.flatnonzero(np.diff(at, prepend=-size) > WINDOW)
    count = np.diff(np.append(first, len(left)))
    start = np.repeat(pos[left[first]], count)
    stop = np.repeat(pos[left[first + count - 1]] + SEED_WORDS, count)
    full = stop - start >= min_words - 2 * WINDOW
    low[left[full]], high[left[full]] = start[full], stop[full]
    rows = np.flatnonzero(long | ~inside)
    return rows, low[rows], high[rows]


def _chain_matches(min_words: int, least: int):
    """Chains of the matches of each pair of documents, in a stream sorted by document, pair and diagonal.

    A seed that many documents have may point to another one than the source of
    the passage around it.  All seeds of a passage have some match, though, so
    two that point to the source are enough: ``before`` and ``after`` are the
    words to compare around a chain, up to the ends of its area.
    """
    names = ["doc", "start", "stop", "ref", "ref_start", "ref_stop", "before", "after"]

    def chains(doc, ref, diagonal, pos) -> Iterator[pa.RecordBatch]:
        rows, low, high = _areas(doc, ref, diagonal, pos, min_words)
        doc, ref, diagonal, pos = doc[rows], ref[rows], diagonal[rows], pos[rows]
        pair = np.concatenate(([True], (doc[1:] != doc[:-1]) | (ref[1:] != ref[:-1])))
        begins = np.flatnonzero(pair | np.concatenate(
            ([True], (diagonal[1:] != diagonal[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))))
        ends = np.append(begins[1:], len(doc)) - 1
        start, stop = pos[begins], pos[ends] + SEED_WORDS
        other, low, high = start - diagonal[begins], low[begins], high[begins]
        first = np.flatnonzero(pair[begins])
        count = np.diff(np.append(first, len(begins)))
        alone = first[count == 1]
        found = [np.stack([doc[begins[alone]], start[alone], stop[alone], ref[begins[alone]],
                           other[alone], other[alone] + stop[alone] - start[alone], low[alone], high[alone]])]
        for at, n in zip(first[count > 1], count[count > 1]):
            x, y, z = start[at:at + n].tolist(), other[at:at + n].tolist(), (stop - start)[at:at + n].tolist()
            for links in chain(list(zip(x, y, z))):
                i, j = links[0], links[-1]
                found.append(np.array([[doc[begins[at]]], [x[i]], [x[j] + z[j]], [ref[begins[at]]],
                                       [y[i]], [y[j] + z[j]], [low[at + i]], [high[at + j]]]))
        out = np.concatenate(found, axis=1)
        words = np.minimum(out[2] - out[1], out[5] - out[4])
        out = out[:, (words >= least) | (words > SEED_WORDS) & (out[7] - out[6] >= min_words - 2 * WINDOW)]
        out[6], out[7] = out[1] - out[6] + MARGIN, out[7] - out[2] + MARGIN
        if out.shape[1]:
            yield _columns(names, *out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4
        for batch in batches:
            held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if last:
                yield from chains(*(h[:last] for h in held))
                held = [h[last:] for h in held]
        if len(held[0]):
            yield from chains(*held)

    return run


def _free_bits(a: list, b: list) -> Iterator[int]:
    """For each beginning of ``b``, the words of ``a`` that add nothing to the longest common subsequence, as bits."""
    masks: dict = {}
    for i, word in enumerate(a):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    yield free
    for word in b:
        hit = free & masks.get(word, 0)
        free = (free + hit | free - hit) & full
        yield free


def _common_lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` and each beginning of ``a``."""
    for free in _free_bits(a, b):
        pass
    bits = np.frombuffer(free.to_bytes(len(a) // 8 + 1, "little"), np.uint8)
    return np.concatenate(([0], np.cumsum(1 - np.unpackbits(bits, bitorder="little")[:len(a)].astype(np.int64))))


def equal_words(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of a longest common subsequence in both lists.

    Long lists are halved where the best path runs, so memory stays bounded.
    """
    left = right = 0
    shorter = min(len(a), len(b))
    while left < shorter and a[left] == b[left]:
        left += 1
    while right < shorter - left and a[-1 - right] == b[-1 - right]:
        right += 1
    x, y = a[left:len(a) - right], b[left:len(b) - right]
    if len(x) * len(y) <= ALIGN_BITS:
        rows, middle, i, j = list(_free_bits(x, y)), [], len(x), len(y)
        while i and j:
            if rows[j] >> (i - 1) & 1:
                i -= 1
                continue
            j -= 1
            if rows[j] >> (i - 1) & 1:
                i -= 1
                middle.append((i, j))
        middle.reverse()
    elif len(x) > len(y):
        middle = [(i, j) for j, i in equal_words(y, x)]
    else:
        half = len(y) // 2
        cut = int((_common_lengths(x, y[:half]) + _common_lengths(x[::-1], y[half:][::-1])[::-1]).argmax())
        middle = equal_words(x[:cut], y[:half]) + [(i + cut, j + half) for i, j in equal_words(x[cut:], y[half:])]
    return ([(i, i) for i in range(left)] + [(i + left, j + left) for i, j in middle]
            + [(len(a) - i, len(b) - i) for i in range(right, 0, -1)])


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Positions of equal words in both lists, in order, found block by block.

    A block ends at its last run of equal words that is long enough to share a
    seed; without one the block grows.
    """
    run = SEED_WORDS + WINDOW - 1
    pairs, i, j, size = [], 0, 0, ALIGN_WORDS
    while i < len(a) and j < len(b):
        found = equal_words(a[i:i + size], b[j:j + size])
        if i + size < len(a) or j + size < len(b):
            end = len(found)
            while end >= run and (found[end - 1][0] - found[end - run][0] >= run
                                  or found[end - 1][1] - found[end - run][1] >= run):
                end -= 1
            if end < run:
                size *= 2
                continue
            found = found[:end]
        pairs.extend([(i + x, j + y) for x, y in found])
        if i + size >= len(a) and j + size >= len(b):
            break
        i, j, size = i + found[-1][0] + 1, j + found[-1][1] + 1, ALIGN_WORDS
    return pairs


def similar_parts(x: np.ndarray, y: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """(first, last) of the pairs of equal words ``x``, ``y`` that bound each similar part.

    Equal words add to a part and others take from it, weighted so that a sum
    of 0 is a share of ``similarity``.  Parts of maximal sum come first (the
    stack of Ruzzo and Tompa), so unequal text never lengthens one.  Then
    neighbours are joined over short gaps while the whole stays similar.
    """
    if not len(x):
        return []
    gaps = np.maximum(np.diff(x), np.diff(y)) - 1
    begins = np.concatenate(([0], np.flatnonzero(gaps) + 1))
    ends = np.append(begins[1:], len(x)) - 1
    gain = 1 - similarity
    lost = np.concatenate(([0], np.cumsum(gaps))) * similarity
    low, high = begins * gain - lost[begins], (ends + 1) * gain - lost[ends]

    parts: list[tuple] = []
    for new in zip(low.tolist(), high.tolist(), begins.tolist(), ends.tolist()):
        i = len(parts) - 1
        while i >= 0:
            if parts[i][0] >= new[0]:
                i -= 1
            elif parts[i][1] >= new[1]:
                break
            else:
                new = (parts[i][0], new[1], parts[i][2], new[3])
                del parts[i:]
                i -= 1
        parts.append(new)
    joined: list[tuple] = []
    for new in parts:
        if new[3] - new[2] + 1 < SEED_WORDS:
            continue
        while joined and new[1] >= joined[-1][0] and \
                max(x[new[2]] - x[joined[-1][3]], y[new[2]] - y[joined[-1][3]]) <= MAX_GAP:
            before = joined.pop()
            new = (before[0], new[1], before[2], new[3])
        joined.append(new)
    return [(first, last) for _, _, first, last in joined]


def _fetch(key: str, text: str):
    """The words around each wanted span of a document, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                words = T.Words(texts)
                hashes, out = words.hashes().astype(np.uint32), []
                for i, spans in enumerate(rows.column("spans").to_pylist()):
                    low, high = words.first[i], words.first[i + 1]
                    for x in spans:
                        a, b = max(low, low + x["start"] - x["before"]), min(high, low + x["stop"] + x["after"])
                        out.append((x["span"], x["side"], int(low + x["start"] - a),
                                    int(b - low - x["stop"]), hashes[a:b].tobytes()))
                span, side, before, after, value = zip(*out) if out else ([],) * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span, pa.int64()), pa.array(side, pa.int32()), pa.array(before, pa.int32()),
                     pa.array(after, pa.int32()), pa.array(value, pa.binary())],
                    ["span", "side", "before", "after", "words"])

    return run


_PART = ["span", "start", "stop", "ref_start", "ref_stop", "similarity"]


def _align(similarity: float, least: int):
    """The similar parts of each span, in a stream sorted by span and side.

    Positions count from the first word of the span on each side.
    """

    def parts(one: dict, two: dict) -> Iterator[tuple]:
        a, b = (np.frombuffer(x["words"], np.uint32).tolist() for x in (one, two))
        i, j = one["before"], two["before"]
        m, n = len(a) - one["after"], len(b) - two["after"]
        # A span begins and ends with equal words, so what is around it is aligned apart.
        pairs = equal_words(a[:i], b[:j]) + [(i + x, j + y) for x, y in align(a[i:m], b[j:n])] \
            + [(m + x, n + y) for x, y in equal_words(a[m:], b[n:])]
        x, y = np.array(pairs, np.int64).reshape(-1, 2).T
        for first, last in similar_parts(x, y, similarity):
            size = max(x[last] - x[first], y[last] - y[first]) + 1
            if size >= least:
                yield (one["span"], x[first] - i, x[last] + 1 - i, y[first] - j, y[last] + 1 - j,
                       (last - first + 1) / size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["side"] == 0:
                    one = row
                elif one and one["span"] == row["span"]:
                    out.extend(parts(one, row))
                    one = None
            if out:
                yield _columns(_PART, *map(np.array, zip(*out)))

    return run


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    One row per match: ``key``, start_word and end_word (exclusive, counted from
    0), source_id, source_start_word, source_end_word, similarity (the share of
    equal words in order), and passage_start and passage_end: the whole passage,
    where neighbouring matches come from different documents.  "Earlier" means
    a smaller key, so the first occurrence of a passage is only ever a source.
    ``key`` must be a number; rows without one are not compared, and repeats
    within one document or between rows that share a key do not count.
    """
    least = max(SEED_WORDS + 1, min_words // 3)
    given = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    seeds = given.mapInArrow(_find_seeds, "seed long, doc long, pos long, ref long, ref_pos long")
    matches = (seeds.repartition("seed").sortWithinPartitions("seed", "doc", "pos")
               .mapInArrow(_link, "doc long, pos long, ref long, ref_pos long"))
    chains = (matches.select("doc", "ref", (F.col("pos") - F.col("ref_pos")).alias("diagonal"), "pos")
              .repartition("doc").sortWithinPartitions("doc", "ref", "diagonal", "pos")
              .mapInArrow(_chain_matches(min_words, least), "doc long, start long, stop long, ref long, "
                                                 "ref_start long, ref_stop long, before long, after long"))
    chains = stored(chains.withColumn("span", F.xxhash64("doc", "start", "ref", "ref_start")), "passage-chains")
    wanted = chains.select(F.col("doc").alias("id"), F.struct(
        "span", F.lit(0).alias("side"), "start", "stop", "before", "after").alias("x")).union(
        chains.select(F.col("ref").alias("id"), F.struct(
            "span", F.lit(1).alias("side"), F.col("ref_start").alias("start"), F.col("ref_stop").alias("stop"),
            "before", "after").alias("x")))
    spans = stored(wanted.groupBy("id").agg(F.collect_list("x").alias("spans")), "passage-spans")
    aligned = (given.join(broadcast_bounded(spans), "id")
               .mapInArrow(_fetch("id", "text"), "span long, side int, before int, after int, words binary")
               .repartition("span").sortWithinPartitions("span", "side")
               .mapInArrow(_align(similarity, least), "span long, start long, stop long, ref_start long, "
                                                       "ref_stop long, similarity double"))
    found = stored(chains.alias("c").join(aligned.alias("a"), "span").select(
        F.col("doc").alias(key), F.expr("c.start + a.start").alias("start_word"),
        F.expr("c.start + a.stop").alias("end_word"), F.col("ref").alias("source_id"),
        F.expr("c.ref_start + a.ref_start").alias("source_start_word"),
        F.expr("c.ref_start + a.ref_stop").alias("source_end_word"), "similarity").distinct(), "passages")
    by_start = Window.partitionBy(key).orderBy("start_word", "end_word", "source_id", "source_start_word")
    reached = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    joined = found.withColumn("_new", F.coalesce(F.col("start_word") > reached, F.lit(True)).cast("int"))
    joined = joined.withColumn("_passage", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(key, "_passage")
    return (joined.withColumn("passage_start", F.min("start_word").over(whole))
            .withColumn("passage_end", F.max("end_word").over(whole))
            .where(F.col("passage_end") - F.col("passage_start") >= min_words).drop("_new", "_passage"))


def remove_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                           text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the passages that an earlier document has too.

    Documents of which no word is left are dropped; the others keep all their
    columns, and texts without such passages stay as they are.
    """
    names = docs.columns
    free = max(names, key=len) + "_cuts"  # longer than any column of the documents
    cuts = stored(shared_passages(docs, min_words, similarity, text, key)
                  .select(key, F.struct("passage_start", "passage_end").alias("cut"))
                  .groupBy(key).agg(F.collect_set("cut").alias(free)), "passage-cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                words, out, keep = None, {}, np.ones(len(texts), bool)
                for i, spans in enumerate(rows.column(free).to_pylist()):
                    if not spans:
                        continue
                    words = words or T.Words(texts)
                    low, high = words.first[i], words.first[i + 1]
                    parts, at, left = [], words.offsets[i], high - low
                    for a, b in sorted((x["passage_start"], x["passage_end"]) for x in spans):
                        parts.append(words.data[at:words.start[low + a]].tobytes())
                        at = words.start[low + b] if low + b < high else words.end[low + b - 1]
                        left -= b - a
                    parts.append(words.data[at:words.offsets[i + 1]].tobytes())
                    out[i], keep[i] = b"".join(parts).decode(), left > 0
                if out:
                    changed = texts.to_pylist()
                    for i, value in out.items():
                        changed[i] = value
                    rows = rows.set_column(rows.schema.get_field_index(text), text, pa.array(changed, pa.string()))
                yield rows.select(names).filter(pa.array(keep))

    marked = docs.join(broadcast_bounded(cuts), key, "left").select(*[docs[f"`{c}`"] for c in names], free)
    return marked.mapInArrow(cut, docs.schema)
