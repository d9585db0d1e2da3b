"""Align the tokens of two vocabularies: which tokens of one cover the text of which of the other.

Both vocabularies cut a text into tokens that end at certain byte offsets.  The
shorter list of ends is searched in the longer one by galloping: doubling steps
bracket each end, and a binary search finds it there.  Ends in both lists cut
the tokens into groups that cover the same bytes; the ranks of neighbouring ends
tell which tokens overlap.

Linked ids are counted over the corpus: each block of documents sends one row
for each distinct pair of ids, however often it occurs there.  The counts are
joined back to the block, where the ids of its documents are waiting.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm import text as T
from fareline.llm.blocks import pack_columns, unpack_columns
from fareline.llm.chunks import ChunkIds, json_encoder, ragged
from fareline.llm.tables import stored
from fareline.session import scratch_path

BLOCK_BYTES = 2 << 20
_STRIDE = 16

RESULT = ("n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


class Vocabulary:
    """Encodes texts and knows the bytes of every token."""

    def __init__(self, encoder: ChunkIds, tokens: list[bytes]):
        self.encoder = encoder
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Which bytes of ``data`` are those of the tokens; both have the same length."""
        return ragged(self.bytes, self.starts[ids], self.sizes[ids]) == data


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` library; special tokens are plain text."""
    from tokenizers import Tokenizer

    # Such files write printable Latin-1 bytes as they are, the others from U+0100 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = Tokenizer.from_file(path).get_vocab()
    table = [b""] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        table[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return Vocabulary(json_encoder(path, specials=False), table)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model.  It puts a blank before a text, so chunks are given without theirs."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
             for i in range(model.get_piece_size()) for piece in [model.id_to_piece(i)]]
    return Vocabulary(ChunkIds(lambda words: model.encode([w.removeprefix(" ") for w in words], num_threads=1)), table)


def gallop(wanted: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Index of the first of ``ends`` that reaches each of ``wanted``; both ascend.

    Every 16th is searched first, and the others start from its place.
    """
    low = np.zeros(len(wanted), np.int64)
    if len(wanted) > _STRIDE:
        low = np.repeat(gallop(wanted[::_STRIDE], ends), _STRIDE)[:len(wanted)]
    high, step, rest = low.copy(), 1, np.arange(len(wanted))
    while len(rest):
        rest = rest[high[rest] < len(ends)]
        rest = rest[ends[high[rest]] < wanted[rest]]
        low[rest] = high[rest] + 1
        high[rest] += step
        step *= 2
    high = np.minimum(high, len(ends))
    rest = np.flatnonzero(low < high)
    while len(rest):
        middle = (low[rest] + high[rest]) // 2
        short = ends[middle] < wanted[rest]
        low[rest[short]] = middle[short] + 1
        high[rest[~short]] = middle[~short]
        rest = rest[low[rest] < high[rest]]
    return low


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(last token of each group in a, and in b; tokens of a, and of b, that overlap)."""
    if len(ends_a) > len(ends_b):
        last_b, last_a, over_b, over_a = align(ends_b, ends_a)
        return last_a, last_b, over_a, over_b
    place = gallop(ends_a, ends_b)
    common = ends_b[place] == ends_a
    first = np.concatenate(([0], (place + common)[:-1]))[:len(place)]
    width = place - first + 1
    over_a = np.repeat(np.arange(len(ends_a)), width)
    over_b = np.arange(len(over_a)) - np.repeat(np.cumsum(width) - width - first, width)
    return np.flatnonzero(common), place[common], over_a, over_b


def _encode(texts: pa.Array, a: Vocabulary, b: Vocabulary) -> tuple[pa.Array, pa.Array]:
    """Ids of each text, with a blank before it, in both vocabularies.

    Empty texts, and texts that the tokens do not spell, have no ids.
    """
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    data, offsets = T.buffer_of(spaced)
    whole = np.diff(offsets) > 1
    found = []
    for side in (a, b):
        ids, sizes = side.encoder.texts(spaced)
        cuts = np.concatenate(([0], np.cumsum(sizes)))
        reach = np.concatenate(([0], np.cumsum(side.sizes[ids])))
        same = np.diff(reach[cuts]) == np.diff(offsets)
        inside = np.repeat(same, np.diff(offsets))
        wrong = np.zeros(len(data) + 1, np.int64)
        hit = np.zeros(len(data), np.int64)
        hit[inside] = ~side.spells(ids[np.repeat(same, sizes)], data[inside])
        np.cumsum(hit, out=wrong[1:])
        whole &= same & (np.diff(wrong[offsets]) == 0)
        found.append((ids, sizes))
    lists = []
    for ids, sizes in found:
        ends = np.concatenate(([0], np.cumsum(sizes * whole)))
        lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids[np.repeat(whole, sizes)], pa.uint32())))
    return lists[0], lists[1]


class _Aligned:
    """The documents of a block with their tokens aligned."""

    def __init__(self, block: pa.RecordBatch, a: Vocabulary, b: Vocabulary):
        self.ids = [block.column(c).flatten().to_numpy() for c in ("a", "b")]
        self.cuts = [block.column(c).offsets.to_numpy().astype(np.int64) for c in ("a", "b")]
        ends = [np.cumsum(side.sizes[ids]) for side, ids in zip((a, b), self.ids)]
        self.last_a, self.last_b, over_a, over_b = align(*ends)
        self.doc = np.searchsorted(self.cuts[0], over_a, side="right") - 1
        self.pairs, self.code = np.unique(
            self.ids[0][over_a].astype(np.int64) << 32 | self.ids[1][over_b], return_inverse=True)

    def documents_by_pair(self) -> np.ndarray:
        """In how many documents each pair of ids is linked."""
        return np.bincount(np.unique(self.doc * len(self.pairs) + self.code) % max(len(self.pairs), 1),
                           minlength=len(self.pairs))

    def groups(self) -> list[str]:
        """The groups of each document, as in ``1,2|3;4|5,6``."""
        n_a, n_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        order = np.empty(len(self.ids[0]) + len(self.ids[1]), np.int64)
        for side, (ids, last, ahead, n) in enumerate((
                (self.ids[0], self.last_a, self.last_b + 1 - n_b, n_a), (self.ids[1], self.last_b, self.last_a + 1, n_b))):
            code = ids.astype(np.int64) * 3
            code[last] += 1 + side
            order[np.arange(len(ids)) + np.repeat(ahead, n)] = code
        distinct, place = np.unique(order, return_inverse=True)
        names = np.array([f"{i // 3}{',|;'[i % 3]}" for i in distinct.tolist()], object)
        parts, cuts = names[place].tolist(), (self.cuts[0] + self.cuts[1]).tolist()
        return ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]


def _encoded_blocks(docs: DataFrame, tokenizer: str, model: str, text: str, key: str) -> DataFrame:
    """(block, ids): the keys and ids of about 2 MB of texts, in a table bucketed by block."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, block = byte_level_vocabulary(tokenizer), piece_vocabulary(model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in T.text_slices(batch, text, BLOCK_BYTES):
                ids_a, ids_b = _encode(texts, a, b)
                value = pack_columns(key=rows.column(key), a=ids_a, b=ids_b)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "ids": pa.array([value], pa.binary())})
                block += 1

    spark = docs.sparkSession
    name = f"aligned_blocks_{uuid.uuid4().hex}"
    (docs.select(key, text).mapInArrow(encode, "block long, ids binary").write
     .option("compression", "none").option("path", scratch_path(spark, "aligned-blocks"))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").format("parquet").saveAsTable(name))
    return spark.table(name)


def linked_ids(blocks: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """(block, pair, n): the documents of each block that link a pair of ids (a in the upper 32 bits)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_vocabulary(tokenizer), piece_vocabulary(model)
        for batch in batches:
            for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids")):
                found = _Aligned(unpack_columns(ids.as_buffer()), a, b)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.pairs), block)), pa.array(found.pairs),
                     pa.array(found.documents_by_pair())], ["block", "pair", "n"])

    return blocks.mapInArrow(count, "block long, pair long, n long")


def align_tokenizers(docs: DataFrame, tokenizer: str, model: str,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """Align a byte-level vocabulary (a) with a SentencePiece model (b) over all texts.

    One row per row of ``docs``: ``key``, the tokens of both, the groups that
    cover equal bytes (``groups`` lists the ids, as in ``1,2|3;4|5,6``), the
    overlapping pairs of tokens, how many of them are the most common link of
    their id in a (``n_best``, ties included), and ``count_sum``, the documents of
    the corpus that hold each link, summed.  Null and empty texts, and texts that
    one of the vocabularies does not give back, have zeros and no groups.
    """
    blocks = _encoded_blocks(docs, tokenizer, model, text, key)
    linked = stored(linked_ids(blocks, tokenizer, model), "linked-ids")
    counts = stored(linked.groupBy("pair").agg(F.sum("n").alias("n")), "link-counts")
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    ranked = counts.join(most, F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = linked.select("block", "pair").join(ranked, "pair")

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        a, b = byte_level_vocabulary(tokenizer), piece_vocabulary(model)
        answers = answers.sort_by("pair")
        n, best = (answers[c].to_numpy().astype(np.int64) for c in ("n", "best"))
        out = []
        for ids in block["ids"]:
            rows = unpack_columns(ids.as_buffer())
            found = _Aligned(rows, a, b)
            links = np.searchsorted(found.doc, np.arange(rows.num_rows + 1))

            def per_doc(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[links])

            n_groups = np.diff(np.searchsorted(found.last_a, found.cuts[0]))
            out.append(pa.table([rows.column("key"), *map(pa.array, (
                np.diff(found.cuts[0]), np.diff(found.cuts[1]), n_groups, np.diff(links),
                per_doc(best[found.code]), per_doc(n[found.code]), found.groups()))], names))
        return pa.concat_tables(out)

    kind = docs.schema[key].dataType.simpleString()
    names = [key, *(c.split()[0] for c in RESULT.split(", "))]
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(finish, f"`{key}` {kind}, {RESULT}"))
