"""Byte-level BPE encoding in which the cluster encodes each distinct word once.

Texts are split into words with their positions.  The distinct words of the
corpus are shuffled by hash, encoded where they meet, and their ids are joined
back and put together by position.  Decoding joins ids with the bytes of each
token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm import blocks as B
from fareline.llm import text as T
from fareline.llm.chunks import ragged, split_chunks

# The pattern that splits a text before merging, published with this kind of vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 4 << 20


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def _encoding(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=4)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(all token bytes in turn, start and size of each token by id)."""
    ranks = read_ranks(path)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    ordered = sorted(ranks.items(), key=lambda x: x[1])
    for token, rank in ordered:
        sizes[rank] = len(token)
    return np.frombuffer(b"".join(t for t, _ in ordered), np.uint8), np.cumsum(sizes) - sizes, sizes


def _words(texts: pa.Array, parts: int, marks: bool) -> tuple:
    """Distinct words ordered by part, where each part ends, and each position's word."""
    words, first = split_chunks(texts, marks)
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    spans = T.Spans(distinct)
    part = np.searchsorted(B.bounds(parts), spans.hashes(), side="right")
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return (distinct.take(pa.array(order)), np.searchsorted(part[order], np.arange(parts + 1)),
            place[coded.indices.to_numpy()], first)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN,
                     text: str = "text", key: str = "doc_id") -> DataFrame:
    """(``key``, n_tokens, ids) of each row; ids are little-endian unsigned 32-bit numbers.

    No special tokens are added or recognised; null is an empty text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = pattern == SPLIT_PATTERN

    def question(block: pa.RecordBatch) -> list[bytes | None]:
        words, cuts, _, _ = _words(block.column("text"), parts, marks)
        return [B.pack_columns(word=words.slice(a, b - a)) if b > a else None for a, b in zip(cuts, cuts[1:])]

    def answer(asked: list[pa.RecordBatch]) -> list[bytes]:
        coded = pa.concat_arrays([x.column("word") for x in asked]).dictionary_encode()
        found = _encoding(ranks_path, pattern).encode_ordinary
        ids = [found(word) for word in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((t for x in ids for t in x), np.uint32, int(sizes.sum()))
        starts, codes, out, at = np.cumsum(sizes) - sizes, coded.indices.to_numpy(), [], 0
        for x in asked:
            mine = codes[at:at + x.num_rows]
            at += x.num_rows
            ends = np.concatenate(([0], np.cumsum(sizes[mine])))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(ragged(flat, starts[mine], sizes[mine])))
            out.append(B.pack_columns(ids=lists))
        return out

    def finish(block: pa.RecordBatch, answers: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, codes, first = _words(block.column("text"), parts, marks)
        lists = pa.concat_arrays([x.column("ids") for x in answers] or [pa.array([], pa.list_(pa.uint32()))])
        sizes = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        starts, flat = np.cumsum(sizes) - sizes, lists.flatten().to_numpy()
        sums = np.concatenate(([0], np.cumsum(sizes[codes])))[first]
        ids = ragged(flat, starts[codes], sizes[codes]).astype("<u4")
        blob = pa.Array.from_buffers(pa.large_binary(), len(sums) - 1,
                                     [None, pa.py_buffer(sums * 4), pa.py_buffer(ids)])
        yield pa.RecordBatch.from_arrays(
            [block.column("key"), pa.array(np.diff(sums)), blob.cast(pa.binary())], [key, "n_tokens", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return B.ask(B.text_blocks(docs, BLOCK_BYTES, text, key), parts, question, answer, finish,
                 f"`{key}` {kind}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for, as column ``out``."""
    names = [c for c in encoded.columns if c != out]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts, sizes = _token_bytes(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                blobs = [x.as_buffer() or b"" for x in rows.column(ids)]
                decoded = [ragged(flat, starts[t], sizes[t]).tobytes() for t in (np.frombuffer(b, "<u4") for b in blobs)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in names), pa.array(decoded, pa.binary())], [*names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*names).schema)
    return encoded.select(*names).mapInArrow(decode, f"{schema}, `{out}` binary")
