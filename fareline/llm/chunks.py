"""Cut texts where any of the supported tokenizers may be applied piece by piece.

A cut stands before a blank that follows a character other than white space.
No token reaches across such a place, so the tokens of a text are those of its
chunks in turn, and a chunk that occurs often is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from fareline.llm.text import buffer_of

# First two UTF-8 bytes of characters that are white space (or, E2 96, hold the
# sign U+2581 that stands for a blank in some vocabularies), and their neighbours.
_WIDE_SPACES = ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE2, 0x96), (0xE3, 0x80))
# Marks that begin a token of their own after a letter in byte-level vocabularies.
MARKS = "!#$%&*,.:;?"
_IS_MARK = np.isin(np.arange(256), np.frombuffer(MARKS.encode(), np.uint8))
_IS_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


def _mark_cuts(data: np.ndarray) -> np.ndarray:
    """Places before a mark that follows a letter, or before a line break that follows either."""
    at = np.flatnonzero(_IS_MARK[data] | (data == 10))
    at = at[at >= 2]
    before, two_before = data[at - 1], data[at - 2]
    # C3 begins the letters from U+00C0 to U+00FF, and two signs among them.
    latin = (two_before == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    return at[_IS_LETTER[before] | latin | ((data[at] == 10) & _IS_MARK[before])]


def split_chunks(texts: pa.Array, marks: bool = False) -> tuple[pa.Array, np.ndarray]:
    """(chunks, first): the chunks of text ``i`` are ``first[i]:first[i + 1]``.

    ``marks`` adds cuts between a word and the mark or line break behind it, where
    byte-level vocabularies begin a token.  Fewer chunks are then distinct.
    """
    data, offsets = buffer_of(texts)
    at = np.flatnonzero(data == 32)
    at = at[at >= 1]
    at = at[data[at - 1] > 32]
    wide = at[data[at - 1] >= 0x80]
    bad = (data[wide - 2] == 0xC2) & np.isin(data[wide - 1], (0x85, 0xA0))
    for a, b in _WIDE_SPACES:
        bad |= (data[wide - 3] == a) & (data[wide - 2] == b)
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    cut[wide[bad]] = False
    ahead = at[at + 2 < len(data)]
    cut[ahead[(data[ahead + 1] == 0xE2) & (data[ahead + 2] == 0x96)]] = False
    # A blank that ends a text stays with what stands before it.
    cut[np.maximum(offsets[1:] - 1, 0)] = False
    if marks:
        cut[_mark_cuts(data)] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    size = len(starts) - 1
    chunks = pa.Array.from_buffers(pa.large_string(), max(size, 0), [
        None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    return chunks, np.searchsorted(starts, offsets)


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``values[s:s + n]`` for each start and size."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class ChunkIds:
    """Token ids of chunks, each encoded once and remembered up to ``capacity`` chunks.

    ``token_bytes`` holds the number of bytes of each token, if these add up to
    the bytes of a text.  New chunks are then encoded together as one text.
    ``marks`` is that of :func:`split_chunks`.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]],
                 capacity: int = 1_000_000, token_bytes: np.ndarray | None = None, marks: bool = False):
        self.encode, self.capacity, self.token_bytes, self.marks = encode, capacity, token_bytes, marks
        self._clear()

    def _clear(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.uint32)]
        self.sizes = [np.zeros(0, np.int64)]

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((t for ids in found for t in ids), np.uint32, int(sizes.sum())), sizes

    def _encode_joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks from inside of texts as one text, and cut its ids where the chunks end."""
        ids = np.array(self.encode(["".join(words)])[0], np.uint32)
        reached = np.cumsum(self.token_bytes[ids])
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in words), np.int64, len(words)))
        last = np.searchsorted(reached, ends)
        if last[-1] >= len(ids) or (reached[last] != ends).any():
            return self._encode_each(words)
        return ids, np.diff(last, prepend=-1)

    def _learn(self, words: list[str]) -> None:
        inner = []
        if self.token_bytes is not None:
            start = (" ", "\n") if self.marks else " "
            inner = [w for w in words if w.startswith(start) and not w[-1].isspace()]
            words = [w for w in words if not w.startswith(start) or w[-1].isspace()]
        for encode, part in [(self._encode_joined, inner[i:i + 1000]) for i in range(0, len(inner), 1000)] + \
                [(self._encode_each, words[i:i + 5000]) for i in range(0, len(words), 5000)]:
            flat, sizes = encode(part)
            self.known.update(zip(part, range(len(self.known), len(self.known) + len(part))))
            self.ids.append(flat)
            self.sizes.append(sizes)
        self.ids, self.sizes = [np.concatenate(self.ids)], [np.concatenate(self.sizes)]

    def lookup(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, starts, sizes): the ids of word ``i`` are ``ids[starts[i]:][:sizes[i]]``."""
        if len(self.known) > self.capacity:
            self._clear()
        if missing := [w for w in words if w not in self.known]:
            self._learn(missing)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[0]
        return self.ids[0], (np.cumsum(sizes) - sizes)[at], sizes[at]

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, number of ids of each text)."""
        chunks, first = split_chunks(texts, self.marks)
        coded = chunks.dictionary_encode()
        ids, starts, sizes = self.lookup(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        sizes = sizes[codes]
        sums = np.concatenate(([0], np.cumsum(sizes)))
        return ragged(ids, starts[codes], sizes), np.diff(sums[first])


_encoders: dict[tuple[str, bool], ChunkIds] = {}


def json_encoder(path: str, specials: bool = True) -> ChunkIds:
    """The encoder of a tokenizer file of the ``tokenizers`` library, kept by the worker.

    No special tokens are added; their strings inside a text become special
    tokens, as the library does by default, or plain text without ``specials``.
    """
    if (path, specials) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        model = Tokenizer.from_file(path)
        model.no_truncation()
        model.no_padding()
        model.encode_special_tokens = not specials
        sizes, marks = None, False
        if model.normalizer is None and isinstance(model.pre_tokenizer, ByteLevel):
            # Such vocabularies write each byte as one character.
            tokens = model.get_vocab()
            sizes = np.zeros(max(tokens.values()) + 1, np.int64)
            sizes[list(tokens.values())] = [len(t) for t in tokens]
            added = model.get_added_tokens_decoder()
            for i, token in added.items():
                sizes[i] = len(token.content.encode())
            marks = not any(c in token.content for token in added.values() for c in MARKS)
        _encoders[path, specials] = ChunkIds(lambda words: [
            x.ids for x in model.encode_batch_fast(words, add_special_tokens=False)], token_bytes=sizes, marks=marks)
    return _encoders[path, specials]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
