"""Quality rules: reject documents that are short or mostly repeat themselves.

Words, lines and n-grams are hashed for many texts at once
(:mod:`fareline.llm.text`); rolling hashes of several n-gram lengths show
which characters stand inside an n-gram or line that the same text had before.
Each document is judged on its own, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fareline.llm import text as T

MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
NGRAM_LENGTHS = (5, 6, 7, 8, 9, 10)
# Largest share of a text's word characters inside n-grams, or inside lines, that
# occurred before in it.  One sentence repeated in a short text stays below it.
MAX_DUP_CHARS = 0.20

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, base_failed boolean, kept boolean, dup_line_chars long, "
           + ", ".join(f"dup_{n}gram_chars long" for n in NGRAM_LENGTHS))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures of a run of texts, by column name."""
    words = T.Words(texts)
    doc, n = words.doc, len(texts)
    hashes, chars = words.hashes(), words.code_points()
    symbols = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(_IS_SYMBOL[words.data], out=symbols[1:])
    n_words, word_chars = np.diff(words.first), T.per_text(words, chars)

    breaks = np.flatnonzero(words.data == 10)
    line_start = np.union1d(words.offsets[:-1], breaks + 1)
    line_start = line_start[line_start < len(words.data)]
    line_end = np.append(line_start[1:], len(words.data))
    ends_in_break = np.isin(line_end - 1, breaks) if len(breaks) else np.zeros(len(line_end), bool)
    first_word = np.searchsorted(words.start, line_start)
    last_word = np.searchsorted(words.start, line_end)
    filled = last_word > first_word
    line_start, line_end = line_start[filled], (line_end - ends_in_break)[filled]
    first_word, last_word = first_word[filled], last_word[filled]
    line_doc = doc[first_word]
    _, line_again = T.repeated(words.span_hash(line_start, line_end), line_doc)
    char_sums = np.concatenate(([0], np.cumsum(chars)))
    line_chars = (char_sums[last_word] - char_sums[first_word])[line_again]

    grams = T.ngram_hashes(hashes, 3)
    at = np.flatnonzero(T.within(doc, 3))
    every, _ = T.repeated(grams[at], doc[at])
    repeats = at[every]
    out = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(symbols[words.offsets]),
        "n_dup_lines": np.bincount(line_doc[line_again], minlength=n),
        "n_repeat_words": T.per_text(words, T.covered(repeats, 3, len(doc))),
    }
    out["base_failed"] = (n_words < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PCT * n_words)
    out["dup_line_chars"] = np.bincount(line_doc[line_again], line_chars, n).astype(np.int64)
    kept = ~out["base_failed"] & (out["dup_line_chars"] <= MAX_DUP_CHARS * word_chars)
    for size in NGRAM_LENGTHS:
        # An n-gram can only repeat where its first three words do.
        at = repeats[repeats + size <= len(doc)]
        at = at[doc[at] == doc[at + size - 1]]
        _, later = T.repeated(T.ngram_hashes_at(hashes, at, size), doc[at])
        inside = T.covered(at[later], size, len(doc))
        out[f"dup_{size}gram_chars"] = dup = T.per_text(words, chars * inside)
        kept &= dup <= MAX_DUP_CHARS * word_chars
    out["kept"] = kept
    return out


def quality_metrics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its key, the measures and the verdict ``kept``.

    Null and empty texts have no words and fail.  Repeated rows are judged
    each on their own; other columns of ``docs`` are not read.
    """
    names = [c.split()[0] for c in METRICS.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                found = measure(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(key), *(pa.array(found[c]) for c in names)], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(judge, f"`{key}` {kind}, {METRICS}")


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in T.text_slices(batch, text):
                yield rows.filter(pa.array(measure(texts)["kept"]))

    return docs.mapInArrow(select, docs.schema)
