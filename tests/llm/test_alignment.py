"""Tokenizer alignment against plain loops over both tokenizers' output."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fareline.llm import alignment
from fareline.llm.chunks import tokenizer_file


def plain_alignment(rows):
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_of = {}
    for x in range(256):  # one byte as the vocabulary writes it
        shown = 0x21 <= x < 0x7F or 0xA1 <= x < 0xAD or x >= 0xAE
        byte_of[chr(x) if shown else chr(256 + sum(not (0x21 <= y < 0x7F or 0xA1 <= y < 0xAD or y >= 0xAE)
                                                   for y in range(x)))] = x
    documents = []
    for key, text in rows:
        spaced = (" " + (text or "")).encode()
        tokens_a = a.encode(" " + (text or ""), add_special_tokens=False)
        bytes_a = [bytes(byte_of[c] for c in t) for t in tokens_a.tokens]
        ids_b = b.encode(text or "")
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != spaced or b"".join(bytes_b) != spaced:
            documents.append((key, [], [], [], ""))
            continue
        spans = []
        for parts in (bytes_a, bytes_b):
            ends = np.cumsum([len(p) for p in parts]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = [(i, j) for i, (s, e) in zip(tokens_a.ids, spans[0]) for j, (u, v) in zip(ids_b, spans[1])
                 if max(s, u) < min(e, v)]
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, span) if low < e <= high)
                   for ids, span in ((tokens_a.ids, spans[0]), (ids_b, spans[1]))]
                  for low, high in zip([0, *cuts], cuts)]
        documents.append((key, tokens_a.ids, ids_b, links, ";".join("|".join(g) for g in groups)))
    count = Counter(link for d in documents for link in set(d[3]))
    most = Counter()
    for (i, _), n in count.items():
        most[i] = max(most[i], n)
    return [(key, len(x), len(y), groups.count("|"), len(links), sum(count[k] == most[k[0]] for k in links),
             sum(count[k] for k in links), groups) for key, x, y, links, groups in documents]


def ordered(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def test_all_measures_match_plain_loops(odd_docs, odd_rows, no_docs):
    short = [(i, t) for i, t in odd_rows if len(t or "") < 5000]
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    got = alignment.align_tokenizers(odd_docs.where("text IS NULL OR length(text) < 5000"), *files)
    want = plain_alignment(short)
    assert sum(r[1] > 0 for r in want) > 10 and sum(r[1] == 0 for r in want) > 3
    assert ordered(map(tuple, got.collect())) == ordered(want)
    assert alignment.align_tokenizers(no_docs, *files).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 300), min_size=1), st.sets(st.integers(1, 300), min_size=1))
def test_galloping_finds_the_groups_and_overlaps_of_any_two_lists(a, b):
    a, b = np.array(sorted(a | {301})), np.array(sorted(b | {301}))
    assert alignment.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
    last_a, last_b, over_a, over_b = alignment.align(a, b)
    common = np.intersect1d(a, b)
    assert a[last_a].tolist() == b[last_b].tolist() == common.tolist()
    starts = [np.concatenate(([0], x[:-1])) for x in (a, b)]
    want = {(i, j) for i in range(len(a)) for j in range(len(b))
            if max(starts[0][i], starts[1][j]) < min(a[i], b[j])}
    assert len(over_a) == len(want) and set(zip(over_a.tolist(), over_b.tolist())) == want
