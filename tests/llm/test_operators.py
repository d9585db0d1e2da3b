"""Each corpus operator against a plain Python version, on small rows with odd ones among them."""

import hashlib
import math
import random
import re
import struct
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fareline.llm import (backoff, byte_bpe, exact, packing, passages, quality, simhash, token_counts,
                          token_files, url_filter)
from fareline.llm.chunks import tokenizer_file
from fareline.session import scratch_path

SCHEMA = "doc_id long, text string, kept string, start string, ids string, cuts string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts made up for the tests: prose of random words, copies, near copies and odd ones."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdeéñß", k=draw.randint(1, 9))) for _ in range(900)]
    prose = [" ".join(draw.choices(words, k=n)) for n in (80, 120, 200, 400, 60, 90, 3000)]
    changed = prose[3].split()
    changed[200] = "changed"
    return prose + [
        prose[0], prose[1], prose[1], " ".join(changed), None, "", " ", "  two  blanks ", "one", "a b", "\n\n",
        "line again here\n" * 30, "start " + prose[2] + "\nend of it", "<|endoftext|> a <|endoftext|>",
        " x　 y ▁ z 🙂", "#hash $1 %|<>"]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]  # one row twice


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def collected(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def u32(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_quality_measures(docs, rows, none):
    def plain(text):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(grams)
        inside = {i + j for i, g in enumerate(grams) if count[g] > 1 for j in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), \
            len(lines) - len(set(lines)), len(inside)

    got = quality.quality_metrics(docs)
    assert collected(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") \
        == sorted((i, *plain(t)) for i, t in rows)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert collected(kept, "doc_id") == collected(got.where("kept"), "doc_id")
    assert {0, 1, 2, 3, 6} <= {r.doc_id for r in kept.collect()}
    assert quality.keep_good_documents(none).count() == quality.quality_metrics(none).count() == 0


def test_exact_duplicates_and_later_loads(spark, docs, rows, none):
    group = defaultdict(list)
    for i, t in rows:
        group[t or ""].append(i)
    want = sorted((i, max(group[t or ""]), len(group[t or ""]), max(group[t or ""]) == i,
                   hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    index = exact.DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert collected(exact.deduplicate(docs, index), *columns) == want
    again = docs.withColumn("doc_id", F.col("doc_id") + 1000)
    later = exact.deduplicate(again, exact.DigestIndex(spark, index.path, buckets=4)).collect()
    assert not any(r.kept for r in later)
    assert {r.keep_id for r in later} == {w[1] for w in want}
    kept = exact.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and collected(kept, "doc_id") == sorted((max(g),) for g in group.values())
    named = exact.drop_exact_duplicates(docs.withColumnsRenamed({"kept": "id", "start": "digest", "ids": "_id"}))
    assert {(r.id, r.digest, r._id) for r in named.collect()} == {("x", "x", "x")}
    assert exact.deduplicate(none).count() == exact.drop_exact_duplicates(none).count() == 0


def linked(prints, distance):
    root = list(range(len(prints)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return [find(a) for a in range(len(prints))]


def test_simhash_groups(docs, rows, none):
    def plain(text):
        words = WORD.findall((text or "").encode().lower().decode())
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    ordered = sorted(rows, key=lambda r: r[0])
    prints = [plain(t) for _, t in ordered]
    want = sorted((i, f"{p:016x}", ordered[c][0]) for (i, _), p, c in zip(ordered, prints, linked(prints, 4)))
    assert collected(simhash.near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id") == want
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {w[2] for w in want} and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(none).count() == 0


def test_large_cells_are_split_without_losing_links(spark):
    draw = random.Random(3)
    prints = {0}
    while len(prints) < 300:  # a dense group around zero, made up for the test
        prints.add(sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))))
    prints |= {draw.getrandbits(63) for _ in range(50)}
    prints = sorted(prints)
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    place = {p: i for i, p in enumerate(prints)}
    root = list(range(len(prints)))

    def find(a):
        while root[a] != a:
            a = root[a]
        return a

    for a, b in simhash.fingerprint_links(df, 4, cell_rows=40).collect():
        a, b = a % (1 << 64), b % (1 << 64)
        assert (a ^ b).bit_count() <= 4
        x, y = find(place[a]), find(place[b])
        root[max(x, y)] = min(x, y)
    assert [find(i) for i in range(len(prints))] == linked(prints, 4)


def test_token_counts(docs, rows, none):
    import sentencepiece

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted((i, len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t in rows)
    for size in (1, 50):
        got = token_counts.token_counts(docs, path, limit=100, table_size=size)
        assert collected(got, "doc_id", "n_bytes", "n_tokens", "over_limit") == want
    assert token_counts.token_counts(none, path).count() == 0


def test_byte_bpe_round_trip(docs, rows, none):
    import tiktoken

    path = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                              special_tokens={})
    got = byte_bpe.decode_ids(byte_bpe.encode_documents(docs, path), path)
    assert collected(got, "doc_id", "n_tokens", "ids", "decoded") == sorted(
        (i, len(x := plain.encode_ordinary(t or "")), u32(x), (t or "").encode()) for i, t in rows)
    assert byte_bpe.encode_documents(none, path).count() == 0


@pytest.fixture(scope="module")
def token_ids(rows):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    return [(i, model.encode(t or "", add_special_tokens=False).ids) for i, t in rows]


def test_token_files(spark, docs, token_ids, none):
    path, model = scratch_path(spark, "test-token-files"), tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, path, model, end_id=2)
    want, at = [], 0
    for i, ids in sorted(token_ids):
        want.append((i, at, len(ids) + 1, u32([*ids, 2])))
        at += len(ids) + 1
    assert collected(token_files.read_token_files(spark, path), "doc_id", "start", "n_tokens", "ids") == want
    empty = scratch_path(spark, "test-token-files")
    token_files.write_token_files(none, empty, model, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("ids", [[], [0], [2**32 - 1], [7] * 300, [0] * 127 + [2**32 - 1], list(range(0, 10**6, 999))])
def test_blocks_give_back_their_ids(ids):
    data, starts = token_files.pack_blocks(np.array(ids, np.uint32))
    assert token_files.unpack_blocks(data, starts)[:len(ids)].tolist() == ids


def test_packing_is_whole_gapless_and_tight(docs, token_ids, none):
    model = tokenizer_file("byte_bpe_50k.json")
    got = packing.pack_documents(docs, model, capacity=256).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 256)
        pieces[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
    for i, ids in token_ids:
        copies = sum(1 for j, _ in token_ids if i == j)
        assert b"".join(x for _, x in sorted(pieces[i])[::copies]) == u32([*ids, 0])
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(places) <= math.ceil(sum(r.length for r in got) / 256) + 1
    assert packing.pack_documents(none, model).count() == 0


def test_backoff_scores(docs, rows, none):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    count = Counter(tuple(w[j:j + n]) for _, w in words for n in (1, 2, 3) for j in range(len(w) - n + 1))
    total = sum(len(w) for _, w in words)

    def score(w, j):
        top = min(j + 1, 3)
        for n in range(top, 1, -1):
            gram = tuple(w[j - n + 1:j + 1])
            if count[gram] >= 2:
                return math.log(count[gram] / count[gram[:-1]]) + (top - n) * math.log(0.4)
        return math.log(count[(w[j],)] / total) + (top - 1) * math.log(0.4)

    got = collected(backoff.backoff_scores(docs), "doc_id", "n_words", "log_score")
    want = sorted((i, len(w), sum(score(w, j) for j in range(len(w)))) for i, w in words)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])
    assert backoff.backoff_scores(none).count() == 0


def test_shared_passages_are_found_and_cut(spark, none):
    draw = random.Random(5)

    def prose(n):  # made-up words, so that nothing repeats by chance
        return [f"w{draw.getrandbits(40):x}" for _ in range(n)]

    passage, fuzzy = prose(70), prose(100)
    changed = [*fuzzy[:50], "other", *fuzzy[51:]]
    own = {i: (prose(60), prose(60)) for i in range(6)}
    middle = {0: passage, 1: passage, 2: fuzzy, 3: changed, 4: prose(40), 5: passage}
    rows = [(i, " ".join([*a, *middle[i], *b])) for i, (a, b) in own.items()] + [(6, " ".join(passage)), (7, None)]
    df = spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], SCHEMA)
    got = {(r.doc_id, r.passage_start, r.passage_end) for r in passages.shared_passages(df).collect()}
    assert got == {(1, 60, 130), (5, 60, 130), (3, 60, 160), (6, 0, 70)}
    rest = {r.doc_id: r.text for r in passages.remove_shared_passages(df).collect()}
    texts = dict(rows)
    assert rest == {i: " ".join(sum(own[i], [])) if i in (1, 3, 5) else texts[i] for i in (0, 1, 2, 3, 4, 5, 7)}
    assert {r.cuts for r in passages.remove_shared_passages(df).collect()} == {"x"}
    assert passages.remove_shared_passages(none).count() == 0


def test_equal_words_are_a_longest_common_subsequence(monkeypatch):
    draw = random.Random(1)
    for _ in range(50):
        a, b = ([draw.randrange(5) for _ in range(draw.randrange(1, 20))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        for bits in (1 << 24, 20):  # at once, and in halves
            monkeypatch.setattr(passages, "ALIGN_BITS", bits)
            pairs = passages.equal_words(a, b)
            assert len(pairs) == table[-1][-1]
            assert all(a[i] == b[j] for i, j in pairs)
            assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


@pytest.mark.parametrize("between", [20, 40, 60, 90, 150])
def test_two_passages_with_own_text_between_are_both_cut(spark, between):
    draw = random.Random(between)

    def prose(n):  # made-up words, so that nothing repeats by chance
        return [f"w{draw.getrandbits(40):x}" for _ in range(n)]

    head, foot = prose(60), prose(60)
    own = [(prose(30), prose(between), prose(30)) for _ in range(2)]
    rows = [(i, " ".join([*a, *head, *b, *foot, *c]), "x", "x", "x", "x") for i, (a, b, c) in enumerate(own)]
    got = {(r.doc_id, r.passage_start, r.passage_end)
           for r in passages.shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    # Up to a fifth of a passage may differ.
    apart = {(1, 30, 90), (1, 90 + between, 150 + between)}
    assert got == ({(1, 30, 150 + between)} if between <= 30 else apart)


def test_common_phrases_do_not_hide_the_source_of_a_passage(spark):
    draw = random.Random(8)

    def prose(n):  # made-up words, so that nothing repeats by chance
        return [f"w{draw.getrandbits(40):x}" for _ in range(n)]

    passage = prose(60)
    # Later documents have all five-word phrases of the passage but those from word 22 to 37.
    phrases = [[*prose(12), *passage[i:i + 5], *prose(12)] for i in range(56) if not 22 <= i <= 33]
    texts = [[*prose(30), *passage, *prose(30)], *phrases, [*prose(30), *passage, *prose(30)]]
    df = spark.createDataFrame([(i, " ".join(t), "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.source_id, r.start_word, r.end_word) for r in passages.shared_passages(df).collect()}
    assert got == {(len(texts) - 1, 0, 30, 90)}


def test_passages_with_changed_words_are_found(spark):
    draw = random.Random(9)

    def prose(n):  # made-up words, so that nothing repeats by chance
        return [f"w{draw.getrandbits(40):x}" for _ in range(n)]

    texts = []
    for changes in [4] * 20 + [8] * 20 + [12] * 20:
        passage = prose(80)
        copy = list(passage)
        for i in draw.sample(range(80), changes):
            copy[i] = "other"
        texts += [[*prose(30), *passage, *prose(30)], [*prose(30), *copy, *prose(30)]]
    df = spark.createDataFrame([(i, " ".join(t), "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)
    got = {(r.doc_id, r.source_id) for r in passages.shared_passages(df).collect()}
    assert got == {(i + 1, i) for i in range(0, len(texts), 2)}


def test_url_lists_hold_as_of_the_fetch(spark):
    changes = spark.createDataFrame([  # made-up hosts
        ("Bad.example", "spam", 10, "added"), ("bad.example", "spam", 20, "removed"),
        ("bad.example", "spam", 30, "added"), ("x.bad.example", "adult", 5, "added"), (None, "spam", 1, "added")],
        "domain string, category string, t long, action string").withColumn("changed_at", F.timestamp_seconds("t"))
    captures = spark.createDataFrame([
        (1, "http://u@BAD.example:80/a", 10), (2, "https://bad.example", 20), (3, "//x.bad.example./", 35),
        (4, "http://notbad.example", 35), (5, None, 35), (6, "http://bad.example", None), (7, "http://bad.example", 9)],
        "page_id long, url string, t long").withColumn("fetched_at", F.timestamp_seconds("t"))
    got = {r.page_id: (r.blocked, r.categories, r.matched_domain)
           for r in url_filter.filter_captures(captures, changes).collect()}
    free = (False, [], None)
    assert got == {1: (True, ["spam"], "bad.example"), 2: free, 3: (True, ["adult", "spam"], "x.bad.example"),
                   4: free, 5: free, 6: free, 7: free}


def test_chunks_encoded_together_give_the_ids_of_whole_texts():
    import os

    import pyarrow as pa
    from tokenizers import Tokenizer

    from fareline.llm.chunks import json_encoder

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Made-up texts with unusual white space, special strings and other scripts.
    texts = ["", " ", "  a", "a ", "a  b", " x y", "x　 y", "<|endoftext|> a <|endoftext|>b", "é è 日本 語\n \n x",
             "it's  'll do", "\x1c a\x1f b", "a" * 3000 + " b", "\u0085 a b", "x  y z "]
    draw = random.Random(3)
    parts = ["don't", "'s", "word.", "a.'s", "é.", "×.", "$5", "a$$$", "\n", "\n\n", "\r\n", " ", "x<|endoftext|>.", "1.5"]
    texts += ["".join(draw.choices(parts, k=12)) for _ in range(500)]
    ids, sizes = json_encoder(path).texts(pa.array(texts, pa.large_string()))
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]
