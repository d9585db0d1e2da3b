"""Jaccard links against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from fareline.llm import jaccard


def shingles(text, size=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, pct=80):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= pct * len(sets[i] | sets[j]):
            root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[top(i)] = min(key, least.get(top(i), key))
    return [(key, len(s), least.get(top(i), key)) for i, ((key, _), s) in enumerate(zip(rows, sets))]


def made_up_copies(n_groups=25, seed=5):
    """Texts with copies that have some words changed, so that similarities lie around the limit."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(4000)]
    common = draw.choices(words, k=60)
    texts = []
    for g in range(n_groups):
        base = draw.choices(words, k=draw.choice((4, 5, 6, 8, 9, 10, 12, 20, 40, 80, 200, 700)))
        if g % 3 == 0:
            base = common + base
        for _ in range(draw.randint(1, 9)):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(copy) // 25))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            if draw.random() < 0.3:
                copy += draw.choices(words, k=draw.randint(1, 3))
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    return texts


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))


def test_groups_match_a_comparison_of_all_pairs(spark, odd_docs, odd_rows, no_docs):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(made_up_copies())]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows[len(odd_rows):], "doc_id long, text string"))
    want = plain_groups(rows)
    assert 40 < sum(c != k for k, _, c in want) < len(want) - 40
    assert ordered(map(tuple, jaccard.similar_documents(docs).collect())) == ordered(want)
    assert jaccard.similar_documents(no_docs).count() == 0


def test_linked_sets_always_have_an_equal_segment():
    texts = made_up_copies(120, 8)
    hashes, n = jaccard.shingle_sets(pa.array(texts, pa.large_string()))
    keys, owners = jaccard.segment_keys(hashes, n, jaccard.Bands(int(n.max())))
    segments = [set(keys[owners == i].tolist()) for i in range(len(texts))]
    sketches = jaccard.dense_sketches(hashes, n).view(np.uint64)
    linked = 0
    sets = [shingles(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] != sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            linked += 1
            assert segments[i] & segments[j]
            assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(sets[i] ^ sets[j])
    assert linked > 100


def test_sets_are_sent_to_few_segments():
    texts = [t for t in made_up_copies(60, 3) if len(t.split()) > 30]
    hashes, n = jaccard.shingle_sets(pa.array(texts, pa.large_string()))
    keys, _ = jaccard.segment_keys(hashes, n, jaccard.Bands(int(n.max())))
    assert len(keys) < 0.42 * n.sum()


def made_up_near_copies(n_copies=60, seed=4):
    """Copies of one text with words changed: some are linked, others just miss."""
    draw = random.Random(seed)
    base = [f"w{i}" for i in range(200)]
    return [" ".join(draw.choice(("x", "y", "z")) if draw.random() < rate else w for w in base)
            for rate in draw.choices((0.005, 0.02, 0.04), k=n_copies)]


def test_near_copies_give_a_row_for_each_set_and_not_for_each_pair(spark):
    hashes, n = jaccard.shingle_sets(pa.array(made_up_near_copies(), pa.large_string()))
    sets = np.split(hashes, np.cumsum(n)[:-1])
    rows = spark.createDataFrame([(1, i, s.tobytes()) for i, s in enumerate(sets)], "block long, set long, shingles binary")
    found = jaccard.connections(rows, 80).collect()
    assert 20 < len(found) < len(sets)
    assert len({r.b for r in found}) == len(found)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_SETS", 15)
    monkeypatch.setattr(jaccard, "GROUP_SHINGLES", 3000)
    rows = list(enumerate(made_up_near_copies()))
    want = plain_groups(rows)
    assert 3 < len({c for _, _, c in want}) < len(rows) - 20
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert ordered(map(tuple, jaccard.similar_documents(docs).collect())) == ordered(want)
