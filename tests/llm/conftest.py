"""Small tables of texts made up for the tests, with odd ones among them."""

import random

import pytest

SCHEMA = "doc_id long, text string, kept string, n string, pair string, block string, fingerprint string"


@pytest.fixture(scope="session")
def odd_rows():
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeéñß", k=draw.randint(1, 9))) for _ in range(600)]
    prose = [" ".join(draw.choices(words, k=n)) for n in (5, 40, 120, 300, 2500)]
    texts = prose + [
        prose[2], prose[2] + " more", None, "", " ", "one", "  two  blanks ", "a  b", "\n\n", " x　 y ▁ z 🙂", "tab\there",
        "<|endoftext|> a <s> b </s><unk>", "it's 1.5 $5, №7 ½ ﬁne é", "\x00 a\x7f", "line.\nNext line!\n", "Ünïcode ÀB"]
    rows = list(enumerate(texts)) + [(2, prose[2]), (None, "no id"), (None, None)]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, *"xxxxx") for i, t in odd_rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
