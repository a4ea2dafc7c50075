import random

import pytest

WORDS = ("the of and to in is that it was for on are as with his they at be this have from or "
         "one had by word but not what all were we when your can said there use an each").split()


def prose(seed, n):
    """Made-up prose of n words."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, repeated rows, a very long text, and extra columns
    whose names clash with those that the operators make."""
    texts = [None, "", " \n ", "one two", prose(1, 200), prose(1, 200), prose(1, 190) + " end",
             prose(2, 60_000), "ÄÖ 漢字 " * 60, "x" * 5000]
    rows = [(i, t, "en" if i % 2 else None, None, "mine", 7, 1.5) for i, t in enumerate(texts)]
    rows.append(rows[4])
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, "
              "`a.b` string, id int, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
