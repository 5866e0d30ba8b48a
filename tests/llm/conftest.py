"""Small documents with odd rows, shared by the corpus tests."""

import random

import pytest

#: Columns whose names the operators use inside, to show that they don't clash.
SCHEMA = "doc_id long, text string, lang string, source string, row int, size string, hash string, part int, count int"


def prose(seed: int, n_words: int, per_line: int = 9) -> str:
    """Made-up words in lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n_words)]
    return "\n".join(" ".join(words[k : k + per_line]) for k in range(0, n_words, per_line))


@pytest.fixture(scope="session")
def odd_texts():
    """Texts of documents 0, 1, 2...: plain, copies, empty, null, without letters, very long."""
    plain = [prose(k, 40 + 7 * k) for k in range(12)]
    return [*plain, plain[0], plain[3] + " end", "", "", None, " \n\t ", "12 34 -- 56", "É ü 漢字 \U0001f600 x", prose(99, 30_000)]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, **columns):
        rows = []
        for k, text in enumerate(texts):
            given = {c: v[k] for c, v in columns.items()}
            rows.append((given.get("doc_id", k), text, given.get("lang", "en"), given.get("source"), 1, "s", "h", 2, 3))
        return spark.createDataFrame(rows, SCHEMA).repartition(3)

    return make
