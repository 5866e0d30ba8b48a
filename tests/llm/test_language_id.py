import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from graphloom.llm.language_id import identify, train
from tests.llm.conftest import prose


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    found = identify(docs.where(held_out), model).agg(F.avg((F.col("lang") == F.col("language.lang")).cast("int")))
    assert found.first()[0] > 0.95


def test_odd_rows(make_docs, odd_texts):
    docs = make_docs([*odd_texts, "zzz qqq"], lang=["xx" if k % 3 else None for k in range(len(odd_texts))] + ["yy"])
    model = train(docs)
    assert model.languages == ["xx", "yy"]
    found = {r["doc_id"]: r["language"] for r in identify(docs, model).collect()}
    for k, text in enumerate(odd_texts):
        letters = any(c.isalpha() for c in text or "")
        assert (found[k]["lang"] == "und") != letters and 0 <= found[k]["score"] <= 1
    assert found[len(odd_texts)]["lang"] == "yy"
    alone = identify(docs.where("doc_id = 4"), model).first()["language"]
    assert alone == found[4]  # a text's neighbours don't matter
    untaught = train(docs.limit(0))
    assert {r["language"]["lang"] for r in identify(docs, untaught).collect()} == {"und"}


def plain_grams(text):
    letters = "".join(c if c.isalpha() else " " for c in text.lower()) + "  "
    every = (letters[k : k + n] for n in (1, 2, 3) for k in range(len(letters) - n + 1))
    return [g for g in every if g.strip()]


def test_scores_match_plain_naive_bayes(spark, make_docs):
    # two made-up languages with the same letters, one of them with more documents
    texts = [prose(k, 12) for k in range(9)] + [prose(k, 12).replace("e", "ö").replace("th", "sch") for k in range(5)]
    langs = ["aa"] * 9 + ["bb"] * 5
    n_buckets = 1 << 20
    model = train(make_docs(texts, lang=langs), n_buckets=n_buckets)
    counts = {x: Counter(g for t, own in zip(texts, langs, strict=True) if own == x for g in plain_grams(t)) for x in ("aa", "bb")}
    asked = ["the", "Et, tu", "a", "ö", "scha lo", "tischler", "z", "hat thö 12", "no"]
    found = {r["doc_id"]: r["language"] for r in identify(make_docs(asked), model).collect()}
    for k, text in enumerate(asked):
        logs = {
            x: math.log(langs.count(x) / len(langs))
            + sum(math.log((own[g] + 0.5) / (own.total() + 0.5 * n_buckets)) for g in plain_grams(text))
            for x, own in counts.items()
        }
        best = max(logs, key=logs.get)
        assert found[k]["lang"] == best
        assert found[k]["score"] == pytest.approx(1 / sum(math.exp(v - logs[best]) for v in logs.values()), abs=1e-4)
