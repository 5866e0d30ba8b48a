import random
import re
import string

from pyspark.sql import functions as F

from graphloom.llm.secret_scan import find_secrets, randomness

ASSIGN = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def naive(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_patterns_match_plain_searches(make_docs, odd_texts):
    # made-up credentials between other text
    rng = random.Random(6)
    pieces = ["token", "Secret", "api_key", "APIKEY", "passwd", "=", ":", " ", '"', "'", "abc", "x9/+", "AKIA", "Z" * 17, "0a" * 12, "É", "\U0001f600", "\n"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(400)] + odd_texts + ["f" * 100_000]
    names = ["assign", "access", "hex"]
    for r in find_secrets(make_docs(texts)).collect():
        own = [(s["start"], names.index(s["kind"]), s["end"]) for s in r["spans"] if s["kind"] in names]
        assert own == naive(texts[r["doc_id"]] or "")


def test_random_values_are_told_from_names(make_docs):
    # made-up keys without a pattern, and path-like names of similar length
    rng = random.Random(7)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(300)]
    names = ["/".join(rng.choices(["usr", "share", "docs", "index", "pages", "item"], k=8)) + "/page1" for _ in range(300)]
    found = find_secrets(make_docs([f"see {x} there" for x in keys + names])).collect()
    secret = {r["doc_id"] for r in found if any(s["kind"] == "random" for s in r["spans"])}
    assert len([k for k in secret if k < 300]) > 270 and len([k for k in secret if k >= 300]) < 15
    assert find_secrets(make_docs(["a"]).limit(0)).count() == 0


def test_p_values_of_random_values_are_not_small(spark):
    rng = random.Random(9)
    rows = [("".join(rng.choices("0123456789abcdef", k=64)),) for _ in range(2000)]
    small = spark.createDataFrame(rows, "v string").select(randomness(F.col("v")).alias("p")).where("p < 0.05").count()
    assert small < 160
