"""Phrases of made-up texts, compared with a plain count of everything."""

import random
import re
from collections import Counter, defaultdict

from graphloom.llm.phrase_mining import collocations, frequent_phrases


def counted(rows, longest=4):
    found = defaultdict(Counter)
    for lang, text in rows:
        plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    found[lang or "und"][tuple(words[i : i + k])] += 1
    return found


def naive(rows, least, top):
    out = []
    for lang, f in counted(rows).items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            cuts = [(2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in frequent.items()
            )
            if not inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_rows(seed=4):
    rng = random.Random(seed)
    words = ["the", "New", "york", "times", "ÉTÉ", "x\x00", "\x00", "a\xa0b", "漢字", *"bcdefgh"]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = []
    for k in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", "\xa0 "]) for w in rng.choices(words, weights, k=40))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", "In New York City, at once", "!"])))
    return rows + [("en", None), ("en", ""), ("fr", " \n. "), (None, "alone"), *[("en", "One rare passage of many copies")] * 31]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "s") for r in rows], "lang string, text string, n int, phrase string").repartition(5)


def test_collocations_match_a_plain_count(spark):
    rows = made_up_rows()
    docs = frame(spark, rows)
    for top in (2000, 7):
        found = [tuple(r) for r in collocations(docs, top=top).collect()]
        assert sorted(found) == naive(rows, 30, top)


def test_phrases_the_sample_misses_are_found(spark):
    rows = made_up_rows(8)
    expected = {(lang, " ".join(p), a) for lang, f in counted(rows).items() for p, a in f.items() if a >= 20}
    # an almost empty sample proposes nothing, and tiny bitmaps take many phrases for proposed
    for how in ({"sample": 0.0001}, {"sample": 0.05}, {"sample": 1.0, "most_bits": 15}):
        found, sizes = frequent_phrases(frame(spark, rows), least=20, **how)
        assert {tuple(r) for r in found.collect()} == expected
        assert {r["lang"]: r["n"] for r in sizes.collect()} == {
            lang: sum(a for p, a in f.items() if len(p) == 1) for lang, f in counted(rows).items() if f
        }


def test_empty_table(spark):
    assert collocations(frame(spark, made_up_rows()).limit(0)).count() == 0
