import random
import re

import numpy as np

from graphloom.llm.personal_data import LABELS, N_FEATURES, SkipChainField, build, find_personal_data, learn, pattern_spans


def naive(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)]
        if 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_match_plain_searches():
    rng = random.Random(8)
    kinds = set()
    for alphabet, length in (("a.@-_b1", 40), ("0123456789 -", 60), ("12.5 ", 40), ("+12345 ().-@x", 60), ("0123456789 ", 200)):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=length))
            assert pattern_spans(text) == naive(text)
            kinds |= {k for _, k, _ in naive(text)}
    assert kinds == {0, 1, 2, 3}


def test_long_runs_stay_cheap():
    assert pattern_spans("a" * 300_000 + " " + "7" * 300_000 + " " + "1." * 100_000) is not None


def test_repeated_tokens_share_their_label(make_docs):
    # made-up numbers: a phone number written out, and later its last part alone
    rng = random.Random(2)
    texts = []
    for _ in range(200):
        tail = f"555-{rng.randint(1000, 9999)}"
        texts.append(f"call +1 ({rng.randint(100, 999)}) {tail} now, É room {rng.randint(1, 99)} or ask for {tail} today")
    docs = make_docs([*texts, None, "", "no digits"])
    found = find_personal_data(docs, learn(docs)).collect()
    added = 0
    for r in found:
        text = r["text"] or ""
        spans = [s for s in r["personal"]]
        assert [(s["start"], s["end"]) for s in spans if s["matched"]] == [(a, b) for a, _, b in naive(text)]
        own = [text[s["start"] : s["end"]] for s in spans if not s["matched"]]
        added += any(x.startswith("555-") for x in own)
        assert not any(x.isdigit() for x in own)  # room numbers
    assert added > 180
    assert find_personal_data(docs.limit(0), learn(docs.limit(0))).count() == 0


def test_labels_reach_every_repeat_and_the_end_of_a_chain():
    # made-up numbers; the tokens' own features say nothing
    field = SkipChainField(np.zeros((N_FEATURES, LABELS)), np.stack([7 * np.eye(LABELS), 5 * np.eye(LABELS)]))
    for text in ("+12125550143" + " or 12125550143" * 40, "+12125550143 " + " ".join(f"x{k}" for k in range(40))):
        chance = field.chances(build([text, "no digits", "1 2 1"], [pattern_spans(text), [], []]))
        assert len(chance) == 44
        assert (chance[:41, 4] > 0.8).all()
        assert np.allclose(chance[41:], 1 / LABELS)
