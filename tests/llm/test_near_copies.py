import numpy as np
import xxhash

from graphloom.llm.near_copies import drop_near_copies, links, near_copy_classes
from tests.llm.conftest import prose


def naive_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    if not words:
        return 0
    grams = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64(g, 42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_classes(prints, bits=2):
    """Smallest index reachable over pairs within ``bits`` bits."""
    low = list(range(len(prints)))
    while True:
        new = [min(low[j] for j in range(len(prints)) if (prints[i] ^ prints[j]).bit_count() <= bits) for i in range(len(prints))]
        if new == low:
            return low
        low = new


def test_classes_match_all_pairs(make_docs, odd_texts):
    found = {r["doc_id"]: r for r in near_copy_classes(make_docs(odd_texts)).collect()}
    prints = [naive_fingerprint(t) for t in odd_texts]
    assert [found[k]["fingerprint"] % 2**64 for k in range(len(prints))] == prints
    assert [found[k]["component_id"] for k in range(len(prints))] == naive_classes(prints)


def test_crowded_keys_give_the_same_classes(spark):
    rng = np.random.default_rng(5)
    prints = [0, 2**64 - 1]
    for base in rng.integers(0, 2**64, 12, np.uint64).tolist():
        member = base
        for _ in range(15):  # chains of steps of one to three bits
            prints.append(member)
            for bit in rng.choice(64, rng.integers(1, 4), replace=False).tolist():
                member ^= 1 << bit
    prints = sorted(set(prints))
    frame = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    expected = naive_classes(prints)
    for crowd in (4096, 3):
        low = {p: p for p in prints}
        pairs = [(r["src"] % 2**64, r["dst"] % 2**64) for r in links(frame, crowd=crowd).collect()]
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                least = min(low.setdefault(a, a), low.setdefault(b, b))
                changed |= low[a] != least or low[b] != least
                low[a] = low[b] = least
        groups = {}
        for p in prints:
            groups.setdefault(low[p], []).append(p)
        assert sorted(map(min, groups.values())) == sorted({prints[k] for k in expected})
        assert {frozenset(g) for g in groups.values()} == {
            frozenset(p for p, low_p in zip(prints, expected) if low_p == k) for k in set(expected)
        }


def test_one_document_of_each_class_stays(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(naive_classes([naive_fingerprint(t) for t in odd_texts])))
    assert near_copy_classes(docs.limit(0)).count() == 0
    assert near_copy_classes(make_docs(["a b c", "a b c"], doc_id=[None, None])).count() == 2


def test_different_texts_with_one_id_stay(make_docs):
    texts = [prose(k, 60) for k in range(200, 205)]
    docs = make_docs([*texts, texts[0], texts[3]], doc_id=[5, 5, None, None, 7, 5, 9])
    found = drop_near_copies(docs)
    assert found.columns == docs.columns
    kept = sorted((r["text"], r["doc_id"]) for r in found.collect())
    assert kept == sorted([(texts[0], 5), (texts[1], 5), (texts[2], None), (texts[3], 9), (texts[4], 7)])
