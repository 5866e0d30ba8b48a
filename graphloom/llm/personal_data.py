"""Personal data: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
The random field labels every token that holds a digit or an @. Neighbouring
tokens are linked. All tokens with the same value are linked to one shared node
however far apart they are, so a number that is written out once as a phone
number is recognised wherever it stands bare. Loopy message passing makes the
labels of a document agree.

The field learns from the patterns' own matches in a bounded sample of
documents. Tokens that no pattern matched but that resemble a matched one are
left out of training, as their label is what the field is there to find.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind as in KINDS, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match can only begin where a run of digits does, which keeps long runs cheap
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _luhn(digits: str) -> bool:
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns, ordered by start and then by kind."""
    found: list[Span] = []
    at = free = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            at = free = m.end()
        else:
            at += 1
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGE = " \t\n\"'<>[]{}|,;:!?."
_SHAPE = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdefghijklmnopqrstuvwxyz", "a")})
N_FEATURES = 1 << 12
LABELS = len(KINDS) + 1  # 0: no personal data
CHAIN, SKIP = 0, 1


@dataclass
class Graph:
    """Tokens of a batch of texts, and a shared node for each value that a text
    repeats, numbered after the tokens. ``links`` has rows (token, token, CHAIN)
    and (token, shared node, SKIP)."""

    owner: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray  # from the patterns
    unsure: np.ndarray  # unmatched, but like a matched token
    shared: np.ndarray  # each shared node's label, -1 where fewer than two sure tokens tell it
    links: np.ndarray


def build(texts: list[str], matches: list[list[Span]]) -> Graph:
    owner, spans, features, labels, unsure, links = [], [], [], [], [], []
    repeats, shared = [], []
    for k, text in enumerate(texts):
        last_end, same = -2, defaultdict(list)
        by_start, next_match = matches[k], 0
        for m in _TOKEN.finditer(text):
            core = m[0].strip(_EDGE)
            if not core:
                continue
            n = len(spans)
            start = m.start() + m[0].index(core)
            end = start + len(core)
            while next_match < len(by_start) and by_start[next_match][2] <= start:
                next_match += 1
            label = next((kind + 1 for a, kind, b in by_start[next_match : next_match + 8] if a < end and start < b), 0)
            shape = core[:40].lower().translate(_SHAPE)
            short = re.sub(r"(.)\1+", r"\1", shape)
            before = text[max(0, m.start() - 20) : m.start()].split()
            names = (shape, f"short {short}", f"size {min(len(core), 24)}", f"after {before[-1].lower() if before else ''}")
            owner.append(k)
            spans.append((start, end))
            features.append([zlib.crc32(x.encode("utf-8", "replace")) % N_FEATURES for x in names])
            labels.append(label)
            if m.start() - last_end == 1:
                links.append((n - 1, n, CHAIN))
            digits = _NOT_DIGIT.sub("", core)
            same[digits if len(digits) >= 4 else core.lower()].append(n)
            last_end = m.end()
        unsure += [False] * (len(spans) - len(unsure))
        for group in same.values():
            if any(labels[n] for n in group):
                for n in group:
                    unsure[n] = not labels[n]
            if len(group) > 1:
                sure = [labels[n] for n in group if not unsure[n]]
                repeats.append(group)
                shared.append(max(sorted(set(sure)), key=sure.count) if len(sure) > 1 else -1)
    links += [(n, len(spans) + k, SKIP) for k, group in enumerate(repeats) for n in group]
    return Graph(
        owner,
        spans,
        np.array(features, np.int64).reshape(-1, 4),
        np.array(labels, np.int64),
        np.array(unsure, bool),
        np.array(shared, np.int64),
        np.array(links, np.int64).reshape(-1, 3),
    )


@dataclass
class SkipChainField:
    """``unary``: a weight per feature and label; ``pair``: per kind of link,
    a weight for each pair of labels."""

    unary: np.ndarray
    pair: np.ndarray

    @classmethod
    def fit(cls, graph: Graph, steps: int = 300, rate: float = 0.3, decay: float = 1e-3) -> SkipChainField:
        """Maximise the pseudo-likelihood: each token's label given its
        features and the labels of the nodes it is linked to."""
        field = cls(np.zeros((N_FEATURES, LABELS)), np.zeros((2, LABELS, LABELS)))
        known = ~graph.unsure
        if not known.any():
            return field
        told = np.concatenate([known, graph.shared >= 0])
        a, b, kind = graph.links[told[graph.links[:, 0]] & told[graph.links[:, 1]]].T
        labels = np.concatenate([graph.labels, graph.shared])
        truth = np.eye(LABELS)[graph.labels]
        to_token = kind == CHAIN  # shared nodes have no features to learn
        back, back_kind, back_from = b[to_token], kind[to_token], labels[a[to_token]]
        speed_u, speed_p = np.zeros_like(field.unary), np.zeros_like(field.pair)
        for _ in range(steps):
            score = field.unary[graph.features].sum(axis=1)
            np.add.at(score, a, field.pair[kind, :, labels[b]])
            np.add.at(score, back, field.pair[back_kind, back_from, :])
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            error = (truth - chance / chance.sum(axis=1, keepdims=True)) * known[:, None]
            up = np.zeros_like(field.unary)
            for column in graph.features.T:
                np.add.at(up, column, error)
            across = np.zeros_like(field.pair)
            np.add.at(across, (kind, slice(None), labels[b]), error[a])
            np.add.at(across, (back_kind, back_from), error[back])
            up, across = up - decay * field.unary, across - decay * field.pair
            speed_u, speed_p = speed_u + up**2, speed_p + across**2
            field.unary += rate * up / np.sqrt(speed_u + 1e-8)
            field.pair += rate * across / np.sqrt(speed_p + 1e-8)
        return field

    def chances(self, graph: Graph, still: float = 1e-3, patience: int = 1000) -> np.ndarray:
        """Each token's label probabilities once no message of its text changes
        by more than ``still``. Tokens that a pattern matched keep that label.

        Messages that would swing for ever around a loop are brought to rest by
        ever smaller steps after ``patience`` rounds.
        """
        own = self.unary[graph.features].sum(axis=1)
        fixed = np.flatnonzero(graph.labels)
        own[fixed] = -50.0
        own[fixed, graph.labels[fixed]] = 0.0
        belief = np.concatenate([own, np.zeros((len(graph.shared), LABELS))])
        ends, kind = graph.links[:, :2].T, graph.links[:, 2]
        text = np.array(graph.owner, np.int64)[ends[0]]
        message = np.zeros((2, len(kind), LABELS))  # to the first and to the second end of each link
        live, rounds = np.arange(len(kind)), 0
        while len(live):
            # only texts whose messages still change, until half of their links are at rest
            nodes, at = np.unique(ends[:, live].ravel(), return_inverse=True)
            alone, now, of_text = belief[nodes], message[:, live], text[live]
            weights = np.stack([self.pair[kind[live]].transpose(0, 2, 1), self.pair[kind[live]]])
            moving = np.ones(len(live), bool)
            while 2 * moving.sum() > len(live):
                together = alone.copy()
                np.add.at(together, at, now.reshape(-1, LABELS))
                # what an end believes without the message it got over the link itself
                sent = (together[at].reshape(now.shape) - now)[::-1, :, :, None] + weights
                top = sent.max(axis=2, keepdims=True)
                new = np.log(np.exp(sent - top).sum(axis=2)) + top[:, :, 0]
                change = (new - new.max(axis=2, keepdims=True) - now) * 0.5 * 0.99 ** max(0, rounds - patience)
                now = now + change
                changed = np.zeros(text.max() + 1, bool)
                changed[of_text[np.abs(change).max(axis=(0, 2)) > still]] = True
                moving, rounds = changed[of_text], rounds + 1
            message[:, live] = now
            live = live[moving]
        np.add.at(belief, ends.ravel(), message.reshape(-1, LABELS))
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))[: len(own)]
        return chance / chance.sum(axis=1, keepdims=True)


def learn(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = 2000) -> SkipChainField:
    """Fit the field on at most ``sample`` documents that hold a digit, those
    whose ids have the smallest hashes."""
    own = docs.select(F.xxhash64(doc_id, text).alias("order"), F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]"))
    # the hashes alone tell the last one to take, so no other text leaves its task
    last = own.select("order").orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    rows = own.where(F.col("order") <= last).limit(sample).collect()
    texts = [r["text"] for r in sorted(rows)]
    return SkipChainField.fit(build(texts, [pattern_spans(t) for t in texts]))


def find_personal_data(
    docs: DataFrame, field: SkipChainField, text: str = "text", into: str = "personal", certain: float = 0.5
) -> DataFrame:
    """``docs`` plus the array ``into`` of found spans: ``kind``, ``start``,
    ``end`` (code points, end exclusive) and ``matched``, which tells a
    pattern's match from a span that the field added.

    Spans are ordered by start and then by kind. The field adds tokens that it
    holds for personal data with a probability above ``certain`` and that
    overlap no match. Null and empty texts have no spans.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,matched:boolean>>")
    def find(texts: pd.Series) -> pd.Series:
        plain = texts.fillna("").tolist()
        matches = [pattern_spans(t) for t in plain]
        graph = build(plain, matches)
        added = defaultdict(list)
        if len(graph.spans):
            chance = field.chances(graph)
            label = chance.argmax(axis=1)
            for n in np.flatnonzero((label > 0) & (graph.labels == 0) & (chance.max(axis=1) > certain)).tolist():
                added[graph.owner[n]].append((graph.spans[n][0], int(label[n]) - 1, graph.spans[n][1]))
        return pd.Series(
            [
                [
                    {"kind": KINDS[kind], "start": start, "end": end, "matched": matched}
                    for start, kind, end, matched in sorted(
                        [(*s, True) for s in own] + [(*s, False) for s in added.get(k, ())]
                    )
                ]
                for k, own in enumerate(matches)
            ],
            dtype=object,
        )

    return docs.withColumn(into, find(F.col(text)))


def as_text(spans: Column) -> Column:
    """Spans as strings ``kind:start:end``."""
    return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
