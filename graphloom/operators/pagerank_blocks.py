"""PageRank until ranks are stable, with few bytes between machines a round.

Ranks take about a hundred rounds to settle, so what a round sends decides the
cost. The rule is that of :mod:`graphloom.operators.pagerank`. Pages are kept in
blocks of neighbouring ids instead of one row each: pages of one site mostly link
to each other, so most links stay inside a block. The links are numbered once.
In a round each block sends every other block one array of numbers whose order is
fixed, so no id travels with them. A number is either the sum that a page there gets
from this block, or the share that a page here gives to each of its links there,
whichever saves more numbers. A committed round holds one array of ranks per block.

Blocks grow with the input up to ``LINKS_PER_BLOCK``; only then are there more of
them. So memory is bounded by a block, and a round's bytes grow with the pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.state import RoundResult, fingerprint, plan_key, run_rounds

LINKS_PER_BLOCK = 5_000_000
#: Smaller graphs have this many blocks, or fewer if those would be tiny.
MIN_BLOCKS = 12
TINY = 50_000
#: Links drawn per block to place the borders between blocks.
DRAWN = 200

_KEY = "S16"  # an id's MD5 hash
_SENDING = ("degrees", "near_from", "near_to", "far_from", "far_to", "far_sizes")
_LINKS = ", ".join(["block int", "origin int", "keys binary", "places binary", *(f"{c} binary" for c in _SENDING)])
_BLOCKS = ", ".join(
    ["block int", *(f"{c} binary" for c in ("pages", "senders", *_SENDING, "arrive_from", "arrive_to"))]
)
_RANKS = "ranks binary, n_ranked long, total_rank double, n_new long, n_moved long"


def stable_pagerank(
    spark: SparkSession,
    edges: DataFrame,
    tolerance: float,
    damping: float = 0.85,
    max_iterations: int = 200,
    job: str = "pagerank-stable",
    min_blocks: int | None = None,
) -> RoundResult:
    """Rank the pages of ``edges (src, dst)``, string ids, until nothing moves.

    Stops after the first round whose ranked set equals the previous round's and
    where every page moved by at most ``tolerance * rank``, or after
    ``max_iterations``. The final state is ``(id, rank)``. Trace rows hold
    ``n_ranked``, ``total_rank``, ``n_new`` and ``n_moved``.
    """
    edges = edges.select("src", "dst").dropna()
    key = fingerprint("blocks", plan_key(edges), tolerance, damping, max_iterations)
    send, receive = _send(), _receive(damping, tolerance)
    counted: list[int] = []

    def n_blocks(prep: dict) -> int:
        if not counted:
            counted.append(max(1, prep["blocks"].count()))
        return counted[0]

    cached: list[DataFrame] = []  # the blocks, then the last round's ranks

    def step(state: DataFrame, k: int, prep: dict) -> DataFrame:
        n = n_blocks(prep)
        if not cached:
            cached.append(prep["blocks"].drop("pages").repartition(n, "block").persist(StorageLevel.MEMORY_AND_DISK))
        for df in cached[1:]:
            df.unpersist()
        # both what is sent and what stays need the ranks: they are shuffled once
        ranks = state.select("block", "ranks").repartition(n, "block").persist(StorageLevel.MEMORY_AND_DISK)
        cached[1:] = [ranks]
        held = cached[0].join(ranks.hint("shuffle_hash"), "block")
        sent = held.select(send("block", "ranks", "senders", "degrees", "far_from", "far_to", "far_sizes").alias("sent"))
        arrived = (
            sent.select(F.inline("sent"))
            .repartition(n, "block")
            .groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("origin", "numbers"))).getField("numbers").alias("numbers"))
        )
        ranked = receive("ranks", "senders", "degrees", "near_from", "near_to", "arrive_from", "arrive_to", "numbers")
        now = held.join(arrived.hint("shuffle_hash"), "block").select("block", ranked.alias("r"))
        return now.select("block", "r.*")

    def stop(trace: list[dict], k: int) -> bool:
        if k == 0:
            return False
        return trace[-1]["n_new"] == 0 and trace[-1]["n_ranked"] == trace[-2]["n_ranked"] and trace[-1]["n_moved"] == 0

    try:
        result = run_rounds(
            spark,
            job,
            key,
            lambda prep: prep["blocks"].select("block", _first()("pages", "senders").alias("r")).select("block", "r.*"),
            step,
            lambda k: {n: F.coalesce(F.sum(n), F.lit(0)) for n in ("n_ranked", "total_rank", "n_new", "n_moved")},
            stop,
            max_rounds=max_iterations,
            prepare={"blocks": lambda: page_blocks(edges, min_blocks)},
            fail_at_limit=False,
            keep_prepared=True,
        )
    finally:
        for df in cached:
            df.unpersist()
    pages = result.extra["prepared"]["blocks"].select("block", "pages")
    ranks = pages.join(result.state.select("block", "ranks"), "block").mapInArrow(_page_ranks, "key binary, rank double")
    # after a round only pages that are linked to hold a rank
    ids = (edges.select(F.col("dst").alias("id")) if result.rounds else edges.select(F.explode(F.array("src", "dst")).alias("id")))
    ids = ids.distinct().withColumn("key", _key("id"))
    result.state = ranks.join(ids, "key").select("id", "rank")
    return result


def page_blocks(edges: DataFrame, min_blocks: int | None = None) -> DataFrame:
    """The distinct links as one row of arrays per block of pages.

    Positions count the block's ``pages`` (sorted hashes of their ids). ``senders``
    are the pages with out-links, ``degrees`` their numbers. Links inside the block
    are ``near_from`` (which sender) and ``near_to`` (position). For other blocks
    ``far_from`` (which sender) counts towards ``far_to`` (which number sent), and
    ``far_sizes`` tells how many numbers go to which block. Of the numbers that come in,
    ordered by the block they come from, ``arrive_from`` counts towards the position
    ``arrive_to``.
    """
    borders = _borders(edges, min_blocks)
    links = edges.select(
        _block(F.col("src"), borders).alias("block"),
        _key("src").alias("src"),
        _block(F.col("dst"), borders).alias("to"),
        _key("dst").alias("dst"),
    )
    n = len(borders) + 1
    numbered = links.repartition(n, "block").groupBy("block").applyInArrow(_number_links, _LINKS)
    return numbered.repartition(n, "block").groupBy("block").applyInArrow(_place_pages, _BLOCKS)


def _borders(edges: DataFrame, min_blocks: int | None) -> list[str]:
    """First ids of all blocks but the lowest, so that blocks have about equally
    many links. They are placed by a small random draw of links."""
    n_links = edges.count()
    n = max(min_blocks or min(MIN_BLOCKS, 1 + n_links // TINY), -(-n_links // LINKS_PER_BLOCK))
    drawn = sorted(r["src"] for r in edges.select("src", F.rand(0).alias("r")).orderBy("r").limit(n * DRAWN).collect())
    return sorted({drawn[i * len(drawn) // n] for i in range(1, n)}) if drawn else []


def _block(page: Column, borders: list[str]) -> Column:
    """The number of borders at or below ``page``, found by halving."""

    def among(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(page < borders[middle], among(low, middle)).otherwise(among(middle + 1, high))

    return among(0, len(borders))


def _key(name: str) -> Column:
    return F.unhex(F.md5(F.col(name)))


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    chunks = column.cast(pa.binary(16)).chunks
    return np.concatenate([np.frombuffer(c.buffers()[1], _KEY, len(c), 16 * c.offset) for c in chunks])


def _ints(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int32)


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.int32).tobytes()


def _table(rows: list[dict], columns: str) -> pa.Table:
    types = {"int": pa.int32(), "binary": pa.binary()}
    fields = [c.split(" ") for c in columns.split(", ")]
    return pa.Table.from_pylist(rows, pa.schema([(name, types[kind]) for name, kind in fields]))


def _number_links(links: pa.Table) -> pa.Table:
    """A block's distinct links by number, and for each block what it gets from here."""
    block = links["block"][0].as_py()
    senders, sender = np.unique(_keys(links["src"]), return_inverse=True)
    targets, target = np.unique(_keys(links["dst"]), return_inverse=True)
    to = np.empty(len(targets), np.int64)
    to[target] = links["to"].to_numpy()
    sender, target = np.divmod(np.unique(sender * len(targets) + target), len(targets))
    own = {"block": block, "keys": senders.tobytes(), "degrees": _packed(np.bincount(sender))}
    near = to[target] == block
    reached, place = np.unique(target[near], return_inverse=True)
    own |= {"near_from": _packed(sender[near]), "near_to": _packed(place)}
    rows = [{"block": block, "origin": block, "keys": targets[reached].tobytes()}]

    sender, target = sender[~near], target[~near]
    other = to[target]
    _, gift, gifts = np.unique(other * len(senders) + sender, return_inverse=True, return_counts=True)
    as_sum = np.bincount(target)[target] >= gifts[gift]  # else the sender's share is sent once for all its links there
    span = len(targets) + len(gifts)
    numbers, number = np.unique(other * span + np.where(as_sum, target, len(targets) + gift), return_inverse=True)
    far_to, far_from = np.divmod(np.unique(number * len(senders) + sender), len(senders))
    arrive_from, arrive_to = np.divmod(np.unique(number * len(targets) + target), len(targets))
    blocks, first, sizes = np.unique(numbers // span, return_index=True, return_counts=True)
    own |= {"far_from": _packed(far_from), "far_to": _packed(far_to), "far_sizes": _packed(np.stack([blocks, sizes], 1))}
    for b, start, size in zip(blocks, first, sizes):
        part = slice(*np.searchsorted(arrive_from, [start, start + size]))
        keys, places = targets[arrive_to[part]].tobytes(), _packed(arrive_from[part] - start)
        rows.append({"block": int(b), "origin": block, "keys": keys, "places": places})
    return _table([own, *rows], _LINKS)


def _place_pages(parts: pa.Table) -> pa.Table:
    """One block's row: its pages, and where its senders and all numbers belong."""
    rows = parts.to_pylist()
    block = rows[0]["block"]
    pages = np.unique(np.concatenate([np.frombuffer(r["keys"], _KEY) for r in rows]))

    def positions(found: list[dict]) -> np.ndarray:
        return np.searchsorted(pages, np.frombuffer(b"".join(r["keys"] for r in found), _KEY))

    own = [r for r in rows if r["origin"] is None]
    near = positions([r for r in rows if r["origin"] == block])
    others = sorted((r for r in rows if r["origin"] not in (None, block)), key=lambda r: r["origin"])
    row = {name: own[0][name] if own else b"" for name in _SENDING}
    row |= {"block": block, "pages": pages.tobytes(), "senders": _packed(positions(own))}
    row["near_to"] = _packed(near[_ints(row["near_to"])])
    places, before = [np.empty(0, np.int64)], 0
    for r in others:
        places.append(_ints(r["places"]) + before)
        before = places[-1].max() + 1
    row |= {"arrive_from": _packed(np.concatenate(places)), "arrive_to": _packed(positions(others))}
    return _table([row], _BLOCKS)


def _shares(ranks: bytes, senders: bytes, degrees: bytes) -> np.ndarray:
    """What each sender gives to every page it links to; 0 without a rank."""
    return np.frombuffer(ranks)[_ints(senders)] / _ints(degrees)


def _first():
    @F.pandas_udf(_RANKS)
    def first(pages: pd.Series, senders: pd.Series) -> pd.DataFrame:
        rows = []
        for p, s in zip(pages, senders):
            ranks = np.zeros(len(p) // 16)
            ranks[_ints(s)] = 1.0
            n = len(_ints(s))
            rows.append((ranks.tobytes(), n, float(n), n, n))
        return pd.DataFrame(rows, columns=["ranks", "n_ranked", "total_rank", "n_new", "n_moved"])

    return first


def _send():
    @F.pandas_udf("array<struct<block: int, origin: int, numbers: binary>>")
    def send(
        block: pd.Series, ranks: pd.Series, senders: pd.Series, degrees: pd.Series,
        far_from: pd.Series, far_to: pd.Series, far_sizes: pd.Series,
    ) -> pd.Series:
        sent = []
        for b, r, s, d, source, place, sizes in zip(block, ranks, senders, degrees, far_from, far_to, far_sizes):
            sizes = _ints(sizes).reshape(-1, 2)
            numbers = np.bincount(_ints(place), _shares(r, s, d)[_ints(source)])
            parts = np.split(numbers, np.cumsum(sizes[:, 1])[:-1]) if len(sizes) else []
            own = {"block": b, "origin": b, "numbers": b""}  # so that something comes in for every block
            sent.append([own] + [{"block": int(to), "origin": b, "numbers": p.tobytes()} for to, p in zip(sizes[:, 0], parts)])
        return pd.Series(sent)

    return send


def _receive(damping: float, tolerance: float):
    @F.pandas_udf(_RANKS)
    def receive(
        ranks: pd.Series, senders: pd.Series, degrees: pd.Series, near_from: pd.Series,
        near_to: pd.Series, arrive_from: pd.Series, arrive_to: pd.Series, numbers: pd.Series,
    ) -> pd.DataFrame:
        rows = []
        columns = (ranks, senders, degrees, near_from, near_to, arrive_from, arrive_to, numbers)
        for r, s, d, source, target, number, place, parts in zip(*columns):
            before = np.frombuffer(r)
            total = np.bincount(_ints(target), _shares(r, s, d)[_ints(source)], len(before))
            total = total + np.bincount(_ints(place), np.frombuffer(b"".join(parts))[_ints(number)], len(before))
            # every rank is positive, so 0 stands for a page that received nothing
            now = np.where(total > 0, (1.0 - damping) + damping * total, 0.0)
            new = (now > 0) & (before == 0)
            moved = (now > 0) & (before > 0) & (np.abs(now - before) > tolerance * now)
            rows.append((now.tobytes(), np.count_nonzero(now), now.sum(), new.sum(), moved.sum()))
        return pd.DataFrame(rows, columns=["ranks", "n_ranked", "total_rank", "n_new", "n_moved"])

    return receive


def _page_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per ranked page."""
    for batch in batches:
        for row in batch.to_pylist():
            ranks = np.frombuffer(row["ranks"])
            held = np.flatnonzero(ranks)
            keys = np.frombuffer(row["pages"], "V16")
            for part in np.array_split(held, len(held) // 100_000 + 1):
                fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(part), [None, pa.py_buffer(keys[part].tobytes())])
                yield pa.RecordBatch.from_arrays([fixed.cast(pa.binary()), pa.array(ranks[part])], ["key", "rank"])
