"""Token files: one wavelet matrix per shard of documents.

A wavelet matrix stores a sequence of token ids as one bit-plane per bit, the
highest first; after each plane the ids with a 0 go before those with a 1.
With the number of ones up to every 64th bit kept beside the planes, one
compressed record answers which id stands at a position (``access``), how
often an id occurs up to a position (``rank``) and where its k-th occurrence
is (``select``), without unpacking the shard.

Shards are written as rows of a Parquet folder, so they can lie in any store
that Spark writes. Documents are in ascending order of their ids within and
across shards.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.common import running_total

END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: A shard is closed once it holds this many ids.
SHARD_IDS = 2_000_000
#: Texts are split into words about this many bytes at a time.
PART_BYTES = 8_000_000
#: What may follow a word directly and is encoded apart from it.
PUNCTUATION = ".,;:!?%#&$*)]}"
#: Letters whose normal form and lower case are single letters of this range too.
LATIN = re.compile("[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+").fullmatch
SHARD = "first_doc long, seq int, n_ids long, doc_ids array<long>, lengths array<long>, planes binary, ones binary"


class WaveletMatrix:
    """``planes``: bits packed per level; ``ones``: per level, the number of
    ones before every 64th bit."""

    def __init__(self, n: int, planes: np.ndarray, ones: np.ndarray):
        self.n, self.planes, self.ones = n, planes, ones
        self.zeros = [n - int(row[-1]) for row in ones]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        n, levels = len(ids), max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        words = n // 64 + 1
        planes, ones = np.zeros((levels, words * 8), np.uint8), np.zeros((levels, words + 1), np.uint32)
        for level in range(levels):
            bit = (ids & (1 << (levels - 1 - level))).astype(bool)
            packed = np.packbits(bit, bitorder="little")
            planes[level, : len(packed)] = packed
            np.cumsum(np.bitwise_count(planes[level].view(np.uint64)), out=ones[level, 1:])
            ids = np.concatenate([ids.compress(~bit), ids.compress(bit)])
        return cls(n, planes, ones)

    @classmethod
    def load(cls, n: int, planes: bytes, ones: bytes) -> WaveletMatrix:
        words = n // 64 + 1
        return cls(
            n, np.frombuffer(planes, np.uint8).reshape(-1, words * 8), np.frombuffer(ones, np.uint32).reshape(-1, words + 1)
        )

    def _ones_before(self, level: int, at: int) -> int:
        word, bits = divmod(at, 64)
        last = int.from_bytes(self.planes[level, word * 8 : word * 8 + 8].tobytes(), "little") & ((1 << bits) - 1)
        return int(self.ones[level, word]) + last.bit_count()

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(len(self.planes)):
            before = self._ones_before(level, at)
            bit = self._ones_before(level, at + 1) - before
            value = value * 2 + bit
            at = self.zeros[level] + before if bit else at - before
        return value

    def rank(self, value: int, end: int) -> int:
        """How often ``value`` occurs before position ``end``."""
        if value >> len(self.planes):
            return 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return end - start

    def count(self, value: int) -> int:
        return self.rank(value, self.n)

    def select(self, value: int, k: int) -> int:
        """Position of the ``k``-th occurrence (from 0) of ``value``."""
        if not 0 <= k < self.count(value):
            raise IndexError(k)
        low, high = 0, self.n  # the first end with more than k occurrences before it
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(value, middle) > k else (middle + 1, high)
        return low - 1

    def ids(self) -> np.ndarray:
        """The whole sequence, from the last plane back to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.n, kind)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            previous = np.empty_like(values)
            previous[np.flatnonzero(~bit)] = values[: self.zeros[level]]
            previous[np.flatnonzero(bit)] = values[self.zeros[level] :] | kind(1 << (len(self.planes) - 1 - level))
            values = previous
        return values.astype(np.uint32)


class Encoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library.

    The vocabulary splits at white space before anything else, and between a
    letter and the punctuation behind it. So a text's ids are those of its
    words one after another. Arrow splits the texts and finds the distinct words
    of some megabytes at a time; only those become Python strings.

    Words of Latin letters need none of the vocabulary's normalizing and
    splitting but lower case. They go straight to its merge table, once for all
    their capitals and endings, and are remembered as the bytes of their ids.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        # how the merge table spells letters of more than one byte
        self.spelling = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if chr(c).isalpha()}

    def _encode_all(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def _encode_latin(self, word: str) -> bytes:
        """The ids of a word of Latin letters in lower case."""
        tokens = self.model.tokenize(word if word.isascii() else word.translate(self.spelling))
        return array("I", [t.id for t in tokens]).tobytes()

    def _ending(self, ending: str) -> bytes:
        if ending not in self.endings:
            if len(self.endings) > self.remembered:
                self.endings = {}
            self.endings[ending] = self._encode_all([ending])[0]
        return self.endings[ending]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.known) > self.remembered:  # frequent words are among the present ones
            self.known = {w: self.known[w] for w in words if w in self.known}
        known, found, other = self.known, [], []
        for word in words:
            ids = known.get(word)
            if ids is None:
                bare = word.rstrip(PUNCTUATION)
                if LATIN(bare):
                    lower = bare.lower()
                    ids = known.get(lower)
                    if ids is None:
                        ids = known[lower] = self._encode_latin(lower)
                    if len(bare) < len(word):
                        ids += self._ending(word[len(bare) :])
                else:
                    other.append(len(found))
            found.append(ids)
        for k, ids in zip(other, self._encode_all([words[k] for k in other]), strict=True):
            found[k] = known[words[k]] = ids
        return found

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for start, end in pairwise(cuts):
            yield from self._encode_part(texts[start:end])

    def _encode_part(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words_before = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).tolist()
        words = split.flatten().dictionary_encode()
        del split  # as large as the texts
        ids = self._encode_words(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        # word k of the dictionary has the ids table[first[k] : first[k] + size[k]]
        table, size = np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        first, word = np.cumsum(size) - size, words.indices.to_numpy()
        del ids
        for start, end in pairwise(words_before):
            own = word[start:end]
            n, through = size[own], np.cumsum(size[own])
            yield table[np.repeat(first[own] - through + n, n) + np.arange(through[-1])]


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def write_shards(
    docs: DataFrame,
    path: str,
    vocabulary: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every text, append ``end_id`` and write the shards to ``path``.

    ``vocabulary`` is a file that every executor can open; by default
    ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. A null or empty
    text is just the end id. Rows with equal ids stay together, in no stated
    order. An empty table gives an empty folder of shards.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pack(seq: int, doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(parts))
        row = {
            "first_doc": pa.array(doc_ids[:1], pa.int64()),
            "seq": pa.array([seq], pa.int32()),
            "n_ids": pa.array([matrix.n], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
            "planes": pa.array([matrix.planes.tobytes()], pa.binary()),
            "ones": pa.array([matrix.ones.tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(row)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(vocabulary), np.array([end_id], np.uint32)
        seq, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for own, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True):
                doc_ids.append(own)
                parts.append(np.concatenate([ids, end]))
                size += len(parts[-1])
                if size >= shard_ids:
                    yield pack(seq, doc_ids, parts)
                    seq, size, doc_ids, parts = seq + 1, 0, [], []
        if parts:
            yield pack(seq, doc_ids, parts)

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    in_order = own.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(encode, SHARD).write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files alone: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix.load(row.n_ids, row.planes, row.ones).ids().astype("<u4")
                ends = np.cumsum(row.lengths)
                raw = memoryview(ids).cast("B")
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row.doc_ids, "Int64"),
                        "start": row.start + ends - row.lengths,
                        "n_tokens": row.lengths,
                        "ids_crc32": [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends, row.lengths, strict=True)],
                    }
                )

    shards = spark.read.parquet(path)
    sizes = shards.select("first_doc", "seq", "n_ids")
    starts = running_total(sizes, ["first_doc", "seq"], "n_ids", "through", "token-shards")
    starts = starts.select(
        F.col("first_doc").alias("of"), F.col("seq").alias("nth"), (F.col("through") - F.col("n_ids")).alias("start")
    )
    # one small row per shard, which holds millions of ids
    placed = shards.join(starts, F.col("first_doc").eqNullSafe(F.col("of")) & (F.col("seq") == F.col("nth")))
    columns = ["n_ids", "doc_ids", "lengths", "planes", "ones", "start"]
    return placed.select(*columns).mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")
