"""Token ids of a corpus in compact shards that answer questions without unpacking.

Texts are encoded in ascending key order, and each run of about a million tokens
becomes one wavelet matrix: a bit plane for each bit of the token codes, every
plane ordered by the bits above it. Counts of set bits by block let a shard
return any token, count a token up to a place, or find its k-th occurrence,
reading a few words of each plane. Token codes number the shard's own distinct
ids, so common vocabularies need fewer planes.

Null and empty texts hold only the end id. Rows without a key come first;
repeated keys each keep their own tokens; an empty table gives no shards.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.llm.columns import table
from lakeledger.llm.pieces import PieceIds
from lakeledger.streaming.storage import stored

TOKENIZER = "byte_bpe_50k.json"
END = 0
#: A shard is closed after so many tokens.
SHARD_TOKENS = 1 << 20
BLOCK_BITS = 512

_HEADER = struct.Struct("<4sQII")
_MAGIC = b"WVM1"


class WaveletMatrix:
    """A sequence of token ids with access, counting and occurrence lookup."""

    def __init__(self, alphabet: np.ndarray, length: int, planes: list[np.ndarray]) -> None:
        self.alphabet, self.length, self.planes = alphabet, length, planes
        self._blocks: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        alphabet = np.flatnonzero(np.bincount(ids)) if len(ids) else np.zeros(0, np.int64)
        code = np.zeros(int(alphabet[-1]) + 1 if len(alphabet) else 1, np.uint32)
        code[alphabet] = np.arange(len(alphabet))
        rest = code[ids].astype(np.uint16 if len(alphabet) <= 1 << 16 else np.uint32)
        planes = []
        for bit in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            is_set = (rest & rest.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(is_set, bitorder="little"))
            rest = np.concatenate((rest[~is_set], rest[is_set]))
        return cls(alphabet.astype("<u4"), len(ids), planes)

    def to_bytes(self) -> bytes:
        body = zstandard.ZstdCompressor(1).compress(self.alphabet.tobytes() + b"".join(p.tobytes() for p in self.planes))
        return _HEADER.pack(_MAGIC, self.length, len(self.alphabet), len(self.planes)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, length, letters, planes = _HEADER.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(zstandard.ZstdDecompressor().decompress(data[_HEADER.size:]), np.uint8)
        each = (length + 7) // 8
        return cls(body[:4 * letters].view("<u4"), length,
                   [body[4 * letters + k * each:4 * letters + (k + 1) * each] for k in range(planes)])

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the last to the first."""
        rest = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, plane in enumerate(reversed(self.planes)):
            is_set = np.unpackbits(plane, count=self.length, bitorder="little").astype(bool)
            zeros = self.length - int(np.count_nonzero(is_set))
            above = np.empty_like(rest)
            above[~is_set] = rest[:zeros]
            above[is_set] = rest[zeros:] | rest.dtype.type(1 << k)
            rest = above
        return self.alphabet[rest]

    def _ones(self, plane: int, upto: int) -> int:
        """Set bits of a plane before place ``upto``."""
        if self._blocks is None:
            size = BLOCK_BITS // 8
            self._blocks = [np.concatenate(([0], np.cumsum(np.add.reduceat(
                np.bitwise_count(p), np.arange(0, len(p), size), dtype=np.int64)))) if len(p) else np.zeros(1, np.int64)
                for p in self.planes]
        block, rest = divmod(upto, BLOCK_BITS)
        bits = np.unpackbits(self.planes[plane][block * BLOCK_BITS // 8:(upto + 7) // 8], bitorder="little")
        return int(self._blocks[plane][block]) + int(bits[:rest].sum())

    def _step(self, plane: int, at: int, is_set: int) -> int:
        ones = self._ones(plane, at)
        return self.length - self._ones(plane, self.length) + ones if is_set else at - ones

    def access(self, at: int) -> int:
        """The token at a place."""
        if not 0 <= at < self.length:
            raise IndexError(at)
        code = 0
        for plane in range(len(self.planes)):
            is_set = int(self.planes[plane][at >> 3]) >> (at & 7) & 1
            code = code << 1 | is_set
            at = self._step(plane, at, is_set)
        return int(self.alphabet[code])

    def _code(self, token: int) -> int | None:
        code = int(np.searchsorted(self.alphabet, token))
        return code if code < len(self.alphabet) and self.alphabet[code] == token else None

    def count(self, token: int, upto: int | None = None) -> int:
        """Occurrences of a token before place ``upto``, or in all."""
        code = self._code(token)
        if code is None:
            return 0
        low, high = 0, self.length if upto is None else min(upto, self.length)
        for plane in range(len(self.planes)):
            is_set = code >> (len(self.planes) - 1 - plane) & 1
            low, high = self._step(plane, low, is_set), self._step(plane, high, is_set)
        return high - low

    def find(self, token: int, k: int) -> int | None:
        """The place of the k-th occurrence of a token, from 0; None if there are fewer."""
        if k < 0 or k >= self.count(token):
            return None
        low, high = 0, self.length
        while low + 1 < high:
            middle = (low + high) // 2
            low, high = (middle, high) if self.count(token, middle) <= k else (low, middle)
        return low


class Encoder:
    """The tokenizers library; byte-level models are fed word by word."""

    _WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str) -> None:
        import json

        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before = settings["pre_tokenizer"] or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before["add_prefix_space"] and settings["normalizer"] is None)
        special = [re.escape(t["content"]) for t in settings["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.words = regex.compile(self._WORDS).findall
        # The same words for texts whose letters and digits both libraries see alike.
        self.plain_text = re.compile("[\0-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ‐-‧]*").fullmatch
        self.plain_words = re.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # The visible character that stands for each byte.
        shown = dict(zip(sorted(set(range(256)) - {*range(33, 127), *range(161, 173), *range(174, 256)}), range(256, 512)))
        assert letters.pre_tokenize_str("\n")[0][0] == chr(shown[10])
        model = self.library.model
        self.ids = PieceIds(lambda word: [
            t.id for t in model.tokenize(word.encode().decode("latin-1").translate(shown))])

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or self.special and self.special.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.ids.of((self.plain_words if self.plain_text(text) else self.words)(text))


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a file, made once per Python worker."""
    return Encoder(path)


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def write_shards(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encodes texts in key order and stores them; one row for each shard.

    ``part`` and ``start`` order the shards: ``start`` is a shard's first token
    counted from the beginning of its part.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def shard(keys: list, sizes: list[int], ids: list[np.ndarray], start: int) -> pa.RecordBatch:
        matrix = WaveletMatrix.build(np.concatenate(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start], pa.int64()),
             pa.array([matrix.length], pa.int64()), pa.array([keys], pa.list_(pa.int64())),
             pa.array([sizes], pa.list_(pa.int64())), pa.array([matrix.to_bytes()], pa.binary())],
            ["part", "start", "n_tokens", "keys", "sizes", "matrix"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, ids, held, start = [], [], [], 0, 0
        for batch in batches:
            for name, value in zip(batch.column("key").to_pylist(), batch.column("text")):
                own = np.append(encoder(tokenizer).encode(value.as_py() or ""), np.uint32(END))
                keys.append(name)
                sizes.append(len(own))
                ids.append(own)
                held += len(own)
                if held >= SHARD_TOKENS:
                    yield shard(keys, sizes, ids, start)
                    keys, sizes, ids, held, start = [], [], [], 0, start + held
        if keys:
            yield shard(keys, sizes, ids, start)

    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).repartitionByRange(
        parts, "key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(run, "part int, start bigint, n_tokens bigint, keys array<bigint>, "
                                          "sizes array<bigint>, matrix binary"), "token-shards")


def placed(shards: DataFrame) -> DataFrame:
    """Shards with ``start`` counted from the first token of the corpus."""
    ends = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row for each part
    before = np.cumsum([0, *(r["n"] for r in ends)])
    base = shards.sparkSession.createDataFrame(
        [(r["part"], int(n)) for r, n in zip(ends, before)], "part int, before bigint")
    return shards.join(F.broadcast(base), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_digests(shards: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document, from its shard: key, first token's place, tokens and their checksum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, keys, sizes, matrix in zip(*(batch.column(c) for c in ("start", "keys", "sizes", "matrix"))):
                tokens = WaveletMatrix.from_bytes(matrix.as_py()).tokens()
                size = sizes.values.to_numpy()
                ends = np.cumsum(size)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(ends - size + start.as_py()), pa.array(size),
                     pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(ends - size, ends)], pa.int64())],
                    [key, "start", "n_tokens", "ids_crc32"])

    return placed(shards).mapInArrow(run, f"{key} bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's tokens to shards and reads them back."""
    return read_digests(write_shards(table(spark, folder, "documents"), tokenizer_path()))
