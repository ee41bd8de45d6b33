"""SentencePiece encoding that keeps the place of every piece in the source text.

Texts are normalised by the longest match in the model's compiled character map,
noting for each byte of the result the source byte it came from. The normalised
text is cut at spaces, which no piece of the model crosses, and the library
encodes each distinct part once. Piece lengths then project onto source bytes.

Null and empty texts give no ids and decode to an empty text. Repeated rows each
get their own result; an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.llm.columns import table
from lakeledger.llm.pieces import PieceIds

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Text that is encoded at once.
PART_BYTES = 1 << 20


class CharacterMap:
    """The rules of a compiled character map: a double-array trie, then the replacements."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches ``text`` from ``at`` on."""
        if not self.units:
            return None
        found, node = None, self._child(0, self.units[0])
        for k in range(at, len(text)):
            node ^= text[k]
            unit = self.units[node]
            if unit & 0x800000FF != text[k]:
                break
            node = self._child(node, unit)
            if unit >> 8 & 1:
                found = k + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _child(node: int, unit: int) -> int:
        return node ^ (unit >> 10) << ((unit & 0x200) >> 6)


class Normalised(NamedTuple):
    text: str
    #: For each UTF-8 byte of ``text``, and for its end, a byte place in the source.
    source: np.ndarray


class Encoder:
    """A SentencePiece model with byte fallback, split into its three steps."""

    def __init__(self, path: str) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.library.serialized_model_proto())
        kinds = type(model.pieces[0])
        if not model.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError("the model must have byte fallback and no symbols of its own")
        self.rules = model.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.bytes_of = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.cuts = not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces)

        spec = sentencepiece_model_pb2.ModelProto()
        spec.CopyFrom(model)
        spec.normalizer_spec.Clear()
        spec.normalizer_spec.name = "identity"
        spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = False
        plain = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.ids = PieceIds(plain.encode)
        self.ids_after_space = PieceIds(lambda part: plain.encode(SPACE + part))

    def normalise(self, text: str) -> Normalised:
        raw = text.encode()
        if self.rules.precompiled_charsmap or self.rules.remove_extra_whitespaces or not self.rules.escape_whitespaces:
            return self._by_rules(raw)
        wide = np.where(np.frombuffer(raw, np.uint8) == 32, len(SPACE.encode()), 1)
        lead = SPACE if self.rules.add_dummy_prefix and text else ""
        return Normalised(lead + text.replace(" ", SPACE), np.concatenate(
            (np.zeros(len(lead.encode()), np.int64), np.repeat(np.arange(len(raw)), wide), [len(raw)])))

    def _by_rules(self, raw: bytes) -> Normalised:
        space = SPACE.encode() if self.rules.escape_whitespaces else b" "
        squeeze = self.rules.remove_extra_whitespaces
        out, source, at, after_space = bytearray(), [], 0, squeeze
        while at < len(raw):
            rule = self.map.longest(raw, at)
            if rule is None:
                lead = raw[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                new = raw[at:at + size]
                places = range(at, at + size)
            else:
                size, new = rule
                places = [at] * len(new)
            for byte, place in zip(new, places):
                if byte == 32 and after_space and squeeze:
                    continue
                after_space = byte == 32
                out += space if byte == 32 else bytes([byte])
                source += [place] * (len(space) if byte == 32 else 1)
            at += size
        end = len(raw)
        while squeeze and out.endswith(space):
            end = source[-1]
            del out[-len(space):], source[-len(space):]
        if out and self.rules.add_dummy_prefix:
            out[:0] = space
            source[:0] = [source[0]] * len(space)
        return Normalised(out.decode(), np.array([*source, end], np.int64))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source byte where each piece begins, followed by the end of the last."""
        normal = self.normalise(text)
        if not normal.text:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if not self.cuts:
            ids = self.ids.of([normal.text])
        elif SPACE + SPACE in normal.text or normal.text[0] != SPACE:
            ids = self.ids.of(re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normal.text))
        else:
            ids = self.ids_after_space.of(normal.text[1:].split(SPACE))
        return ids, normal.source[np.concatenate(([0], np.cumsum(self.bytes_of[ids])))]

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@cache
def encoder(path: str) -> Encoder:
    """The encoder of a file, made once per Python worker."""
    return Encoder(path)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def _small(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``PART_BYTES`` of text, so that ids and places of few texts are held at once."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + PART_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encode(docs: DataFrame, model: str, text: str = "text", places: bool = True, check: bool = False) -> DataFrame:
    """Adds ``ids``, and ``places`` if asked for, to each row; columns of these names are replaced.

    Piece k covers the UTF-8 bytes of the text from ``places[k]`` to ``places[k + 1]``. With
    ``check`` the ids are decoded again, and ``decoded_sha256`` tells what they stand for.
    """
    new = T.StructType().add("ids", T.ArrayType(T.IntegerType()))
    if places:
        new = new.add("places", T.ArrayType(T.IntegerType()))
    if check:
        new = new.add("decoded_sha256", T.StringType())
    docs = docs.drop(*(set(new.names) - {text}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int32())
        for batch in (part for whole in batches for part in _small(whole, text)):
            found = [encoder(model).encode(x or "") for x in batch.column(text).to_pylist()]
            columns = [pa.array([x[0].view(np.int32) for x in found], lists)]
            if places:
                columns.append(pa.array([x[1].astype(np.int32) for x in found], lists))
            if check:
                columns.append(pa.array([hashlib.sha256(encoder(model).decode(x[0].tolist()).encode()).hexdigest() for x in found]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *new.names])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *new.fields]))


def decode(encoded: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each row's ids stand for; null gives an empty text."""
    encoded = encoded.drop(*({text} - {ids}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [encoder(model).decode(x or []) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))


def digests(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: its key, number of ids, digests of the ids and of the decoded text, and the bytes covered."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(map(str, range(len(encoder(model).bytes_of))))
        for batch in batches:
            count, id_hash, text_hash, covered = [], [], [], []
            for value in batch.column("text"):
                ids, places = encoder(model).encode(value.as_py() or "")
                ids = ids.tolist()
                count.append(len(ids))
                id_hash.append(hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest())
                text_hash.append(hashlib.sha256(encoder(model).decode(ids).encode()).hexdigest())
                covered.append(int(places[-1] - places[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(count, pa.int64()), pa.array(id_hash, pa.string()),
                 pa.array(text_hash, pa.string()), pa.array(covered, pa.int64())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"{key} {docs.schema[key].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, "
             "decoded_sha256 string, covered_bytes bigint")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded and decoded form of every document, as digests."""
    return digests(table(spark, folder, "documents"), model_path())
