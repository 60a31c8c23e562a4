"""SentencePiece encoding with source spans, and decoding.

A model file holds pieces, and a compiled character map: a double-array trie from source strings to
their normal forms. Encoding replaces the longest mapped prefix at each position and records which
source byte every normalised byte came from. Pieces are cut from the normalised text and their limits
projected back, so each piece carries the byte span of the original text that it stands for.

No piece of the supported models continues past the start of a new word, so a text's pieces are those
of its words. Each slice of documents therefore segments its distinct words once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import slices
from tradeflow.llm.words import byte_hashes, cut_texts, distinct, expand, text_bytes
from tradeflow.sources.tables import read_table

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
PIECE_COLUMNS = [
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("span_starts", T.ArrayType(T.IntegerType())),
    T.StructField("span_ends", T.ArrayType(T.IntegerType())),
]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of each field of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = varint() if key & 7 == 2 else 4 if key & 7 == 5 else 8
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """The compiled character map: longest source prefix to its normal form."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.forms = compiled[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``source[at:]`` and its normal form."""
        units, found = self.units, None
        node = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for end in range(at, len(source)):
            node ^= source[end]
            unit = units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.forms[found[1] : self.forms.index(b"\0", found[1])]


class Codec:
    """One model file, ready to encode and decode batches of texts."""

    def __init__(self, model: bytes):
        pieces, settings = [], {}
        self.suffix_spaces = False
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece[1].decode(), piece.get(3, NORMAL)))
            elif number == 2:
                self.suffix_spaces = bool(dict(_fields(value)).get(24, 0))
            elif number == 3:
                settings.update(_fields(value))
        self.model, self.pieces = model, pieces
        self.map = CharacterMap(settings[2]) if settings.get(2) else None
        self.add_prefix = bool(settings.get(3, 1))
        self.squeeze = bool(settings.get(4, 1))
        if self.suffix_spaces or not settings.get(5, 1):
            raise ValueError("models that keep plain spaces or mark words at their end are not supported")
        self.defined = sorted((p.encode() for p, kind in pieces if kind == USER_DEFINED), key=len, reverse=True)
        self.end_id = next(i for i, (p, kind) in enumerate(pieces) if p == "</s>" and kind == CONTROL)
        self.crossing = any(SPACE in p.lstrip(SPACE) for p, _ in pieces)
        self.line_alone = not any("\n" in p for p, _ in pieces)

    @cached_property
    def segmenter(self) -> sentencepiece.SentencePieceProcessor:
        """The model's pieces without its normaliser: a later field replaces an earlier one."""
        plain = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00\x28\x00"
        return sentencepiece.SentencePieceProcessor(model_proto=self.model + b"\x1a" + bytes([len(plain)]) + plain)

    @cached_property
    def surfaces(self) -> list[bytes]:
        """Bytes that each id decodes to."""
        special = {BYTE: lambda p: bytes([int(p[3:-1], 16)]), CONTROL: lambda p: b"\xff", UNKNOWN: lambda p: " ⁇ ".encode()}
        return [special[kind](p) if kind in special else p.replace(SPACE, " ").encode() for p, kind in self.pieces]

    @cached_property
    def lengths(self) -> np.ndarray:
        """UTF-8 length of each id's piece in normalised text with plain spaces."""
        return np.array([1 if kind == BYTE else len(p.replace(SPACE, " ").encode()) for p, kind in self.pieces], np.int64)

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """Normalised text with plain spaces, and for each byte (and the end) its source byte."""
        source, out, origin, at = text.encode(), [], [], 0
        while at < len(source):
            defined = next((d for d in self.defined if source.startswith(d, at)), None)
            found = (len(defined), defined) if defined else self.map.longest(source, at) if self.map else None
            if found is None:
                size = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                found = size, source[at : at + size]
            for char in found[1].decode().replace(SPACE, " "):
                if char == " " and self.squeeze and (not out or out[-1] == " "):
                    continue
                out.append(char)
                origin.append(at)
            at += found[0]
        while self.squeeze and out and out[-1] == " ":
            out.pop()
            at = origin.pop()
        return "".join(out).encode(), np.append(np.repeat(np.array(origin, np.int64), [len(c.encode()) for c in out]), at)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, their source spans, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        origin = None
        if self.map or self.squeeze or self.defined or SPACE.encode() in data.tobytes():
            normal = [self.normalise(t or "") for t in texts.to_pylist()]
            data = np.frombuffer(b"".join(n for n, _ in normal), np.uint8)
            offsets = np.concatenate([[0], np.cumsum([len(n) for n, _ in normal])]).astype(np.int64)
            origin = [o for _, o in normal]
        space, line = data == 32, data == 10
        begins = np.zeros(len(data) + 1, bool)
        if not self.crossing:
            begins[:-1] = space
            begins[1:-1] &= ~space[:-1]
            begins[:-1] |= line & self.line_alone
            begins[1:] |= line & self.line_alone
        begins[offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        texts_first = np.searchsorted(starts, offsets)
        first = texts_first[:-1][np.diff(offsets) > 0]
        hashes = byte_hashes(data, starts, ends)
        hashes[first] = np.arange(len(first))  # the word that begins a text has a space put before it
        codes, _, place = distinct(hashes)
        words = cut_texts(data, starts[place], ends[place])
        if self.add_prefix:
            for code in codes[first].tolist():
                words[code] = " " + words[code]
        words = [w.replace(" ", SPACE) for w in words]
        found = self.segmenter.encode(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        wide = self.lengths[flat]
        begin = np.cumsum(sizes) - sizes
        if self.unknown_possible:
            for i in np.unique(np.searchsorted(begin, np.flatnonzero(flat == self.unknown_id), "right") - 1):
                wide[begin[i] : begin[i] + sizes[i]] = [len(p.replace(SPACE, " ").encode()) for p in self.segmenter.encode(words[i], out_type=str)]
        repeats = sizes[codes]
        take = expand(repeats, begin[codes])
        ids, until = flat[take], np.cumsum(wide[take])
        limits = np.concatenate([[0], np.cumsum(repeats)])[texts_first]
        counts = np.diff(limits)
        added = np.arange(1, len(counts) + 1) * 0 + self.add_prefix
        shift = np.repeat(offsets[:-1] + np.cumsum(added * (counts > 0)), counts)
        span_end = until - shift
        span_start = np.maximum(np.concatenate([[0], until[:-1]]) - shift, 0)
        if origin is not None:
            for o, a, b in zip(origin, limits[:-1], limits[1:], strict=True):
                span_start[a:b], span_end[a:b] = o[span_start[a:b]], o[span_end[a:b]]
        return ids, span_start.astype(np.int32), span_end.astype(np.int32), counts

    @cached_property
    def unknown_id(self) -> int:
        return next(i for i, (_, kind) in enumerate(self.pieces) if kind == UNKNOWN)

    @cached_property
    def unknown_possible(self) -> bool:
        return not any(kind == BYTE for _, kind in self.pieces)

    def decode(self, ids: list[int]) -> str:
        """The text of one sequence of ids, as the model's own library gives it."""
        while ids and self.pieces[ids[-1]][1] == CONTROL:
            ids = ids[:-1]
        out = b"".join([self.surfaces[i] for i in ids])
        try:
            text = out.decode()
        except UnicodeDecodeError:
            text = self._decode_lenient(ids)
        first = next((self.pieces[i][0] for i in ids if self.pieces[i][1] != CONTROL), "")
        return text[1:] if (self.add_prefix or self.squeeze) and first.startswith(SPACE) else text

    def _decode_lenient(self, ids: list[int]) -> str:
        """Text in which each byte piece that takes no part in a valid character is U+FFFD."""
        out, at = [], 0
        while at < len(ids):
            if self.pieces[ids[at]][1] != BYTE:
                out.append("" if self.pieces[ids[at]][1] == CONTROL else self.surfaces[ids[at]].decode())
                at += 1
                continue
            lead = self.surfaces[ids[at]][0]
            size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            part = ids[at : at + size]
            try:
                out.append(b"".join(self.surfaces[i] if self.pieces[i][1] == BYTE else b"\xff" for i in part).decode())
                at += size
            except UnicodeDecodeError:
                out.append("\ufffd")
                at += 1
        return "".join(out)


def read_model(path: str) -> bytes:
    """A model file's bytes (under a megabyte), read once by the driver and sent with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, key: str, text: str, model: bytes, add_end: bool = True, decode: bool = False) -> DataFrame:
    """Per row of ``df``: ``key``, ``ids``, and ``span_starts`` and ``span_ends`` in source bytes.

    A null text counts as empty. With ``add_end`` the end id follows every text, with an empty span at
    the text's end. With ``decode`` the text that the ids give back follows as ``decoded``. Repeated rows give repeated rows; columns other than ``key`` and ``text`` are left
    out, so they can't clash.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for part in slices(batches, 1):
            ids, starts, ends, sizes = codec.encode(part.column(1))
            if add_end:
                last = np.cumsum(sizes)
                whole = pa.compute.fill_null(pa.compute.binary_length(part.column(1)), 0).to_numpy(zero_copy_only=False)
                ids, starts, ends = np.insert(ids, last, codec.end_id), np.insert(starts, last, whole), np.insert(ends, last, whole)
                sizes = sizes + 1
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (ids, starts, ends)]
            if decode:
                lists.append(pa.array([codec.decode(ids[a:b].tolist()) for a, b in pairwise(offsets.to_pylist())], pa.string()))
            yield pa.RecordBatch.from_arrays([part.column(0), *lists], names=names)

    rows = df.select(F.col(key), F.col(text).cast("string"))
    columns = [rows.schema[0], *PIECE_COLUMNS, *([T.StructField("decoded", T.StringType())] if decode else [])]
    names = [c.name for c in columns]
    return rows.mapInArrow(encode, T.StructType(columns))


def decode_ids(df: DataFrame, ids: str, name: str, model: bytes) -> DataFrame:
    """``df`` with the text of its ``ids`` column as ``name``; null or empty ids give an empty text."""

    @F.arrow_udf(T.StringType())
    def decoded(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        limits = column.offsets.to_pylist()
        flat = column.values.to_numpy(zero_copy_only=False)
        return pa.array([codec.decode(flat[a:b].tolist()) for a, b in pairwise(limits)], pa.string())

    return df.withColumn(name, decoded(F.col(ids)))


_CODECS: dict[bytes, Codec] = {}


def _codec(model: bytes) -> Codec:
    """One codec a worker process, built on first use."""
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = Codec(model)
    return _CODECS[model]


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text these decode to."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id", "text", model, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.element_at("span_ends", -1).cast("long").alias("n_bytes"),
    )
