"""Languages of texts, also of texts that mix several.

Letter statistics learned from labelled documents score each word for each language. Scripts come
first: a word is only scored for languages written in its script. The best labelling of a text's words
is then found with a penalty for every switch, so single odd words don't break up a passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import slices, training_fold
from tradeflow.llm.words import Vocabulary, expand
from tradeflow.sources.tables import read_table

# First code points of Unicode's ranges of letters, in order, and the script of each range.
SCRIPT_STARTS = (0x41, 0x370, 0x400, 0x530, 0x590, 0x600, 0x700, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00, 0xE00, 0xE80, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x30A0, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0)
SCRIPTS = (
    "latin greek cyrillic armenian hebrew arabic other devanagari bengali gurmukhi gujarati oriya tamil telugu kannada malayalam thai lao georgian "
    "hangul latin greek other kana kana other han other hangul other"
).split()
_LETTER = re.compile(r"[^\W\d_]")
_BUCKET_BITS = 17
SWITCH_PENALTY = 12.0
UNKNOWN = "und"


def _grams(words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of four bytes of each distinct word, its borders included, and the runs per word."""
    sizes = np.maximum(words.ends - words.begins - 1, 1)
    at = expand(sizes, words.begins - 1)
    x = words.letters.astype(np.uint32)
    x = np.concatenate([x, np.full(3, 32, np.uint32)])
    return ((x[at] | x[at + 1] << 8 | x[at + 2] << 16 | x[at + 3] << 24) * np.uint32(2654435761)) >> np.uint32(32 - _BUCKET_BITS), sizes


def _scripts(words: Vocabulary) -> np.ndarray:
    """The script of each distinct word's first letter outside ASCII, else Latin; -1 without letters."""
    lead = words.letters
    follow = np.concatenate([lead[1:], [32, 32]]).astype(np.int64)
    code = np.where(lead >= 0xF0, 0x20000, np.where(lead >= 0xE0, (lead & 15).astype(np.int64) << 12 | (follow[:-1] & 63) << 6 | (follow[1:] & 63), (lead & 31).astype(np.int64) << 6 | follow[:-1] & 63))
    code = np.where(lead < 0x80, np.where((lead >= 97) & (lead <= 122), 0x61, 0), code)
    letter = (code > 0) & ((lead < 0x80) | (lead >= 0xC3))
    script = np.where(letter, np.searchsorted(SCRIPT_STARTS, code, "right") - 1, -1)
    names = sorted(set(SCRIPTS))
    number = np.append([names.index(s) for s in SCRIPTS], -1)[script]
    return np.maximum.reduceat(number, words.begins) if len(words) else number[:0]


def learn_languages(labelled: DataFrame, text: str, language: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, the log probability of each hashed letter run in each, and the scripts each uses.

    Runs are counted where the documents are and summed by Spark; at most 2^17 numbers a language
    reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            frame = part.column(0).to_pandas()
            for name, rows in frame.groupby(frame).groups.items():
                words = Vocabulary(part.column(1).take(pa.array(rows)))
                if not len(words):
                    continue
                times = np.bincount(words.codes, minlength=len(words))
                runs, sizes = _grams(words)
                counts = np.bincount(runs, np.repeat(times, sizes), 1 << _BUCKET_BITS).astype(np.int64)
                scripts = np.bincount(_scripts(words) + 1, times, len(SCRIPTS) + 1).astype(np.int64)
                for kind, values in (("run", counts), ("script", scripts)):
                    some = np.flatnonzero(values)
                    yield pa.RecordBatch.from_pydict({"language": [name] * len(some), "kind": [kind] * len(some), "item": some, "n": values[some]}, schema=layout)

    layout = pa.schema([("language", pa.string()), ("kind", pa.string()), ("item", pa.int64()), ("n", pa.int64())])
    counted = labelled.select(language, text).mapInArrow(count, "language string, kind string, item long, n long")
    sums = counted.groupBy("language", "kind", "item").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(sums["language"].unique())
    tables = {}
    for kind, width in (("run", 1 << _BUCKET_BITS), ("script", len(SCRIPTS) + 1)):
        tables[kind] = np.zeros((width, len(names)))
        rows = sums[sums["kind"] == kind]
        tables[kind][rows["item"], pd.Categorical(rows["language"], names).codes] = rows["n"]
    runs = tables["run"] + 0.1
    return names, np.log(runs / runs.sum(axis=0)).astype(np.float32), tables["script"] >= 0.01 * tables["script"].sum(axis=0)


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each row that maximises the sum of scores less ``penalty`` for each change.

    Where no run of rows gains enough elsewhere to pay for leaving the best single label, that label
    is the answer; other texts are solved step by step.
    """
    totals = scores.sum(axis=0)
    one = int(totals.argmax())
    if scores.shape[1] == 1:
        return np.zeros(len(scores), np.int64)
    others = np.delete(scores, one, axis=1).max(axis=1) - scores[:, one]
    sums = np.concatenate([[0.0], np.cumsum(others, dtype=float)])
    lowest = np.minimum.accumulate(sums)
    if max(sums.max(), sums[-1] - sums.min()) <= penalty and (sums - lowest).max() <= 2 * penalty:
        return np.full(len(scores), one)
    came = np.empty(scores.shape, np.int64)
    same = np.arange(scores.shape[1])
    value = np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(value.argmax())
        came[i] = np.where(value >= value[top] - penalty, same, top)
        value = np.maximum(value, value[top] - penalty) + row
    out = np.empty(len(scores), np.int64)
    label = int(value.argmax())
    for i in range(len(scores) - 1, -1, -1):
        out[i] = label
        label = came[i, label]
    return out


def label_languages(df: DataFrame, key: str, text: str, model: tuple[list[str], np.ndarray, np.ndarray], penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per row of ``df``: ``key``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists the passages of one language with their byte ranges. ``lang_pred`` is the language
    that covers most bytes, ``score`` its part of them. A text that is null or has no letter is
    ``und`` with score 0 and no spans. Repeated rows give repeated rows; other columns are left out.
    """
    names, chances, written = model

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            words = Vocabulary(part.column(1))
            if len(words) and names:
                runs, sizes = _grams(words)
                scores = np.add.reduceat(chances[runs], np.cumsum(sizes) - sizes)
                allowed = np.vstack([written, np.ones(len(names), bool)])[_scripts(words) + 1]
                allowed |= ~allowed.any(axis=1, keepdims=True)
                scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - penalty)[words.codes]
            out = {"lang_pred": [], "score": [], "spans": []}
            for i, value in enumerate(part.column(1).to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                if not value or not names or not _LETTER.search(value):
                    out["lang_pred"].append(UNKNOWN), out["score"].append(0.0), out["spans"].append([])
                    continue
                labels = best_labels(scores[a:b], penalty)
                edges = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [b - a]])
                begins, stops = words.starts[a + edges[:-1]] - words.offsets[i], words.stops[a + edges[1:] - 1] - words.offsets[i]
                held = np.bincount(labels[edges[:-1]], stops - begins, len(names))
                out["lang_pred"].append(names[held.argmax()])
                out["score"].append(float(held.max() / held.sum()))
                out["spans"].append([{"start": int(s), "end": int(e), "language": names[n]} for s, e, n in zip(begins, stops, labels[edges[:-1]], strict=True)])
            arrays = [pa.array(out[c], t) for c, t in (("lang_pred", pa.string()), ("score", pa.float64()), ("spans", spans))]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=[key, *out])

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("language", pa.string())]))
    rows = df.select(F.col(key), F.col(text).cast("string"))
    found = T.StructType.fromDDL("lang_pred string, score double, spans array<struct<start: int, end: int, language: string>>")
    return rows.mapInArrow(label, T.StructType([rows.schema[0], *found]))


def document_languages(spark: SparkSession, tables_dir: str, documents_per_language: int = 500) -> DataFrame:
    """The languages of all documents.

    Learns from at most ``documents_per_language`` documents of each language, whole, none of them
    held out. Only their ids and languages are sorted to choose them.
    """
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = documents.where(training_fold(F.col("doc_id")) & F.col("lang").isNotNull()).select("doc_id", F.row_number().over(order).alias("_n"))
    chosen = documents.join(F.broadcast(ids.where(F.col("_n") <= documents_per_language)), "doc_id", "left_semi")
    found = label_languages(documents, "doc_id", "text", learn_languages(chosen, "text", "lang"))
    return found.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "lang_pred", "score", "spans")
