"""Lengths of texts in word pieces, counted in one pass without building the pieces.

Greedy tokenising takes the longest vocabulary piece again and again. Here the vocabulary is a trie
whose nodes also know where to go on when no piece continues, and how many pieces end by going there.
Each character then moves the automaton forward once, and the count comes from adding those numbers.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import slices
from tradeflow.llm.sentencepiece_codec import BYTE, SPACE, Codec, read_model
from tradeflow.llm.words import byte_hashes, cut_texts, distinct, find_words, text_bytes
from tradeflow.sources.tables import read_table


class PieceCounter:
    """Counts the pieces of a word under greedy longest match.

    ``pieces`` is the vocabulary; ``mark`` is what a word begins with in it. A character that no piece
    begins with counts as its UTF-8 bytes.
    """

    def __init__(self, pieces: Iterable[str], mark: str = SPACE):
        self.children: list[dict[str, int]] = [{}]
        ends = {0}
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                node = self.children[node][char]
            ends.add(node)
        self.fail = [-1] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for char, node in self.children[parent].items():
                    following.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = 0, 1
                        continue
                    back, count = self.fail[parent], self.popped[parent]
                    while back >= 0 and char not in self.children[back]:
                        count += self.popped[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[node], self.popped[node] = self.children[back][char], count
            level = following
        self.mark = mark

    def count(self, word: str) -> int:
        """Number of pieces of one word."""
        children, fail, popped = self.children, self.fail, self.popped
        node = total = 0
        text = self.mark + word + "\0"
        for at, char in enumerate(text):
            last = at == len(text) - 1
            while last or char not in children[node]:
                if node == 0:
                    break
                if fail[node] < 0:
                    return self._count_plainly(self.mark + word)
                total += popped[node]
                node = fail[node]
            if last:
                return total
            if char in children[node]:
                node = children[node][char]
            else:
                total += len(char.encode())
        return total

    def _count_plainly(self, text: str) -> int:
        """Count piece by piece; needed where a piece's beginning holds a character that is no piece."""
        at = total = 0
        while at < len(text):
            node, end, longest = 0, at, at
            while end < len(text) and text[end] in self.children[node]:
                node = self.children[node][text[end]]
                end += 1
                if self.fail[node] == 0 and self.popped[node] == 1:
                    longest = end
            total += 1 if longest > at else len(text[at].encode())
            at = max(longest, at + 1)
        return total


def piece_vocabulary(model: bytes) -> list[str]:
    """The text pieces of a SentencePiece model file, without byte and control pieces."""
    return [piece for piece, kind in Codec(model).pieces if kind not in (2, 3, BYTE)]


def count_tokens(df: DataFrame, key: str, text: str, pieces: list[str]) -> DataFrame:
    """Per row of ``df``: ``key``, ``n_words`` and ``n_tokens``; null and empty texts have none.

    Distinct words of a slice are counted once. Repeated rows give repeated rows, and other columns
    are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for part in slices(batches, 1):
            data, offsets = text_bytes(part.column(1))
            starts, ends, first = find_words(data, offsets)
            codes, _, place = distinct(byte_hashes(data, starts, ends))
            sizes = np.array([counter.count(w) for w in cut_texts(data, starts[place], ends[place])], np.int64)
            until = np.concatenate([[0], np.cumsum(sizes[codes])]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(np.diff(until[first]))], names=[key, "n_words", "n_tokens"])

    rows = df.select(F.col(key), F.col(text).cast("string"))
    schema = T.StructType([rows.schema[0], T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return rows.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Greedy word-piece lengths of all documents."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id", "text", piece_vocabulary(model))
