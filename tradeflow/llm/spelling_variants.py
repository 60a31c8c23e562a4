"""Grouping the spellings of a word: which frequent words are one letter apart, and which form leads.

Two words one letter apart differ in at most two letters if their order is ignored. So each word is
taken as a set: its letters, with a number on those that repeat. The possible members are dealt into
``PARTS`` parts, and a word is listed under the hashes of all choices of ``PARTS - 2`` parts. Two members
lie in two parts at most, so words one letter apart agree on some choice. Words that meet under a
signature are compared letter by letter.

A signature may be shared by very many words, such as anagrams. Words under such a signature are
matched by what is left without one of their letters instead, where only words one letter apart meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradeflow.llm.common import slices, stored
from tradeflow.llm.words import LOWER, byte_hashes, cut_texts, distinct, expand, find_ranges, mixed, text_bytes
from tradeflow.operators.chains import follow_links

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
# A word's form must be at least this many times as frequent.
LEAD = 2
PARTS = 7
CROWD = 32
_ASCII_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_LATIN_LEAD = 0xC3  # the first byte of U+00C0 to U+00FF


def count_words(df: DataFrame, text: str) -> DataFrame:
    """The words of ``text`` with their number ``n``: runs of letters A to Z or U+00C0 to U+00FF, with A to Z in
    lower case. Words of fewer than ``MIN_LETTERS`` letters are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            data, offsets = text_bytes(part.column(0))
            accented = data == _LATIN_LEAD
            second = np.concatenate([[False], accented[:-1]]) if len(data) else accented
            starts, ends, _ = find_ranges(_ASCII_LETTERS[data] | accented | second, offsets)
            extra = np.concatenate([[0], np.cumsum(second)])
            long = ends - starts - extra[ends] + extra[starts] >= MIN_LETTERS
            data, starts, ends = LOWER[data], starts[long], ends[long]
            codes, _, place = distinct(byte_hashes(data, starts, ends))
            words = cut_texts(data, starts[place], ends[place])
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(codes, minlength=len(words)))], names=["word", "n"])

    return df.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_signatures(words: list[str]) -> np.ndarray:
    """One row of signatures a word; words whose letter sets differ by two members at most share one."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    order = np.lexsort((letters, word))
    letters = letters[order]
    new = np.flatnonzero((np.diff(word, prepend=-1) != 0) | np.concatenate([[True], letters[1:] != letters[:-1]])[: len(letters)])
    sizes = np.diff(new, append=len(letters))
    members = mixed((letters << np.uint64(32)) + expand(sizes, np.zeros(len(sizes), np.int64)).astype(np.uint64))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (word, (members % np.uint64(PARTS)).astype(np.int64)), mixed(members))
    parts = mixed(parts + np.arange(1, PARTS + 1, dtype=np.uint64))
    left_out = combinations(range(PARTS), 2)
    return np.column_stack([mixed(parts.sum(axis=1) - parts[:, i] - parts[:, j] + np.uint64(PARTS * i + j)) for i, j in left_out])


def _listed(words: DataFrame) -> DataFrame:
    """Each word with its ``n`` under all its signatures."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = letter_signatures(batch.column(0).to_pylist())
            place = pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(found.reshape(-1).view(np.int64)), batch.column(0).take(place), batch.column(1).take(place)], names=["signature", "word", "n"])

    return words.select("word", "n").mapInArrow(listed, "signature long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` one letter apart: ``a`` < ``b`` with their numbers ``a_n`` and ``b_n``.

    Words are shuffled by signature once; the count and both sides of the join share that shuffle.
    """
    size = F.count(F.lit(1)).over(W.partitionBy("signature"))
    # The join makes many more rows than it reads, so its tasks must not be merged by the size of their input.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = _listed(words).repartition(tasks, "signature").withColumn("size", size).where("size > 1")
    usual = listed.where(F.col("size") <= CROWD)
    other = usual.select("signature", F.col("word").alias("b"), F.col("n").alias("b_n"))
    near = (F.col("word") < F.col("b")) & (F.levenshtein("word", "b", 1) == 1)
    pairs = usual.join(other, "signature").where(near).select(F.col("word").alias("a"), F.col("n").alias("a_n"), "b", "b_n")

    crowded = stored(listed.where(F.col("size") > CROWD).select("word", "n").distinct(), "crowded_words")
    place = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place")
    shorter = crowded.select("word", "n", place).withColumn("rest", F.concat(F.expr("left(word, place - 1)"), F.expr("substr(word, place + 1)")))
    replaced = shorter.join(shorter.select("place", "rest", F.col("word").alias("b"), F.col("n").alias("b_n")), ["place", "rest"]).where(F.col("word") < F.col("b"))
    added = shorter.join(crowded.select(F.col("word").alias("rest"), F.col("n").alias("b_n")), "rest").withColumnRenamed("rest", "b")
    columns = [F.least("word", "b").alias("a"), F.when(F.col("word") < F.col("b"), F.col("n")).otherwise(F.col("b_n")).alias("a_n")]
    columns += [F.greatest("word", "b").alias("b"), F.when(F.col("word") < F.col("b"), F.col("b_n")).otherwise(F.col("n")).alias("b_n")]
    return pairs.unionByName(replaced.select(*columns)).unionByName(added.select(*columns)).distinct()


def group_spellings(df: DataFrame, text: str) -> DataFrame:
    """The frequent words of ``text`` and their leading forms.

    Per word of at least ``MIN_LETTERS`` letters that occurs ``MIN_OCCURRENCES`` times or more: ``n``, the
    times it occurs; ``n_near``, the number of such words one inserted, deleted or replaced letter away;
    ``form``, the most frequent of these (the first in code-point order of equal ones), if it is at least
    ``LEAD`` times as frequent, and its number ``form_n``; ``root``, the word reached from form to form.
    Null and empty texts add no words, repeated rows count each time, and an empty table gives an
    empty result. Columns other than ``text`` are not looked at.
    """
    words = stored(count_words(df, text).where(F.col("n") >= MIN_OCCURRENCES), "word_counts")
    pairs = stored(near_words(words), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("form")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("form")).alias("near"))
    )
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    leads = -F.col("best.n") >= LEAD * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(leads, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, -F.col("best.n")).alias("form_n")
    )
    forms = stored(forms, "word_forms")
    roots = follow_links(forms, "word", "form").select("word", "last")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
