"""Removing lines that stand earlier in the corpus, word for word or with few words changed.

Two lines differ by one word at most if they agree once a word is deleted from one or both of them. So
each line is listed under the hashes of all its versions with a word left out, and lines that meet
under a hash are near copies. Two such lines also share their first or their second half. Only lines
that share a half with another line are listed under their versions, which spares most of the corpus
that step and loses nothing.

Of a long line one word in twenty may be changed. Its words are dealt into classes by their hashes, and
it is listed under what is left of it once all words but those of one class are deleted. A change touches
two classes at most, so with more than twice as many classes as changes one class is left as it was. Its
words stand all over the line: a passage that otherwise different lines share does not bring them together.
Each repetition of a word in a line counts as a word of its own, so that lines of few words fill all classes.

Most lines share neither a half nor a class with any other. Only the texts of those that do are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import slices, split_by_keys, stored
from tradeflow.llm.words import byte_hashes, deletion_hashes, expand, find_words, mixed, range_hashes, text_bytes
from tradeflow.sources.tables import read_table

MIN_WORDS = 4
MIN_WORDS_NEAR = 8
WORDS_PER_CHANGE = 20
# The shortest line that may be an earlier copy of one with two changes.
MIN_WORDS_DEALT = 2 * WORDS_PER_CHANGE - 2
# Classes that a line is not listed under, those with the fewest words.
SPARE_CLASSES = 2
# The longest line that may be an earlier copy of one with a single change.
MAX_WORDS_LISTED = 2 * WORDS_PER_CHANGE
SKETCH_BITS = 1024


class Lines:
    """The lines with words of some texts: text and number of each line, and where its words are."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        starts, ends, first = find_words(data, offsets)
        breaks = np.flatnonzero(data == 10)
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[:-1])[text]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
        self.text, self.number = text[new], number[new]
        self.starts, self.ends = new, np.append(new[1:], len(starts)) if len(new) else new
        self.words = byte_hashes(data, starts, ends)
        self.contents = range_hashes(self.words, self.starts, self.ends)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int64)))


def size_levels(longest: int) -> np.ndarray:
    """Where the levels of line length begin, in words, up to one beyond lines of ``longest`` words."""
    steps = 1 << np.arange(max(longest, 1).bit_length() + 1)
    return np.sort(np.concatenate([2 * WORDS_PER_CHANGE * steps, 3 * WORDS_PER_CHANGE * steps]))


def numbered_words(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words of the lines ``words[start:end]``, different for each repetition in a line.

    A changed word alters two of a line's hashes at most, apart from their order.
    """
    line = np.repeat(np.arange(len(starts)), ends - starts)
    held = words[expand(ends - starts, starts)]
    order = np.lexsort((held, line))
    new = (np.diff(line[order], prepend=-1) != 0) | (np.diff(held[order], prepend=np.uint64(0)) != 0)
    at = np.arange(len(held))
    times = np.empty_like(held)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(held + times * np.uint64(0x9E3779B97F4A7C15))


def class_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What is left of the lines ``words[start:end]`` in each class: the line's number and the hash.

    Lines are compared with the number of classes that suits the later one's level of length. So a line
    is listed for its own level and, if it is near a bound, for the next one. Small classes are alike in
    many lines. The ``SPARE_CLASSES`` smallest are left out, and there are as many more: of the classes
    that two near copies have in common, the largest is always listed for both.
    """
    size = ends - starts
    levels = size_levels(int(size.max(initial=0)))
    level_of = lambda n: np.searchsorted(levels, np.maximum(n, levels[0]), "right") - 1
    lowest = level_of(size * WORDS_PER_CHANGE // (WORDS_PER_CHANGE + 1))
    highest = level_of(size * WORDS_PER_CHANGE // (WORDS_PER_CHANGE - 1))
    line = np.repeat(np.arange(len(size)), np.where(size >= MIN_WORDS_DEALT, highest - lowest + 1, 0))
    level = lowest[line] + (np.diff(line, prepend=-1) == 0)
    classes = 2 * ((levels[level + 1] - 1) // WORDS_PER_CHANGE) + 1 + SPARE_CLASSES
    begins = np.cumsum(classes) - classes
    long = np.where(size >= MIN_WORDS_DEALT, size, 0)
    held = numbered_words(words, starts, starts + long)[expand(size[line], (np.cumsum(long) - long)[line])]
    at = np.repeat(begins, size[line]) + (held % np.repeat(classes, size[line]).astype(np.uint64)).astype(np.int64)
    sizes = np.bincount(at, minlength=int(classes.sum()))
    number = expand(classes, np.zeros_like(classes))
    hashes = np.zeros(len(sizes), np.uint64)
    np.add.at(hashes, at, mixed(held))
    hashes = mixed(hashes + (np.repeat(level, classes) * 0x10000 + number + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    entry = np.repeat(np.arange(len(line)), classes)
    order = np.lexsort((hashes, sizes, entry))
    listed = order[number >= SPARE_CLASSES]
    return line[entry[listed]], hashes[listed]


def find_lines(rows: DataFrame) -> DataFrame:
    """Every line of at least ``MIN_WORDS`` words: its row, number, content hash, length and half hashes.

    ``rows`` has ``row``, ``id`` and ``text``. The halves of a line of n words are its first and last
    n // 2 and (n - 1) // 2 words, so that it shares one with any line a word longer or shorter. Only
    lines that are looked up by their versions have halves.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 2):
            lines = Lines(part.column(2))
            count = lines.ends - lines.starts
            kept = np.flatnonzero(count >= MIN_WORDS)
            count = count[kept]
            near = (count >= MIN_WORDS_NEAR) & (count <= MAX_WORDS_LISTED)
            n, a, b = count[near], lines.starts[kept][near], lines.ends[kept][near]
            halves = np.column_stack(
                [
                    mixed(range_hashes(lines.words, *limits) + np.uint64(side))
                    for half in (n // 2, (n - 1) // 2)
                    for side, limits in ((1, (a, a + half)), (2, (b - half, b)))
                ]
            )
            place = pa.array(lines.text[kept])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(place), part.column(1).take(place), pa.array(lines.number[kept].astype(np.int32)), pa.array(lines.contents[kept].view(np.int64)), pa.array(count.astype(np.int32)), _lists(np.where(near, 4, 0), halves.reshape(-1))],
                names=["row", "id", "line", "content", "size", "halves"],
            )

    return rows.mapInArrow(find, "row long, id long, line int, content long, size int, halves array<long>")


def list_classes(rows: DataFrame) -> DataFrame:
    """Each long line's ``content`` hash under the hashes of its classes."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            lines = Lines(part.column(0))
            _, once = np.unique(lines.contents, return_index=True)
            line, hashes = class_hashes(lines.words, lines.starts[once], lines.ends[once])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(lines.contents[once][line].view(np.int64))], names=["part", "content"])

    return rows.select("text").mapInArrow(listed, "part long, content long")


def list_versions(texts: DataFrame) -> DataFrame:
    """Each line under the hashes of its versions; ``texts`` has its ``content`` hash and ``words``.

    ``whole`` marks a line listed under its own hash, where it meets lines that have one word more.
    Lines with a word replaced meet under a hash that includes the word's place.
    """

    def versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            lines = Lines(part.column(1))
            count = lines.ends - lines.starts
            shorter, place = deletion_hashes(lines.words, lines.starts, lines.ends)
            replaced = mixed(shorter + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1342543DE82EF95))
            content = lines.contents
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([content, shorter, replaced]).view(np.int64)),
                    pa.array(np.concatenate([content, np.repeat(content, count), np.repeat(content, count)]).view(np.int64)),
                    pa.array(np.arange(len(content) + 2 * len(shorter)) < len(content)),
                    pa.array(np.arange(len(content) + 2 * len(shorter)) >= len(content) + len(shorter)),
                ],
                names=["version", "content", "whole", "replaced"],
            )

    return texts.select("content", "words").mapInArrow(versions, "version long, content long, whole boolean, replaced boolean")


def words_apart(a: list[bytes], b: list[bytes], most: int) -> bool:
    """True if at most ``most`` words must be inserted, deleted or replaced to turn ``a`` into ``b``.

    For each number of changes and each shift between the lines, it keeps how far ``a`` can be matched.
    """
    reach: dict[int, int] = {}
    for changes in range(most + 1):
        further = {}
        for shift in range(-changes, changes + 1):
            i = max(reach.get(shift, -2) + 1, reach.get(shift + 1, -2) + 1, reach.get(shift - 1, -2)) if changes else 0
            i = min(i, len(a), len(b) - shift)
            if i < 0 or i + shift < 0:
                continue
            while i < len(a) and i + shift < len(b) and a[i] == b[i + shift]:
                i += 1
            further[shift] = i
        reach = further
        if reach.get(len(b) - len(a)) == len(a):
            return True
    return False


@F.arrow_udf(T.BooleanType())
def _few_changes(later: pa.Array, earlier: pa.Array) -> pa.Array:
    pairs = ((x.encode().split(), y.encode().split()) for x, y in zip(later.to_pylist(), earlier.to_pylist(), strict=True))
    return pa.array([words_apart(x, y, max(len(x) // WORDS_PER_CHANGE, 1)) for x, y in pairs], pa.bool_())


@F.arrow_udf(T.ArrayType(T.LongType()))
def _sketches(texts: pa.Array) -> pa.Array:
    """For each line ``SKETCH_BITS`` bits: whether an odd number of its words fall on that bit."""
    found = [np.empty(0, np.uint64)]
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["line"])], 0):
        lines = Lines(part.column(0))
        line = np.repeat(lines.text, lines.ends - lines.starts)
        bit = numbered_words(lines.words, lines.starts, lines.ends) % np.uint64(SKETCH_BITS)
        odd = np.zeros(len(part) * (SKETCH_BITS // 64), np.uint64)
        np.bitwise_xor.at(odd, line * (SKETCH_BITS // 64) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        found.append(odd)
    return _lists(np.full(len(texts), SKETCH_BITS // 64), np.concatenate(found))


def may_be_near(later: str, earlier: str) -> Column:
    """False for lines that surely need more than one change in ``WORDS_PER_CHANGE`` words of the later one.

    Both columns are structs with a line's ``size`` and ``sketch``. A replaced word alters two bits at most.
    An inserted or deleted one alters a single bit, and the length by one. So each change adds two at most
    to the sum of differing bits and words of length.
    """
    bits = sum(F.bit_count(F.col(later)["sketch"][i].bitwiseXOR(F.col(earlier)["sketch"][i])) for i in range(SKETCH_BITS // 64))
    return bits + F.abs(F.col(later)["size"] - F.col(earlier)["size"]) <= 2 * F.floor(F.col(later)["size"] / WORDS_PER_CHANGE)


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, numbers in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        gone = set(numbers or ())
        out.append("\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text)
    return pa.array(out, pa.string())


def lines_with_shared_half(firsts: DataFrame) -> DataFrame:
    """``content`` of the lines that share a half with another line."""
    halves = firsts.select("content", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("half")
    return halves.join(shared, "half", "left_semi").select("content").distinct()


def shared_classes(rows: DataFrame) -> DataFrame:
    """The class hashes (``part``) that several different lines have, with the lines' ``content`` hashes.

    A line has many classes, so even a line that stands in a third of all rows fills no large part of one task.
    """
    same = W.partitionBy("part")
    parts = list_classes(rows).withColumns({"_a": F.min("content").over(same), "_b": F.max("content").over(same)})
    return parts.where("_a <> _b").select("part", "content").distinct()


def _texts_of(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """``lines`` with their text as ``words``. Only lines that may be wanted are shuffled."""
    place = F.xxhash64("row", "line").alias("at")
    likely, _ = split_by_keys(rows.select("row", "text"), "row", lines.select("row"))
    likely, _ = split_by_keys(likely.select("row", F.posexplode(F.split("text", "\n")).alias("line", "words")).select("words", place), "at", lines.select(place))
    return lines.withColumn("at", place).join(likely, "at").drop("at", "row", "line").dropDuplicates(["content"])


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``content`` of the lines in ``pairs`` that are close enough to their ``earlier`` line."""
    words = texts.select("content", "words")
    both = pairs.distinct().join(words, "content").join(words.withColumnsRenamed({"content": "earlier", "words": "earlier_words"}), "earlier")
    return stored(both.where(_few_changes("words", "earlier_words")).select("content").distinct(), "near_lines")


def copies_by_version(texts: DataFrame) -> DataFrame:
    """``content`` of all lines of which an earlier line is one word away."""
    listed = texts.where(F.col("size") <= MAX_WORDS_LISTED)
    versions = stored(list_versions(listed).join(listed.select("content", "first"), "content"), "line_versions")
    place = F.struct("first", "content")
    earliest = versions.groupBy("version").agg(
        F.min(F.when(F.col("whole"), place)).alias("whole_first"), F.min(F.when(~F.col("whole"), place)).alias("part_first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    other = F.when(F.col("whole") | F.col("replaced"), F.col("part_first")).otherwise(F.col("whole_first"))
    met = versions.join(earliest, "version").withColumn("_other", other).where(F.col("_other.first") < F.col("first"))
    return _confirmed(met.select("content", F.col("_other.content").alias("earlier")), texts)


def copies_by_class(parts: DataFrame, texts: DataFrame) -> DataFrame:
    """``content`` of long lines with an earlier line at most one word in ``WORDS_PER_CHANGE`` away.

    Lines are compared with the earliest line of each class first, and only those not found that way with
    all earlier lines of their classes. The join itself leaves out nearly all pairs that are too different,
    before any text is read, also where long lines differ in little but their first words.
    """
    sketched = texts.where(F.col("size") >= MIN_WORDS_DEALT).select("content", "first", "size", _sketches("words").alias("sketch"))
    met = stored(parts.join(sketched, "content").select("part", F.struct("first", "content", "size", "sketch").alias("at")), "line_parts")
    fits = lambda other: (F.col("at.size") >= 2 * WORDS_PER_CHANGE) & (F.col(f"{other}.first") < F.col("at.first")) & may_be_near("at", other)
    pair = lambda other: (F.col("at.content").alias("content"), F.col(f"{other}.content").alias("earlier"))
    heads = met.groupBy("part").agg(F.min("at").alias("head"))
    found = _confirmed(met.join(heads, "part").where(fits("head")).select(*pair("head")), texts)
    open_lines = met.join(found.select(F.col("content").alias("_found")), F.col("at.content") == F.col("_found"), "left_anti")
    others = met.select("part", F.col("at").alias("other"))
    return found.unionByName(_confirmed(open_lines.join(others, "part").where(fits("other")).select(*pair("other")), texts))


def remove_repeated_lines(df: DataFrame, key: str, text: str) -> DataFrame:
    """``df`` without repeated lines in ``text``, and with ``lines_removed``, their number.

    Lines are ordered by ``key`` (an integer) and their place in the text. A line stays if no earlier
    line has the same words, up to one word inserted, deleted or replaced, or one in every
    ``WORDS_PER_CHANGE`` words of the line if that is more. Lines of fewer than
    ``MIN_WORDS`` words always stay; those of fewer than ``MIN_WORDS_NEAR`` go only if an earlier line
    has exactly the same words. Null and empty texts stay as they are, and so do all other columns, but
    for one named ``lines_removed``, which is replaced. An empty table gives an empty one.
    Rows that repeat both key and text keep the same lines.
    """
    row = F.xxhash64(F.col(key), F.col(text))
    rows = df.select(row.alias("row"), F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    lines = stored(find_lines(rows), "lines")
    firsts = lines.groupBy("content").agg(F.min(F.struct("id", "row", "line")).alias("first"), F.first("size").alias("size"), F.first("halves").alias("halves"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts, "lines")
    parts = stored(shared_classes(rows), "line_parts")
    wanted = lines_with_shared_half(firsts).unionByName(parts.select("content")).distinct()
    wanted = stored(firsts.join(wanted, "content", "left_semi").select("content", "size", "first", "first.row", "first.line"), "lines")
    texts = stored(_texts_of(wanted, rows), "line_texts")
    copies = copies_by_version(texts).unionByName(copies_by_class(parts, texts)).distinct().withColumn("near", F.lit(True))
    repeated = firsts.join(copies, "content", "left").where("n > 1 or near").select("content", "first", "near")
    gone = lines.select("row", "id", "line", "content").join(repeated, "content").where(F.col("near") | (F.struct("id", "row", "line") != F.col("first")))
    removed = stored(gone.groupBy("row").agg(F.collect_set("line").alias("_removed")).withColumnRenamed("row", "_at"), "removed_lines")
    likely, untouched = split_by_keys(df.withColumn("_at", row), "_at", removed)
    # A deterministic function would run again, in a further Python worker, for each later use of the text.
    cut = _without.asNondeterministic()
    shorter = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(cut(F.coalesce(F.col(text), F.lit("")), "_removed"))
    joined = likely.join(removed, "_at", "left").withColumn(text, shorter).withColumn("lines_removed", F.coalesce(F.size("_removed"), F.lit(0)))
    return joined.drop("_at", "_removed").unionByName(untouched.withColumn("lines_removed", F.lit(0)).drop("_at"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents", "doc_id", "text"), "doc_id", "text")
