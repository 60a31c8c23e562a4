"""Toxicity of texts, from the most offensive word in them.

Words are compared by a string kernel: two words are alike when they share many short subsequences,
the more so the closer together the letters stand. Letters inserted into an insult, or left out of it,
change few of them. A support vector machine over this kernel is trained on labelled texts. Its
solution is spanned by a small set of landmark words (Nyström's method), so the score of a word is one
sum over its own subsequences.

Only a text is labelled, not its words. Training therefore goes back and forth: take the worst word of
each text as its witness, fit the machine to the witnesses, and look for the witnesses again. Words
found in toxic texts far beyond chance are always witnesses.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.llm.common import slices, training_fold
from tradeflow.llm.words import Vocabulary
from tradeflow.sources.tables import read_table

DECAY = 0.7
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))  # places of the second and third letter after the first
_BITS = 20
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


class ToxicityModel(NamedTuple):
    """Weight of each hashed subsequence, and the slope and offset that turn a score into a chance."""

    weights: np.ndarray
    slope: float
    offset: float


def subsequences(words: Vocabulary) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: hashed subsequences, the word of each, and the weight.

    Punctuation is left out. A word's borders count as letters, so short words have subsequences too.
    """
    word = np.repeat(np.arange(len(words)), words.ends - words.begins + 1)
    kept = ~_PUNCTUATION[words.letters[: len(word)]]
    x, word = np.append(words.letters[: len(word)][kept], 32).astype(np.uint32), word[kept]
    out = []
    for second, third in GAPS:
        at = np.flatnonzero(word[third - 1 :] == word[: len(word) - third + 1]) if len(word) >= third else np.empty(0, np.int64)
        found = ((x[at] | x[at + second] << 8 | x[at + third] << 16) * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
        out.append((found, word[at].astype(np.int32), DECAY ** (third + 1)))
    return out


def word_scores(words: Vocabulary, weights: np.ndarray) -> np.ndarray:
    """Each distinct word's normalised kernel sum with ``weights``."""
    total, norm = np.zeros(len(words)), np.full(len(words), 1e-12)
    for found, word, decay in subsequences(words):
        total += decay * np.bincount(word, weights[found], len(words))
        norm += decay * decay * np.bincount(word, minlength=len(words))
    return total / np.sqrt(norm)


def text_scores(words: Vocabulary, scores: np.ndarray) -> np.ndarray:
    """The highest word score of each text; -1 for texts without words."""
    held = np.diff(words.first)
    out = np.full(len(held), -1.0)
    if len(words):
        out[held > 0] = np.maximum.reduceat(scores[words.codes], words.first[:-1][held > 0])
    return out


def _fit_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(20):
        inside = y * (x @ w) < 1
        if not inside.any():
            break
        a, c = x[inside], cost[inside]
        new = np.linalg.solve((a * c[:, None]).T @ a + ridge * np.eye(len(w)), a.T @ (c * y[inside]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _fit_chances(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best gives the labels from the scores."""
    x, w = np.column_stack([scores, np.ones(len(scores))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (toxic - p) - 1e-3 * w)
    return max(float(w[0]), 1e-6), float(w[1])


def train_model(texts: pa.Array, toxic: np.ndarray, landmarks: int = 96, rounds: int = 6) -> ToxicityModel:
    """Fit the machine to labelled texts.

    Landmarks are the words that tell toxic texts best from others, and as many common words of the
    others. Copies of a text count once. With one class only, every text gets that class's chance.
    """
    _, once = np.unique(texts.fill_null("").to_numpy(zero_copy_only=False).astype(object), return_index=True)
    texts, toxic = texts.take(pa.array(np.sort(once))), np.asarray(toxic, bool)[np.sort(once)]
    words = Vocabulary(texts)
    if toxic.all() or not toxic.any() or not len(words):
        return ToxicityModel(np.zeros(1 << _BITS, np.float32), 1e-6, 4.0 if len(toxic) and toxic.all() else -4.0)
    text = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    pairs = np.unique(text * len(words) + words.codes)
    text, word = pairs // len(words), pairs % len(words)
    bad = np.bincount(word[toxic[text]], minlength=len(words))
    good = np.bincount(word[~toxic[text]], minlength=len(words))
    contrast = np.log((bad + 0.5) / (toxic.sum() + 1) / ((good + 0.5) / ((~toxic).sum() + 1))) * np.sqrt(bad)
    chosen = np.unique(np.concatenate([np.argsort(-contrast, kind="stable")[:landmarks], np.argsort(-good, kind="stable")[:landmarks]]))
    found = subsequences(words)
    norm = np.sqrt(sum(d * d * np.bincount(w, minlength=len(words)) for _, w, d in found) + 1e-12)
    of_landmarks = [(f[here], w[here], d) for f, w, d in found if (here := np.isin(w, chosen)).any()]
    used = np.unique(np.concatenate([f for f, _, _ in of_landmarks]))
    column = np.full(1 << _BITS, len(used), np.int32)  # the last column is for subsequences of no landmark
    column[used] = np.arange(len(used))
    spans = np.zeros((len(chosen), len(used) + 1), np.float32)
    for f, w, d in of_landmarks:
        np.add.at(spans, (np.searchsorted(chosen, w), column[f]), d / norm[w])

    def kernel(some: np.ndarray) -> np.ndarray:
        """Similarities of some words, in ascending order, with all landmarks."""
        place = np.full(len(words), -1)
        place[some] = np.arange(len(some))
        parts = [(column[f[here]], place[w[here]], d) for f, w, d in found if (here := place[w] >= 0).any()]
        columns = [sum(d * np.bincount(w, span[f], len(some)) for f, w, d in parts) for span in spans]
        return np.column_stack(columns) / norm[some, None]

    values, vectors = np.linalg.eigh(kernel(chosen))
    kept = values > 1e-4
    project = vectors[:, kept] / np.sqrt(values[kept])
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    labels = toxic[text[starts]]
    telling = bad / toxic.sum() > 3 * good / (~toxic).sum()  # a text whose worst word is as common elsewhere has no witness
    both, part = np.maximum(bad + good, 1), toxic.mean()
    evidence = bad * np.log(np.maximum(bad, 1) / (both * part)) + good * np.log(np.maximum(good, 1) / (both * (1 - part)))
    sure = telling & (evidence > np.log(100 * len(words)))  # no such word is expected by chance
    score, clean = contrast, set(np.argsort(-good, kind="stable")[:500].tolist())
    for _ in range(rounds):
        order = np.lexsort((score[word], text))
        worst = word[order[np.append(starts[1:], len(word)) - 1]]
        clean.update(worst[~labels].tolist())
        times = np.where(sure, bad, np.bincount(worst[labels & telling[worst]], minlength=len(words)))
        against = np.zeros(len(words), bool)
        against[list(clean)] = True
        against &= good > 0
        some = np.flatnonzero((times > 0) | against)
        mapped = np.column_stack([kernel(some) @ project, np.ones(len(some))])
        y = np.where(times[some] > 0, 1.0, -1.0)
        cost = np.where(y > 0, times[some] / max(times.sum(), 1), 1 / max(int((y < 0).sum()), 1))
        fitted = _fit_machine(mapped, y, cost)
        weights = np.zeros(1 << _BITS, np.float32)
        weights[used] = ((project @ fitted[:-1]) @ spans)[:-1]
        score = word_scores(words, weights)
    return ToxicityModel(weights, *_fit_chances(text_scores(words, score), toxic.astype(float)))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The chance ``score`` that a text is toxic, and its ``worst_word``, as a struct.

    Null and empty texts get the lowest score and a null word.
    """

    @F.arrow_udf(T.StructType([T.StructField("score", T.DoubleType()), T.StructField("worst_word", T.StringType())]))
    def score(texts: pa.Array) -> pa.Array:
        chances, worst = [np.empty(0)], []
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], 0):
            words = Vocabulary(part.column(0))
            scores = word_scores(words, model.weights)
            chances.append(1 / (1 + np.exp(-np.clip(model.slope * text_scores(words, scores) + model.offset, -30, 30))))
            for a, b in pairwise(words.first.tolist()):
                code = words.codes[a:b][scores[words.codes[a:b]].argmax()] if b > a else None
                worst.append(None if code is None else words.letters[words.begins[code] : words.ends[code]].tobytes().decode())
        return pa.StructArray.from_arrays([pa.array(np.concatenate(chances)), pa.array(worst, pa.string())], ["score", "worst_word"])

    return score(text)


def learn_toxicity(documents: DataFrame, labels: DataFrame, texts_per_label: int = 500) -> ToxicityModel:
    """A model from at most ``texts_per_label`` whole documents of each label, none of them held out.

    Chances are then corrected for how common each label is among all labelled documents.
    """
    order = W.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labels.where(training_fold(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_per_label).drop("_n")
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    toxic = rows["toxic"].to_numpy()
    model = train_model(rows["text"].combine_chunks(), toxic)
    seen = np.bincount(toxic, minlength=2)
    usual = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(usual) < 2 or not seen.all():
        return model
    return model._replace(offset=model.offset + float(np.log(usual[1] / usual[0] * seen[0] / seen[1])))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    model = learn_toxicity(documents, read_table(spark, tables_dir, "labels", "doc_id", "toxic"))
    return documents.select("doc_id", toxicity_of(F.col("text"), model).alias("_t")).select(
        "doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "_t.score", (F.col("_t.score") >= 0.5).cast("int").alias("predicted"), "_t.worst_word"
    )
