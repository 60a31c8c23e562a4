"""Document quality judged together with the quality of the document's host.

Each document is measured by a few rules. A host's failure rate is then estimated from all its
documents and shrunk towards the rate usual among hosts, so a host with few documents is not judged
on chance. Documents of hosts that mostly fail are rejected with them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.common import stored
from tradeflow.sources.tables import read_table

_GAP = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often a function inside refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window found twice or more in ``words``.

    Windows are compared by hash. Where some are equal, they are sorted, so equal ones become
    neighbours and no window is compared with all others. A word in several repeated windows counts
    once.
    """

    def hashes(w: Column) -> Column:
        return F.transform(w, lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))

    def found_twice(order: Column) -> Column:
        before = lambda i: F.get(order, F.greatest(i - 1, F.lit(0))).h
        return F.filter(order, lambda x, i: (x.h == F.get(order, i + 1).h) | ((i > 0) & (x.h == before(i))))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def count(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(order, lambda o: _let(F.sort_array(found_twice(o).i), covered))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(repeated)

    return _let(_let(words, hashes), count)


def measure_documents(df: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """Per row of ``df``: key, host and the measures that the rules use; a null text has no words."""
    words = F.filter(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), _GAP), lambda w: w != "")
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(_WORD))
    measured = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count(F.col(text), F.lit("[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )
    return (
        df.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text), words.alias("_words"))
        .select("_key", "_host", measured.alias("_m"))
        .select(F.col("_key").alias(key), F.col("_host").alias(host), "_m.*")
    )


def host_failure_rates(measured: DataFrame, host: str, failed: Column) -> DataFrame:
    """Per host: number of documents, failures, and the failure rate under a beta prior.

    The prior's mean and spread are those of all hosts' rates (method of moments, each host counting
    once). Hosts that hardly differ give a strong prior, hosts that differ much a weak one.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(F.count(F.lit(1)).alias("n_host"), F.sum(failed.cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_host")
    usual = hosts.agg(
        F.avg(rate).alias("mean"),
        F.greatest(F.coalesce(F.var_samp(rate), F.lit(0.0)) - F.avg(rate * (1 - rate) / F.col("n_host")), F.lit(1e-4)).alias("spread"),
    ).select(F.struct("mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0)).alias("weight")).alias("prior"))
    return hosts.withColumn("_prior", usual.scalar()).select(
        host,
        "n_host",
        "n_failed",
        ((F.col("n_failed") + F.col("_prior.mean") * F.col("_prior.weight")) / (F.col("n_host") + F.col("_prior.weight"))).alias("host_failure_rate"),
    )


def judge_documents(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_symbols_per_word: float = 0.5,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Measures and verdict of every row of ``df``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves. For their host they
    count as failures, as do texts full of symbols. ``kept`` is true where the document itself passes
    and its host's shrunk failure rate is at most ``max_host_failure_rate``; a null host rejects
    nothing. Repeated rows are judged alike, an empty table gives no rows, and other columns are left
    out.
    """
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    measured = stored(
        measure_documents(df, key, text, host).withColumn("base_failed", (F.col("n_words") < min_words) | repeats), "host_quality"
    )
    failed = F.col("base_failed") | (F.col("n_symbols") > max_symbols_per_word * F.col("n_words"))
    rates = host_failure_rates(measured, host, failed)
    return measured.join(rates, host, "left").select(
        key,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.coalesce(F.col("host_failure_rate"), F.lit(0.0)) <= max_host_failure_rate)).alias("kept"),
        F.col(host),
        "host_failure_rate",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents, with their source as host."""
    return judge_documents(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
