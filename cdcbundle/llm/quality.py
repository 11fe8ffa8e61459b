"""Quality rules whose cutoffs keep a promise: few good documents are rejected.

Simple counts give each document a few shares between 0 and 1 (symbols, repeated
lines, repeated words, capitals); a document is rejected if one exceeds the
cutoff of its stratum.  Cutoffs are tested from the most lenient to the
strictest on documents labelled as good.  An exact binomial test must show, at
each step, that the share of good documents rejected stays below a limit; the
first failure ends the descent.  Testing in a fixed order needs no correction
along the way, and the error level is divided among the strata.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import appended, slices
from cdcbundle.llm.tables import settled, table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
# Down to rejecting every document with a fault: the binomial bound, not the end of the ladder, must stop the descent.
LADDER = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04, 0.02, 0.01, 0.0)


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in :data:`COUNTS` for one text; words are separated by ASCII white space."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        inside = bytearray(len(words))
        for at, window in enumerate(windows):
            if often[window] > 1:
                inside[at : at + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(data.count, SYMBOLS.encode())),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
    )


def counted(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of their ``text`` in place of it; a null text has none of anything."""
    fields = [f for f in documents.schema.fields if f.name != "text" and f.name not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = zip(*(text_counts(text or "") for text in part.column("text").to_pylist()))
                yield appended(part, dict(zip(COUNTS, (pa.array(c, pa.int64()) for c in columns))), ("text",))

    schema = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields]
    return documents.mapInArrow(count, ", ".join([*schema, *(f"{name} long" for name in COUNTS)]))


def worst_share() -> Column:
    """The largest of a document's shares: symbols per word, repeated lines, repeated words, capitals."""
    share = lambda part, whole: F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return F.greatest(
        share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("n_capitals", "word_chars")
    )


def at_most(hits: int, trials: int, rate: float) -> float:
    """Exact probability of ``hits`` or fewer successes in ``trials`` tries that each succeed with ``rate``."""
    if hits >= trials:
        return 1.0
    terms = (
        math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        for k in range(hits + 1)
    )
    return min(1.0, math.fsum(math.exp(term) for term in terms))


def strictest_cutoff(trials: int, rejected: Sequence[int], limit: float, error: float) -> float | None:
    """The last cutoff of :data:`LADDER` reached before one fails to show a rejection rate below ``limit``."""
    chosen = None
    for cutoff, hits in zip(LADDER, rejected):
        if at_most(hits, trials, limit) > error:
            break
        chosen = cutoff
    return chosen


def risk_controlled_cutoffs(good: DataFrame, stratum: str, limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """One cutoff per stratum from the ``share`` of documents labelled good.

    With probability ``1 - error``, no stratum's cutoff rejects more than
    ``limit`` of its good documents.  A stratum with too few labels to show
    that gets a null cutoff: nothing is rejected there.
    """
    hits = [F.count_if(F.col("share") > cutoff) for cutoff in LADDER]
    tested = good.groupBy(stratum).agg(F.count("*").alias("n"), F.array(*hits).alias("hits"))
    strata = max(1, tested.count())

    @F.pandas_udf("double")
    def choose(n: pd.Series, rejected: pd.Series) -> pd.Series:
        return pd.Series([strictest_cutoff(int(a), [*map(int, b)], limit, error / strata) for a, b in zip(n, rejected)], dtype=float)

    return tested.select(stratum, choose("n", "hits").alias("cutoff"))


def judged(counts: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with counts.

    The base rules reject texts under 50 words and texts of which more than
    half are repeated words.  The rest is judged by its stratum's cutoff, fitted
    on the ``labels`` with quality 1.  A null stratum is a stratum of its own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counts.withColumns({"base_failed": failed, "share": worst_share()})
    good = labels.filter("quality = 1").select("doc_id").distinct()
    cutoffs = risk_controlled_cutoffs(rows.filter(~F.col("base_failed")).join(good, "doc_id"), stratum)
    cutoffs = settled(cutoffs.select(F.col(stratum).alias("_stratum"), "cutoff"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("share") <= F.col("cutoff"), F.lit(True))
    return rows.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").withColumn("kept", kept).drop("_stratum")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs per language."""
    counts = settled(counted(table(spark, folder, "documents").select("doc_id", "lang", "text")))
    return judged(counts, table(spark, folder, "labels")).select("doc_id", *COUNTS[:5], "base_failed", "kept", "share", "cutoff")
