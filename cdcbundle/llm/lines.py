"""Removing lines that repeat across documents, small edits allowed.

Exact copies are found by hash.  For near copies, every line is cut into one
segment more than the edits allowed, so two lines within that distance share at
least one segment unchanged.  An index holds the segments by line length and
segment number; each line looks up those of its substrings that could be such a
segment of a line as long or slightly shorter.  Lines that meet there are
verified by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import characters, mix, piece_hashes, prefix_hashes, slices
from cdcbundle.llm.components import components, parted
from cdcbundle.llm.edits import edit_distance
from cdcbundle.llm.tables import settled, sieved, table

EDITS = 2
LEAST_CHARS = 24


def document_lines(documents: DataFrame) -> DataFrame:
    """Lines that are not blank: ``doc_id``, ``line_no`` from 0, ``line`` and its hash ``line_id``."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.filter(F.col("line").rlike(r"\S")).withColumn("line_id", F.xxhash64("line"))


def segment(lengths: np.ndarray, number: int, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``number`` of lines with these lengths; the last segments are the longer ones."""
    short, extra = np.divmod(lengths, edits + 1)
    longer = edits + 1 - extra
    return number * short + np.maximum(0, number - longer), short + (number >= longer)


def substring_keys(column: pa.Array, edits: int, probe: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``column``, keys of their segments or, with ``probe``, of the substrings to look up, and which are the row's own segments.

    A substring is looked up where at most ``edits`` edits could have moved the
    segment to, given how many can lie before and after it.
    """
    points, bounds = characters(column)
    sums = prefix_hashes(mix(points.astype(np.uint64) + np.uint64(1)))
    lengths, starts = np.diff(bounds), bounds[:-1]
    rows, keys, own = [], [], []
    for shorter in range(edits + 1) if probe else (0,):
        target = lengths - shorter
        for number in range(edits + 1):
            start, size = segment(target, number, edits)
            before, after = number, edits - number
            low = np.maximum(np.maximum(0, start - before), start + shorter - after)
            high = np.minimum(np.minimum(lengths - size, start + before), start + shorter + after)
            for move in range(edits * 2 + 1) if probe else (0,):
                begin = low + move if probe else start
                row = np.flatnonzero((begin <= high) & (size > 0)) if probe else np.flatnonzero(size > 0)
                at = starts[row] + begin[row]
                salt = target[row].astype(np.uint64) * np.uint64(edits + 1) + np.uint64(number)
                rows.append(row)
                keys.append(mix(piece_hashes(sums, at, at + size[row]) + mix(salt)))
                own.append((begin[row] == start[row]) & (shorter == 0))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(own)


def pair_profiles(column: pa.Array) -> np.ndarray:
    """For each line, which of 64 groups of adjacent character pairs occur an odd number of times.

    An edit changes at most four pairs, so lines within a distance differ in at
    most four times as many bits.
    """
    points, bounds = characters(column)
    values = mix(points.astype(np.uint64))
    pairs = np.zeros(len(points), np.uint64)
    pairs[1:] = np.uint64(1) << (mix(values[:-1] * np.uint64(3) + values[1:]) >> np.uint64(58))
    pairs[bounds[:-1][np.diff(bounds) > 0]] = 0
    sums = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(pairs)]) if len(pairs) else np.zeros(1, np.uint64)
    return sums[bounds[1:]] ^ sums[bounds[:-1]]


def _keyed(lines: DataFrame, edits: int, probe: bool) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "line"):
                ids = part.column("line_id").to_numpy()
                part = part.take(pa.array(np.unique(ids, return_index=True)[1]))  # copies of a line look up the same
                ids, profiles = part.column("line_id").to_numpy(), pair_profiles(part.column("line"))
                rows, keys, own = substring_keys(part.column("line"), edits, probe)
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "line_id": ids[rows], "profile": profiles.view(np.int64)[rows], "own": own})

    return lines.select("line_id", "line").mapInArrow(keyed, "key long, line_id long, profile long, own boolean")


def line_company(lines: DataFrame, edits: int) -> DataFrame:
    """Lines that meet another one at a key: ``key``, ``line_id``, ``profile`` and whether the key is an ``own`` segment, each once."""
    segments = _keyed(lines, edits, False).groupBy("key").agg(F.min(F.struct("line_id", "profile")).alias("least"), F.max("line_id").alias("most"))
    others = (F.col("least.line_id") != F.col("most")) | (F.col("least.line_id") != F.col("line_id"))
    met = settled(_keyed(lines, edits, True).join(segments, "key").filter(others).select("key", "line_id", "profile", "own", "least").distinct())
    return met.drop("least").union(met.select("key", "least.line_id", "least.profile", F.lit(True))).distinct()


def verified(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of line ids whose lines are at most ``edits`` edits apart, with their distance."""
    needed = pairs.select(F.col("a").alias("line_id")).union(pairs.select("b")).distinct()
    wanted = sieved(lines.select("line_id", "line"), "line_id", needed)
    texts = settled(wanted.join(needed, "line_id", "left_semi").dropDuplicates(["line_id"]))

    @F.pandas_udf("int")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(x, y, edits) for x, y in zip(a, b)], dtype="Int32")

    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    measured = settled(both.select("a", "b", distance("x", "y").alias("edits")))  # else the filter would measure each pair a second time
    return measured.filter(F.col("edits").isNotNull())


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Links (a, b, edits) between different lines at most ``edits`` edits apart, enough to connect all that are near.

    At each key the lines are compared with one of them, the one that meets most
    others.  That joins most of a family of near lines.  Where lines of several
    classes are left at a key, each of them meets those of the other classes.
    """
    met = settled(line_company(lines, edits))
    crowds = met.groupBy("key").agg(F.count("*").alias("crowd"))
    weights = met.join(crowds, "key").groupBy("line_id").agg(F.sum("crowd").alias("weight"))
    ranked = F.struct("weight", F.xxhash64("line_id").alias("draw"), "line_id", "profile")
    middles = met.filter("own").join(weights, "line_id").groupBy("key").agg(F.max(ranked).alias("middle"))
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    pair = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    first = met.join(middles, "key").filter((F.col("line_id") != F.col("middle.line_id")) & (apart("profile", "middle.profile") <= 4 * edits))
    first = settled(first.select(*pair("line_id", "middle.line_id")).distinct())
    links = verified(first, lines, edits)

    placed = parted(met, "line_id", components(links), "part")
    mixed = placed.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least != most").select("key")
    placed = settled(placed.join(mixed, "key"))
    x, y = placed.filter("own").alias("x"), placed.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.part") != F.col("y.part")) & (apart("x.profile", "y.profile") <= 4 * edits))
    rest = settled(rest.select(*pair("x.line_id", "y.line_id")).distinct().join(first, ["a", "b"], "left_anti"))
    return links.union(verified(rest, lines, edits))


def line_classes(documents: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS) -> DataFrame:
    """Every line of ``documents`` (doc_id, text) that has a copy or a near line, the earliest ones included.

    Lines up to ``edits`` edits apart are near, and all that a chain of near
    lines connects form one class; lines under ``least`` characters are only
    classed with equal ones.  Returns ``doc_id``, ``line_no``, ``line_id``,
    ``class_id``, ``class_lines``, the number of different lines in the class, and
    the place of its earliest line (``first_doc_id``, ``first_line_no``), by
    document id and place.  Blank lines, and null and empty texts, have no class.
    Rows that repeat a document are one document.
    """
    lines = document_lines(documents)
    classes = components(near_lines(lines.filter(F.char_length("line") >= least), edits).select("a", "b"))
    places = settled(lines.select("line_id", "doc_id", "line_no").distinct())
    copies = places.groupBy("line_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"))
    copies = settled(parted(copies, "line_id", classes, "class_id"))
    whole = copies.groupBy("class_id").agg(F.min("first").alias("first"), F.count("*").alias("class_lines"), F.sum("copies").alias("copies"))
    known = copies.select("line_id", "class_id").join(whole.filter("copies > 1"), "class_id")
    return places.join(known, "line_id").select(
        "doc_id",
        "line_no",
        "line_id",
        "class_id",
        "class_lines",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
    )


def repeated_lines(documents: DataFrame, edits: int = EDITS, least: int = LEAST_CHARS) -> DataFrame:
    """The lines of :func:`line_classes` but for the earliest of each class, which the others repeat."""
    return line_classes(documents, edits, least).filter(~(F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("line_no") == F.col("first_line_no"))))


def without_lines(documents: DataFrame, repeated: DataFrame) -> DataFrame:
    """``documents`` without the ``repeated`` lines; ``n_chars``, if there, is counted anew.

    A document that loses all its lines stays, with an empty text.
    """
    gone = repeated.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("line_no", "line_id")).alias("_gone"))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, gone_lines: pd.Series) -> pd.Series:
        kept = []
        for text, gone_ in zip(texts, gone_lines):
            if text is not None and gone_ is not None:
                ids = {(g["line_no"], g["line_id"] % (1 << 64)) for g in gone_}
                numbers = {number for number, _ in ids}
                text = "\n".join(
                    line for n, line in enumerate(text.split("\n")) if n not in numbers or (n, xxhash.xxh64_intdigest(line, 42)) not in ids
                )
            kept.append(text)
        return pd.Series(kept, dtype=object)

    joined = documents.join(gone, documents["doc_id"].eqNullSafe(gone["_doc"]), "left").withColumn("text", rest("text", "_gone"))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return joined.select(*documents.columns)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents with a copy or a line up to two edits away, its class and the place of the earliest."""
    return line_classes(table(spark, folder, "documents").select("doc_id", "text"))


def without_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` without lines that repeat an earlier one."""
    return without_lines(documents, repeated_lines(documents.select("doc_id", "text")))
