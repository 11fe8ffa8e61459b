"""Near-duplicate documents by order MinHash.

A sketch takes the few five-word shingles of a text with the least hashes and
keeps them in text order, so two texts share it only if they have these shingles
in the same order.  Repeated shingles are told apart by their occurrence.  Texts
that share a sketch are candidates, and a banded alignment of their shingles
decides: near duplicates have at least 0.8 of all their shingles in common, in
the same order.

A large group of near copies would give a pair for any two of them.  Instead,
each text is compared with the text in the middle of each of its buckets, the one
that shares most sketches with others.  That joins most of a group, and pairs
inside a group need no comparison.  Of the texts of a bucket that are still apart,
all pairs meet: a profile of their shingles rules out those that differ too much,
never a near duplicate, and the alignment decides the rest.  Each text's closest
pair goes first, since the groups that it joins spare most of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import BASE, MIX, mix, runs, slices, words
from cdcbundle.llm.components import components, parted
from cdcbundle.llm.edits import common_length
from cdcbundle.llm.tables import settled, sieved, table

SHINGLE = 5
SKETCHES = 16
KEPT = 3
SIMILAR = 0.8
PROFILE_WORDS = 16
BLOCK = 1000
SALTS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * MIX)


def telling_words(column: pa.Array) -> list[np.ndarray]:
    """Hashes of each text's words in order, without those that end a five-word run seen before in the text.

    A phrase repeated many times so counts once, and does not make texts alike that share nothing else.
    """
    hashes, bounds = words(column)
    found = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        own = hashes[start:end]
        fresh = np.zeros(len(own), bool)
        fresh[: SHINGLE - 1] = True
        fresh[np.unique(runs(own, SHINGLE), return_index=True)[1] + SHINGLE - 1] = True
        found.append(own[fresh])
    return found


def shingles_of(hashes: np.ndarray) -> np.ndarray:
    """Hashes of a text's five-word shingles in order; a repeated one differs by its occurrence."""
    shingles = runs(hashes, SHINGLE)
    order = np.argsort(shingles, kind="stable")
    same = np.zeros(len(shingles), bool)
    same[1:] = shingles[order][1:] == shingles[order][:-1]
    if same.any():
        at = np.arange(len(shingles))
        shingles[order] += mix((at - np.maximum.accumulate(np.where(same, 0, at))).astype(np.uint64)) * same
    return shingles


def order_sketches(shingles: np.ndarray) -> np.ndarray:
    """Hashes of :data:`SKETCHES` sketches of a text's shingles, each of the :data:`KEPT` least in text order."""
    if not len(shingles):
        return np.empty(0, np.uint64)
    kept = min(KEPT, len(shingles))
    sketches = []
    step = max(1, (1 << 20) // len(shingles))
    for first in range(0, SKETCHES, step):
        values = (shingles ^ SALTS[first : first + step, None]) * BASE
        places = np.sort(np.argpartition(values, kept - 1, axis=1)[:, :kept], axis=1)
        total = SALTS[first : first + step].copy()
        for place in places.T:
            total = total * MIX + shingles[place]
        sketches.append(mix(total))
    return np.concatenate(sketches)


def word_profile(hashes: np.ndarray) -> np.ndarray:
    """For each of 1,024 groups of words, as bits of 16 integers, whether a text has an odd number of them.

    Profiles differ in no more bits than texts have words without a counterpart.
    """
    groups = (hashes >> np.uint64(54)).astype(np.int64)
    return np.packbits(np.bincount(groups, minlength=PROFILE_WORDS * 64) & 1 > 0).view(np.int64)


def sketched(documents: DataFrame) -> DataFrame:
    """``doc_id``, the text's digest, its number of shingles, their profile and its sketches for every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = telling_words(part.column("text"))
                sketches = [order_sketches(shingles_of(f)) for f in found]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
                flat = np.concatenate([*sketches, np.empty(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "digest": part.column("digest"),
                        "size": pa.array([len(f) for f in found], pa.int32()),
                        "profile": pa.array([word_profile(f) for f in found], pa.list_(pa.int64())),
                        "sketches": pa.ListArray.from_arrays(ends, flat),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.md5("text").alias("digest"), "text").mapInArrow(
        sketch, f"doc_id {kind}, digest string, size int, profile array<long>, sketches array<long>"
    )


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two texts, given as hashes of their words, have at least 0.8 of all their words in common, in the same order."""
    total = len(a) + len(b)
    common = common_length(a.tolist(), b.tolist(), total // 9 + 1)  # a ninth at most has no counterpart
    return common >= SIMILAR * (total - common)


def near_links(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) of document ids whose texts are near duplicates."""
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [(f >> np.uint64(32)).astype(np.uint32).tobytes() for f in telling_words(part.column("text"))]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "words": pa.array(found, pa.binary())})

    hashed = F.xxhash64("doc_id").alias("id_hash")
    texts = sieved(documents.select("doc_id", "text", hashed), "id_hash", needed.select(hashed)).join(needed, "doc_id", "left_semi")
    texts = settled(texts.mapInArrow(cut, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, words binary"))

    @F.pandas_udf("boolean")
    def near(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([alike(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)) for a, b in zip(first, second)], dtype=bool)

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("words").alias("x")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("words").alias("y")), "b")
    return settled(both.filter(near("x", "y")).select("a", "b"))


def pairs_apart(members: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of bucket members of different parts that can be near duplicates by size and profile.

    ``members`` has ``key``, ``members`` (their number in the bucket), ``id``,
    ``size``, ``part`` and ``profile``.  Returns ``a``, ``b`` and ``apart``, the
    bits in which their profiles differ, once per pair.  A bucket is cut into
    blocks of about ``block`` texts, and any two blocks meet on their own, so a
    large bucket is spread over many tasks.
    """
    blocks = F.ceil(F.col("members") / block).cast("int")
    dealt = members.withColumn("last", blocks - 1).withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    x = dealt.withColumn("row", F.col("own")).withColumn("column", F.explode(F.sequence("own", "last"))).alias("x")
    y = dealt.withColumn("column", F.col("own")).withColumn("row", F.explode(F.sequence(F.lit(0), "own"))).alias("y")
    apart = sum((F.bit_count(F.col("x.profile")[n].bitwiseXOR(F.col("y.profile")[n])) for n in range(PROFILE_WORDS)), F.lit(0))
    met = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.row") == F.col("y.row"))
        & (F.col("x.column") == F.col("y.column"))
        & (F.col("x.part") != F.col("y.part"))
        & ((F.col("x.row") < F.col("x.column")) | (F.col("x.id") < F.col("y.id")))
        & (F.least("x.size", "y.size") >= SIMILAR * F.greatest("x.size", "y.size"))
        & (9 * apart <= F.col("x.size") + F.col("y.size")),  # a ninth at most has no counterpart
    )
    return met.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"), apart.alias("apart")).distinct()


def closest(pairs: DataFrame) -> DataFrame:
    """Of ``pairs`` (a, b, apart), each text's pair that is least apart."""
    ends = pairs.select(F.col("a").alias("id"), "apart", "a", "b").union(pairs.select("b", "apart", "a", "b"))
    return ends.groupBy("id").agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct()


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of every document in ``documents`` (doc_id, text).

    Returns ``doc_id``, ``copy_of``, the least id with the same text, and
    ``group_id``, the least id in the group of near duplicates; a document
    without any is its own group.  Texts under five words are only grouped with
    equal ones.  A document with a null text is a group of its own, one without
    an id has a null group, and rows that share an id count as one document.
    """
    documents = documents.select("doc_id", "text")
    rows = settled(sketched(documents))
    known = rows.filter(F.col("doc_id").isNotNull() & F.col("digest").isNotNull())
    texts = settled(known.groupBy("digest").agg(F.min("doc_id").alias("id"), *(F.first(c).alias(c) for c in ("size", "profile", "sketches"))))
    keys = texts.select("id", "size", F.explode("sketches").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    met = settled(keys.join(shared, "key").select("key", "id", "size", "members"))

    weights = met.groupBy("id").agg(F.sum("members").alias("weight"))
    ranked = F.struct("weight", F.xxhash64("id").alias("draw"), "id", "size")
    middles = met.join(weights, "id").groupBy("key").agg(F.max(ranked).alias("middle"))
    first = met.select("key", "id", "size").join(middles, "key").filter(F.col("id") != F.col("middle.id"))
    first = first.filter(F.least("size", "middle.size") >= SIMILAR * F.greatest("size", "middle.size"))
    first = settled(first.select(F.least("id", "middle.id").alias("a"), F.greatest("id", "middle.id").alias("b")).distinct())
    links = near_links(first, documents)

    placed = parted(met, "id", components(links), "part")
    mixed = placed.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).filter("least != most").select("key")
    members = placed.join(mixed, "key").join(texts.select("id", "profile"), "id")
    rest = settled(pairs_apart(members).join(first, ["a", "b"], "left_anti"))
    nearest = settled(closest(rest))
    links = links.union(near_links(nearest, documents))

    groups = components(links)
    rest = parted(parted(rest, "a", groups, "x"), "b", groups, "y").filter("x != y").select("a", "b").join(nearest, ["a", "b"], "left_anti")
    links = links.union(near_links(settled(rest), documents))

    groups = components(links.union(_same_id(known, texts)))
    copies = rows.join(texts.select("digest", "id"), "digest", "left").select("doc_id", F.coalesce("id", "doc_id").alias("copy_of"))
    return copies.join(groups, copies["copy_of"] == groups["node"], "left").select("doc_id", "copy_of", F.coalesce("component", "copy_of").alias("group_id"))


def _same_id(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between the texts of ids that occur with several texts."""
    several = known.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).filter("least != most").select("doc_id")
    return known.join(several, "doc_id").join(texts.select("digest", "id"), "digest").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, folder, "documents"))


def without_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Of rows that repeat its id, one stays.  Rows without an id stay.
    """
    groups = settled(near_duplicate_groups(documents))
    gone = groups.filter(F.col("doc_id") != F.col("group_id")).select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    kept = documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
    once = kept.join(repeated, "doc_id", "left_anti").select(*documents.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns))
