"""URL filtering by listed rules and by association rules mined from labelled URLs.

Labelled URLs become baskets of tokens (host parts, path parts, query keys and a
label).  FP-growth finds the token combinations that go with a label.  Rules with
enough support and confidence that no shorter rule makes redundant are kept and
matched through an inverted index from a rule's rarest token to the rule.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cdcbundle.llm.tables import settled, table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABEL = "label="


@dataclass(frozen=True)
class ListedRule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOUSE_RULES = (
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("block", "example.org", "/en/1"),
    ListedRule("allow", "com", "/fr/"),
    ListedRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[ListedRule]) -> Column:
    """The longest listed rule that fits, as a struct of ``name`` and ``verdict``; null if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: ``h:`` host parts, ``p:`` path parts, ``q:`` query keys."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("h:"), x)),
        F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("p:"), x)),
        F.transform(F.split(query, "&"), lambda x: F.concat(F.lit("q:"), F.substring_index(x, "=", 1))),
    )
    return F.array_distinct(F.filter(parts, lambda x: F.length(x) > 2))


Rule = tuple[frozenset[str], str, float]


def telling_rules(found: Iterable[Rule]) -> list[Rule]:
    """The rules of which no part of their tokens gives the same label as confidently, shortest first."""
    kept: list[Rule] = []
    by_first: dict[str, list[Rule]] = defaultdict(list)
    for tokens, label, confidence in sorted(found, key=lambda rule: (len(rule[0]), sorted(rule[0]), rule[1])):
        if not any(t < tokens and v == label and c >= confidence for token in tokens for t, v, c in by_first.get(token, ())):
            kept.append((tokens, label, confidence))
            by_first[min(tokens)].append(kept[-1])
    return kept


def mine_rules(labelled: DataFrame, support: float = 0.002, confidence: float = 0.9) -> list[Rule]:
    """Association rules (tokens, label, confidence) of ``labelled``, with columns ``tokens`` and ``label``.

    Only tokens of at least ``support`` of the baskets can be part of a rule,
    so at most ``average basket size / support`` tokens matter, whatever the
    number of URLs, and all of them are mined.  Two facts keep the combinations
    few: tokens that always occur together are one item, and a token that always
    goes with one label is a rule that no longer one can better.  A rule is
    dropped if a part of its tokens gives the same label as confidently.
    """
    baskets = labelled.filter(F.size("tokens") > 0).select("tokens", "label")
    total = baskets.count()
    if not total:
        return []
    mark = F.xxhash64("tokens", "label").cast("decimal(38,0)")  # equal sums of marks: the same baskets
    tokens = baskets.select(F.explode("tokens").alias("token"), "label", mark.alias("mark")).groupBy("token")
    counts = tokens.agg(F.count("*").alias("n"), F.sum("mark").alias("marks"), F.min("label").alias("least"), F.max("label").alias("most"))
    common = counts.filter(F.col("n") >= support * total).orderBy("token").collect()
    rules: list[Rule] = [(frozenset([row["token"]]), row["least"], 1.0) for row in common if row["least"] == row["most"]]
    items = list({(row["n"], row["marks"]): row["token"] for row in reversed(common) if row["least"] != row["most"]}.values())
    if items:
        kept = F.filter(F.array(*map(F.lit, items)), lambda x: F.array_contains(F.col("tokens"), x))
        mined = baskets.select(F.array_append(kept, F.concat(F.lit(LABEL), "label")).alias("items"))
        model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(mined)
        found = model.associationRules.filter(F.element_at("consequent", 1).startswith(LABEL))
        for row in found.filter(~F.exists("antecedent", lambda x: x.startswith(LABEL))).collect():
            rules.append((frozenset(row["antecedent"]), row["consequent"][0].removeprefix(LABEL), row["confidence"]))
    return telling_rules(rules)


def matched_label(rules: Sequence[Rule], default: str):
    """A function of a token column: the label of the most confident rule whose tokens all occur, else ``default``.

    Ties go to the rule with more tokens, then to the first label by name.
    """
    uses: dict[str, int] = defaultdict(int)
    for tokens, _, _ in rules:
        for token in tokens:
            uses[token] += 1
    index: dict[str, list[tuple[tuple, frozenset[str], str]]] = defaultdict(list)
    for tokens, label, confidence in rules:
        rarest = min(tokens, key=lambda token: (uses[token], token))
        index[rarest].append(((-confidence, -len(tokens), label), tokens, label))

    @F.pandas_udf(StringType())
    def label_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            labels = []
            for tokens in batch:
                have = set(tokens) if tokens is not None else set()
                fitting = [(rank, label) for token in have for rank, needed, label in index.get(token, ()) if needed <= have]
                labels.append(min(fitting)[1] if fitting else default)
            yield pd.Series(labels, dtype=object)

    return label_of


def judge_urls(
    pages: DataFrame, rules: Sequence[ListedRule] = HOUSE_RULES, default: str = "allow", support: float = 0.002, confidence: float = 0.9
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``.

    A listed rule decides where one fits.  Its decisions are the labels from
    which the association rules are mined, and those decide the other URLs.
    URLs that no rule reaches, null and broken ones included, get ``default``.
    Repeated URLs count once in the mining, so a mass of copies can't outvote
    the rest.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path})
    parsed = parsed.withColumn("_listed", listed_rule(F.col("host"), F.col("path"), rules))
    parsed = parsed.withColumn("_tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    labelled = parsed.filter(F.col("_listed").isNotNull()).select("url", F.col("_tokens").alias("tokens"), F.col("_listed.verdict").alias("label"))
    mined = mine_rules(settled(labelled.dropDuplicates(["url"]).drop("url")), support, confidence)
    learned = matched_label(mined, default)(F.col("_tokens"))
    return parsed.withColumns({"rule": F.col("_listed.name"), "verdict": F.coalesce("_listed.verdict", learned)}).drop("_listed", "_tokens")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting listed rule and verdict of every page."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
