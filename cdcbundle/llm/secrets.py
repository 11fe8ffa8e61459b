"""Secrets in text: fixed patterns, and a token field that learns from what they find.

The patterns name secrets by their form.  Their hits in a bounded sample of
texts label the tokens of a conditional random field (:mod:`cdcbundle.llm.crf`),
which then finds values of the same kind that no pattern describes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import appended, characters, slices
from cdcbundle.llm.crf import BEGIN, INSIDE, OUTSIDE, TagField, train_field
from cdcbundle.llm.tables import settled, table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
NO_SIGNS = str.maketrans("", "", SIGNS)
NEIGHBOUR = re.compile(r"\w+|[^\w\s]")
# 1 for characters of a token, 2 for digits; the last entry stands for all beyond ASCII
TOKEN_KINDS = np.array([2 if chr(c).isdigit() else int(chr(c).isalpha() or chr(c) in "+/_-") for c in range(128)] + [0], np.int8)
SWITCH = re.compile(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]")
GIVEN = np.array([ord(sign) for sign in "=:\"'"])  # what stands before a value
LONGEST_RUN = 20
COLUMNS = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

Span = tuple[int, int, int, int]  # start, kind, end, start of the value


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by start and kind, in code points with exclusive ends."""
    found: list[Span] = []
    lower = text.encode("utf-8", "surrogatepass").lower()  # a quick look for the keywords; it only lowers A to Z
    if any(word in lower for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def notable_tokens(column: pa.Array) -> list[list[tuple[int, int]]]:
    """For each text, bounds of the tokens that could be secrets.

    A token is a run of ASCII letters, digits and ``+/_-``.  It is notable if it
    has at least 16 characters, or at least 6 and a digit among them or a quote
    or an assignment sign before them.
    """
    points, bounds = characters(column)
    kinds = TOKEN_KINDS[np.minimum(points, 128)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], kinds > 0, [0]]).astype(np.int8)))
    cuts = bounds[1:-1]
    inner = cuts[(cuts > 0) & (cuts < len(points))]
    inner = np.unique(inner[(kinds[inner - 1] > 0) & (kinds[inner] > 0)])  # a token ends with its text
    edges = np.sort(np.concatenate([edges, inner, inner]))
    starts, ends = edges[::2], edges[1::2]
    digits = np.concatenate([[0], np.cumsum(kinds == 2)])
    size = ends - starts
    row_starts = bounds[np.searchsorted(bounds, starts, side="right") - 1]
    near, far = (np.where(starts - k >= row_starts, points[np.maximum(starts - k, 0)], 0) for k in (1, 2))
    given = np.isin(near, GIVEN) | (near == 32) & np.isin(far, GIVEN[:2])
    chosen = (size >= 16) | (size >= 6) & ((digits[ends] > digits[starts]) | given)
    starts, ends = starts[chosen], ends[chosen]
    found: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    rows = np.searchsorted(bounds, starts, side="right") - 1
    for row, start, end in zip(rows.tolist(), (starts - bounds[rows]).tolist(), (ends - bounds[rows]).tolist()):
        found[row].append((start, end))
    return found


def file_feature(text: str) -> str:
    """The kind of file by its share of signs: prose has few, settings and code many."""
    signs = len(text) - len(text.translate(NO_SIGNS))
    return f"file {min(3, 20 * signs // max(1, len(text)))}"


def token_features(text: str, start: int, end: int, file: str) -> list[str]:
    """Features of the token ``text[start:end]``: its shape, the words and signs around it, and the kind of file."""
    token = text[start:end]
    digits = sum(map(str.isdigit, token))
    letters = token.strip("0123456789+/_-")
    case = "none" if not letters else "lower" if token.islower() else "upper" if token.isupper() else "name" if letters.istitle() else "mixed"
    length, share = min(len(token) // 4, 10), 4 * digits // len(token)
    hexadecimal = not set(token) - set("0123456789abcdef")
    switches = min(len(SWITCH.findall(token)), 4)  # random strings go back and forth between letters and digits
    before = NEIGHBOUR.findall(text[max(0, start - 40) : start].lower())[-3:]
    after = NEIGHBOUR.findall(text[end : end + 20].lower())[:1]
    near = [f"{at} before {word}" for at, word in enumerate(reversed(before), 1)] + [f"after {word}" for word in after]
    shape = [f"length {length}", f"digits {share}", f"case {case}", f"hex {hexadecimal}", f"switches {switches}", f"shape {length} {share} {case} {hexadecimal}"]
    return ["any", file, *shape, *near]


def token_runs(tokens: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Notable tokens with at most two characters between them, as one sequence each."""
    run: list[tuple[int, int]] = []
    for token in tokens:
        if run and token[0] - run[-1][1] > 2:
            yield run
            run = []
        run.append(token)
    if run:
        yield run


def learned_spans(text: str, tokens: list[tuple[int, int]], model: TagField, taken: list[Span]) -> list[Span]:
    """Spans that the field tags as secrets and that touch none of ``taken``."""
    file = file_feature(text) if tokens else ""
    found: list[Span] = []
    for run in token_runs(tokens):
        for (start, end), tag in zip(run, model.tags([token_features(text, *token, file) for token in run])):
            if tag == BEGIN:
                found.append((start, 3, end, start))
            elif tag == INSIDE:
                found[-1] = (found[-1][0], 3, end, found[-1][3])
    return [s for s in found if not any(s[0] < t[2] and t[0] < s[2] for t in taken)]


def training_runs(text: str, tokens: list[tuple[int, int]], hidden: Collection[str] = ()) -> Iterator[tuple[list[list[str]], list[int]]]:
    """Features and tags of each run of notable tokens; what the patterns find are the secrets.

    Runs that hold a secret of a ``hidden`` kind are left out.
    """
    file = file_feature(text) if tokens else ""
    spans = pattern_spans(text) if tokens else []
    values = [(value, end) for _, _, end, value in spans]
    unknown = [(value, end) for _, kind, end, value in spans if KINDS[kind] in hidden]
    for run in token_runs(tokens):
        if any(v[0] < run[-1][1] and run[0][0] < v[1] for v in unknown):
            continue
        for part in (run[at : at + LONGEST_RUN] for at in range(0, len(run), LONGEST_RUN)):
            tags: list[int] = []
            last = None
            for start, end in part:
                inside = next((v for v in values if v[0] < end and start < v[1]), None)
                tags.append(OUTSIDE if inside is None else INSIDE if inside == last else BEGIN)
                last = inside
            yield [token_features(text, *token, file) for token in part], tags


def learn_field(documents: DataFrame, texts: int = 20_000, runs: int = 4_000, hidden: Collection[str] = ()) -> TagField | None:
    """Train a field on about ``texts`` texts, taken by hash, and at most ``runs`` runs of their notable tokens.

    Half of the runs may hold a secret and half none; copies of a text count once.  Without a pattern hit in
    the sample there is nothing to learn from, and the result is None.  To measure what the field finds by itself,
    train it with some kinds of secrets ``hidden`` and look for them.
    """
    share = min(1.0, texts / max(1, documents.count()))
    sample = documents.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts_, tokens = part.column("text").to_pylist(), notable_tokens(part.column("text"))
                rows = [
                    (*run, xxhash.xxh64_intdigest(text, number) >> 1)
                    for text, found in zip(texts_, tokens)
                    for number, run in enumerate(training_runs(text or "", found, hidden))
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "items": pa.array([r[0] for r in rows], pa.list_(pa.list_(pa.string()))),
                        "tags": pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                        "draw": pa.array([r[2] for r in rows], pa.int64()),
                    }
                )

    cuts = sample.mapInArrow(cut, "items array<array<string>>, tags array<int>, draw long")
    cuts = settled(cuts.dropDuplicates(["draw"]).withColumn("holds", F.array_contains("tags", BEGIN)))
    rows = [r for holds in (True, False) for r in cuts.filter(F.col("holds") == holds).orderBy("draw").limit(runs // 2).collect()]
    if not any(r["holds"] for r in rows):
        return None
    return train_field([(r["items"], r["tags"]) for r in rows])


def with_secrets(documents: DataFrame, model: TagField | None) -> DataFrame:
    """``documents`` with the secrets of their ``text`` in place of it; a null text has none.

    ``spans`` lists all secrets as ``kind:start:end``, by start and kind;
    ``base_sha256`` is the digest of that list without the learned ones.
    """
    names = [part.split()[0] for part in COLUMNS.split(", ")]
    fields = [f for f in documents.schema.fields if f.name != "text" and f.name not in names]

    def describe(text: str, tokens: list[tuple[int, int]]) -> tuple:
        base = pattern_spans(text)
        spans = sorted(base + learned_spans(text, tokens, model, base)) if model else base
        written = lambda chosen: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in chosen)
        kinds = [s[1] for s in base]
        return *(kinds.count(k) for k in range(3)), hashlib.sha256(written(base).encode()).hexdigest(), written(spans)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                columns = zip(*(describe(text or "", tokens) for text, tokens in zip(texts.to_pylist(), notable_tokens(texts))))
                types = [pa.int64()] * 3 + [pa.string()] * 2
                yield appended(part, {n: pa.array(c, t) for n, c, t in zip(names, columns, types)}, ("text",))

    schema = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields]
    return documents.mapInArrow(scan, ", ".join([*schema, COLUMNS]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, by fixed patterns and by the field that learned from them."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return with_secrets(documents, learn_field(documents))
