"""Periodic runs of words against a search over all periods."""

import random

import pyarrow as pa
import pytest

from cdcbundle.llm import periodic_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return [[start, length, period] for (start, length), period in sorted(found.items())]


def made_up_texts(count):
    draw, texts = random.Random(3), [None, "", " \n", "a", "a " * 300]
    for _ in range(count):
        words = draw.choices("abcdefghijklmnopqrstuvwxyz"[: draw.choice([1, 2, 3, 26])], k=draw.randint(0, 60))
        first, period = draw.randint(0, len(words)), draw.randint(1, 12)
        if draw.random() < 0.5:
            words = [w if n < first + period else words[first + (n - first) % period] for n, w in enumerate(words)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.mark.parametrize("least", [2, 5, 12, 30])
def test_runs_match_a_full_search(least):
    texts = made_up_texts(800)
    found = periodic_runs.text_runs(*periodic_runs.spaced_words(pa.array(texts)), least)
    for row, text in enumerate(texts):
        assert found[found[:, 0] == row][:, 1:].tolist() == all_runs((text or "").split(), least)


def test_collapsed_text_keeps_one_period(spark):
    rows = [(1, "x " + "la li lu " * 5 + "end"), (1, "x " + "la li lu " * 5 + "end"), (2, None), (None, "no run\there"), (3, "word " * 50_000)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, runs int")
    found = periodic_runs.periodic_runs(table).collect()
    assert [r["collapsed"] for r in found] == ["x la li lu end"] * 2 + ["", "no run here", "word"]
    assert [tuple(r["runs"][0]) for r in found if r["runs"]] == [(1, 15, 3)] * 2 + [(0, 50_000, 1)]
    summary = periodic_runs.run_summary(periodic_runs.periodic_runs(table)).collect()
    assert [r["exponent_milli"] for r in summary] == [5000, 5000, None, None, 50_000_000]
    assert periodic_runs.run_summary(periodic_runs.periodic_runs(table.limit(0))).count() == 0
