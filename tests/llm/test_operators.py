"""The text-corpus operators on small tables that hold odd rows: nulls, empty and repeated texts, clashing columns."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest

from cdcbundle.llm import decontamination, lines, near_duplicates, packing, quality, secrets, sharding, token_files, toxicity, urls
from cdcbundle.llm.tables import settled, sieved
from cdcbundle.llm.tokens import TokenIds, vocabulary_path

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdefghij", k=DRAW.randint(2, 9))) for _ in range(3000)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def texts(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


ODD = [(1, None), (2, ""), (3, " \n\n "), (4, "é"), (4, "é"), (None, "no id"), (5, prose(30_000, 1))]


def changed(text, *places):
    words = text.split()
    for at in places:
        words[at] = "changed"
    return " ".join(words)


def test_shards_are_gapless_and_only_the_new_one_grows(spark):
    rows = texts(spark, [*ODD, *((n, "x") for n in range(10, 600))])
    placed = sharding.shard_records(rows, "doc_id", [1, 1, 2], [1, 1, 2, 1]).toPandas()
    assert len(placed) == len(ODD) + 590
    for _, slots in placed.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    assert (placed.shard.eq(2).mean() - 0.5) ** 2 < 0.01
    assert set(placed.grown_shard[placed.grown_shard != placed.shard]) == {3}
    assert sharding.shard_records(rows.limit(0), "doc_id", [1]).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base = [prose(120, n) for n in range(25)]
    rows = [(100 + n, t) for n, t in enumerate(base)]
    rows += [(200 + n, changed(base[n % 5], n, 60)) for n in range(20)] + [(300 + n, base[n]) for n in range(5)]
    rows += [(400, changed(base[7], *range(0, 120, 6))), *ODD]
    found = near_duplicates.near_duplicate_groups(texts(spark, rows)).toPandas()
    group = {d: g for d, g in zip(found.doc_id, found.group_id)}
    shingles = {d: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for d, t in rows if d and d >= 100 for w in [t.split()]}
    parent = {d: d for d in shingles}
    for a in sorted(shingles):
        for b in sorted(shingles):
            if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                old, new = sorted((parent[a], parent[b]))[::-1]
                parent = {d: new if p == old else p for d, p in parent.items()}
    assert {d: group[d] for d in parent} == parent
    assert len(found) == len(rows) and group[1] == 1 and group[2] == 2


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    template, rows = prose(300, 500), []
    for n in range(400):
        places = random.Random(n).sample(range(300), 31)
        for copy, own in enumerate((places[:24], places)):
            words = template.split()
            for at in own:
                words[at] = f"own{n}x{at}"
            rows.append((2 * n + copy, " ".join(words)))
    words = np.array([t.split() for _, t in rows])
    near = [(a, b) for b in range(len(rows)) for a in np.flatnonzero(9 * (words[:b] == words[b]).sum(1) >= 4 * 600)]
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()}
    assert len(near) >= 300 and [(a, b) for a, b in near if group[a] != group[b]] == []
    assert len(set(group.values())) > 100


def test_pairs_of_a_bucket_do_not_depend_on_its_blocks(spark):
    draw = random.Random(2)
    rows = [(key, 90, n, 400, n % 7, [draw.getrandbits(6) for _ in range(16)]) for key in (1, 2) for n in range(key, 90 + key)]
    members = spark.createDataFrame(rows, "key long, members long, id long, size int, part long, profile array<long>")
    found = [sorted(map(tuple, near_duplicates.pairs_apart(members, block).collect())) for block in (7, 1000)]
    assert found[0] == found[1] and found[0]


def test_benchmark_passages_are_found_with_replaced_words(spark):
    tests = spark.createDataFrame([(1, prose(40, 77)), (2, prose(20, 78)), (3, None), (4, "short one"), (1, prose(40, 77))], "item_id long, text string")
    leak = changed(prose(40, 77), 5, 19, 30)
    rows = texts(spark, [(10, prose(50, 1) + " " + leak.upper() + ". " + prose(9, 2)), (11, prose(500, 3)), (12, prose(20, 78)), *ODD])
    found = decontamination.contaminated(rows, tests).toPandas()
    assert sorted(zip(found.doc_id, found.item_id)) == [(10, 1), (12, 2)]
    assert found[found.doc_id == 10][["start_word", "end_word", "same_words"]].values.tolist() == [[50, 90, 37]]
    assert decontamination.contaminated(rows, tests.limit(0)).count() == 0


def test_longest_passages_are_found_beside_each_other(spark):
    words = lambda same: np.array([c == "=" for c in same])
    assert [*decontamination.alike_stretches(words("==x" + "=" * 12))] == [(0, 15)]
    assert sorted(decontamination.alike_stretches(words("=" * 14 + "x" * 20 + "==x====x====x====" + "xx"))) == [(0, 14), (34, 51)]
    assert [*decontamination.alike_stretches(words("=" * 12 + "xx"))] == []
    tests = spark.createDataFrame([(1, prose(15, 90))], "item_id long, text string")
    rows = texts(spark, [(1, prose(30, 4) + " " + changed(prose(15, 90), 2))])
    assert [tuple(r) for r in decontamination.contaminated(rows, tests).collect()] == [(1, 1, 30, 45, 14)]


def test_repeated_lines_match_brute_force(spark):
    from cdcbundle.llm.edits import edit_distance

    draw = random.Random(3)
    pool = [prose(draw.randint(4, 9), n) for n in range(60)]
    rows = []
    for doc in range(80):
        text = [list(draw.choice(pool)) for _ in range(3)]
        for line in text:
            for _ in range(draw.randint(0, 3)):
                line[draw.randrange(len(line))] = draw.choice(["", "x", "yz"])
        rows.append((doc, "\n".join([*map("".join, text), "", f"short {doc % 50}"])))
    all_lines = [(d, n, x) for d, t in rows for n, x in enumerate(t.split("\n")) if x.strip()]
    near = lambda x, y: x == y or min(len(x), len(y)) >= 24 and edit_distance(x, y, 2) is not None
    firsts = list(range(len(all_lines)))  # the earliest line that a chain of near lines leads to
    for i, (_, _, x) in enumerate(all_lines):
        joined = {firsts[j] for j, (_, _, y) in enumerate(all_lines[:i]) if near(x, y)}
        firsts = [min(joined | {i}) if f in joined | {i} else f for f in firsts]
    expected = {(d, n) for i, (d, n, _) in enumerate(all_lines) if firsts[i] < i}
    table = texts(spark, [*rows, (90, None), (91, ""), (None, "a line of a text without id")])
    found = lines.repeated_lines(table)
    assert {(r["doc_id"], r["line_no"]) for r in found.collect()} == expected and expected
    rest = {r["doc_id"]: r["text"] for r in lines.without_lines(table, found).collect()}
    assert rest[0] == "\n".join(x for n, x in enumerate(rows[0][1].split("\n")) if (0, n) not in expected)
    assert rest[90] is None and rest[91] == "" and len(rest) == len(rows) + 3


def test_lines_of_a_chain_form_one_class(spark):
    first = "a line that stands in many texts"
    rows = texts(spark, [(1, "xy" + first), (2, first + "zw"), (3, first), (4, first), (5, "some other line without any copy")])
    found = {r["doc_id"]: r for r in lines.line_classes(rows).collect()}
    assert {d: r["class_lines"] for d, r in found.items()} == {1: 3, 2: 3, 3: 3, 4: 3}
    assert len({r["class_id"] for r in found.values()}) == 1
    assert {r["first_doc_id"] for r in found.values()} == {1}


def test_texts_are_fetched_and_compared_by_one_python_step_at_a_time(spark, monkeypatch):
    steps = []

    def counted(df):
        steps.append(len(re.findall("ArrowEvalPython|MapInArrow", df._jdf.queryExecution().executedPlan().toString())))
        return settled(df)

    monkeypatch.setattr(lines, "settled", counted)
    monkeypatch.setattr(near_duplicates, "settled", counted)
    pairs = settled(spark.createDataFrame([(1, 2), (1, 3)], "a long, b long"))
    texts = [(1, "a line that is here twice"), (2, "a line that is here twicf"), (3, "something else altogether"), (4, "not asked for")]
    found = lines.verified(pairs, spark.createDataFrame(texts, "line_id long, line string"), 2)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1)]
    words = [f"w{n}" for n in range(40)]
    documents = [(1, " ".join(words)), (2, " ".join(words[1:])), (3, " ".join(words[::-1])), (4, "not asked for")]
    found = near_duplicates.near_links(pairs, spark.createDataFrame(documents, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert len(steps) == 4 and max(steps) == 1


def test_sieve_loses_no_wanted_hash(spark):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    passed = {r["id"] for r in sieved(rows, "hash", rows.filter("id % 50 = 0").select("hash")).collect()}
    assert passed >= set(range(0, 20_000, 50)) and len(passed) < 500


def test_toxicity_generalises_to_held_out_texts(spark):
    # Texts and insults are made up for the test.
    toxic = lambda n: n % 4 == 0
    rows = texts(spark, [(n, changed(prose(40, n), 3).replace("changed", "vilewretch") if toxic(n) else prose(40, n)) for n in range(600)] + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(n, 1, int(toxic(n))) for n in range(600)] + [(None, 1, 1), (7, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train_on_labels(rows, labels)
    found = toxicity.scored(rows, model).toPandas().set_index("doc_id").score
    held = [n for n in range(600) if zlib.crc32(str(n).encode()) % 3 == 1]
    assert np.mean([(found[n] >= 0.7) == toxic(n) for n in held]) > 0.97
    assert 0 <= found[1000] == found[1001] <= 1
    assert toxicity.train_on_labels(rows, labels.limit(0)).weights.size == 0


def test_toxicity_training_takes_little_memory_beside_the_tasks(spark):
    few = lambda n: " ".join(random.Random(n).choices(VOCABULARY[:200] if n % 2 else VOCABULARY[50:250], k=600))
    training = settled(spark.createDataFrame([(few(n), n % 2) for n in range(1000)], "text string, label int"))
    tracemalloc.start()
    try:
        model = toxicity.train(training)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.weights)
    assert peak < 32e6  # each text has over a thousand of the model's n-grams


def test_quality_counts_and_exact_binomial_cutoffs():
    text = "a b c a b c a\n\n# b\n# b\n"
    assert quality.text_counts(text) == (11, 11, 2, 1, 7, 3, 0)
    assert quality.at_most(1, 10, 0.5) == pytest.approx(11 / 1024)
    assert quality.strictest_cutoff(10, [0] * 6, 0.05, 0.05) is None
    assert quality.strictest_cutoff(200, [0, 0, 1, 50, 0, 0], 0.05, 0.05) == quality.LADDER[2]


def test_quality_keeps_good_and_rejects_junk(spark):
    rows = [(n, "en", "# " * 80 + prose(60, n) if n % 10 == 0 else prose(90, n)) for n in range(400)] + [(900, None, prose(90, 5)), (901, "en", None)]
    labels = spark.createDataFrame([(n, int(n % 10 > 0)) for n in range(400)], "doc_id long, quality int")
    found = quality.judged(quality.counted(spark.createDataFrame(rows, "doc_id long, lang string, text string")), labels).toPandas().set_index("doc_id")
    assert all(found.kept[n] == (n % 10 > 0) for n in range(400))
    assert found.kept[900] and not found.kept[901]


def test_secrets_by_pattern_and_by_learned_shape(spark):
    # All credentials here are random strings made up for the test.
    draw = random.Random(9)
    code = lambda: "".join(draw.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=30))
    rows = [(n, f"{prose(20, n)} token = \"{code()}\" {prose(9, n)} room {n}4321 x") for n in range(300)]
    rows += [(500, f"{prose(20, 1)} the value \"{code()}\" {prose(5, 2)}"), (501, "PassWord: abc AKIA" + "Z9" * 8), (502, None), (503, "é secret=abcdef")]
    table = texts(spark, rows)
    found = secrets.with_secrets(table, secrets.learn_field(table)).toPandas().set_index("doc_id")
    assert found.n_assign[:300].eq(1).all() and "learned" in found.spans[500]
    assert found.spans[501] == "access:14:34" and found.spans[502] == "" and found.spans[503] == "assign:2:15"
    assert secrets.learn_field(table.filter("doc_id = 502")) is None


def test_tokens_come_back_from_rows_and_sequences(spark):
    path = vocabulary_path()
    rows = [*[(n, prose(n * 7 % 900, n)) for n in range(20, 90)], *ODD, (95, "<|endoftext|> it's")]
    slow = TokenIds(path).tokenizer
    expected = {d: slow.encode(t or "", add_special_tokens=False).ids + [1] for d, t in rows}
    table, got = texts(spark, rows), {}
    for row in token_files.packed_rows(table, path).collect():
        ids, start = np.frombuffer(row["ids"], np.uint16), 0
        assert len(ids) == 2048
        for doc, at, end in zip(row["doc_ids"], row["starts"], row["segment_ends"]):
            got.setdefault(doc, {})[at] = ids[start:end].tolist()
            assert np.frombuffer(row["position_ids"], np.uint16)[start:end].tolist() == list(range(end - start))
            start = end
    assert {d: [i for _, piece in sorted(p.items()) for i in piece] for d, p in got.items()} == expected
    pieces = packing.packed(packing.document_pieces(table, path)).toPandas()
    for piece in pieces.itertuples():
        doc = None if np.isnan(piece.doc_id) else int(piece.doc_id)
        ids = np.array(expected[doc][piece.start : piece.start + piece.length], "<u4")
        assert zlib.crc32(ids.tobytes()) == piece.ids_crc32
    assert pieces.length.sum() == sum(len(expected[d]) for d, _ in rows)
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert part.offset.tolist() == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 2048
    assert packing.packed(packing.document_pieces(table.limit(0), path)).count() == 0


def test_urls_follow_listed_rules_then_mined_ones(spark):
    rows = [f"http://a{n}.example.org/{'es' if n % 2 else 'fr'}/{n}" for n in range(60)]
    odd = ["http://b.example.net/es/5", None, "no url", "HTTP://X.Example.ORG", "http://ORG/en?x=1", "x://c.com/de/1#y://org/"]
    pages = spark.createDataFrame([(n, u, "clash") for n, u in enumerate(rows + odd)], "page_id long, url string, host string")
    found = {r["url"]: r for r in urls.judge_urls(pages, support=0.05).collect()}
    assert [found[u]["rule"] for u in odd] == [None, None, None, None, "org/", "com/de/"]
    assert found[odd[0]]["verdict"] == "block" and found[None]["verdict"] == "allow" and found[None]["host"] == ""
    assert found[odd[3]]["host"] == "x.example.org" and found[rows[1]]["rule"] == "example.org/es/"
    assert re.match("org/", found[rows[0]]["rule"])


def test_rules_reach_the_rarest_of_thirty_tokens(spark):
    draw = random.Random(8)
    always = [f"p:always{n}" for n in range(25)]
    rows = []
    for n in range(2000):
        often = [f"p:often{k}" for k in range(4) if draw.random() < 0.7]
        rare = n % 100 == 0
        pair = ["p:left"] * (n % 20 < 2) + ["p:right"] * (n % 20 in (1, 2))
        rows.append(([*always, *often, *pair, *(["p:rare"] * rare)], "block" if rare or len(pair) == 2 else "allow"))
    mined = urls.mine_rules(spark.createDataFrame(rows, "tokens array<string>, label string"), 0.005, 0.95)
    assert (frozenset(["p:rare"]), "block", 1.0) in mined
    assert (frozenset(["p:left", "p:right"]), "block", 1.0) in mined
