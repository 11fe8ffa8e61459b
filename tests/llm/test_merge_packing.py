"""Best-fit packing by merged blocks: whole pieces, no gaps, little waste."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cdcbundle.llm import merge_packing
from cdcbundle.llm.tokens import WORD_VOCABULARY, WordIds, vocabulary_path


def check(packed, capacity):
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()][:-1]
        assert pieces.length.sum() <= capacity


def test_blocks_merge_into_few_sequences(spark):
    draw = random.Random(2)
    lengths = [draw.choice([draw.randint(1, 100), draw.randint(1, 1000)]) for _ in range(6000)] + [700] * 50 + [1000] * 3
    pieces = spark.createDataFrame([(n, length, "own") for n, length in enumerate(lengths)], "id long, length long, item string")
    for block in (100, 100_000):
        packed = merge_packing.merge_packed(pieces, 1000, 990, block).toPandas()
        assert sorted(packed.id) == list(range(len(lengths)))
        check(packed, 1000)
        assert packed.sequence_id.nunique() <= 1.02 * sum(lengths) / 1000
    assert merge_packing.merge_packed(pieces.limit(0), 1000).count() == 0


def test_large_pieces_without_counterparts_end_the_rounds(spark):
    pieces = spark.createDataFrame([(n, 600) for n in range(1000)], "id long, length long")
    packed = merge_packing.merge_packed(pieces, 1000, 990, 100).toPandas()
    assert packed.sequence_id.nunique() == 1000 and not packed.offset.any()


def test_pieces_hold_all_ids(spark):
    path = vocabulary_path(None, WORD_VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "It's 12 o'clock, ΑΣ ", "café <|endoftext|>", "many words " * 700]
    rows = spark.createDataFrame([(n, t, 5) for n, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = merge_packing.whole_pieces(rows, path, 64).toPandas()
    for n, text in enumerate(texts):
        ids = np.array([*(tokenizer.encode(text, add_special_tokens=False).ids if text else []), 1], "<u4")
        own = found[found.doc_id == n].sort_values("piece")
        assert own.start.tolist() == list(range(0, len(ids), 64)) and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + 64].tobytes()) for s in own.start]


def test_word_ids_equal_the_tokenizers():
    ids, draw = WordIds(vocabulary_path(None, WORD_VOCABULARY), 50), random.Random(4)
    letters = "abcZÀéİΣςßǅⅫ½9 \t\n\x1c\x85​　'sS'll中́\U0001f642-<|>_"
    for text in ("".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(3000)):
        assert ids(text) == ids.encoded(text)
