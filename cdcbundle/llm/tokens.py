"""Token ids of texts, by the BPE vocabularies in ``tokenizers`` JSON files."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE cuts a text into words before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of the vocabulary ``name`` in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class TokenIds:
    """Ids of texts, the same as :class:`tokenizers.Tokenizer` gives, several times faster.

    The vocabulary's ids rise in the order of its merges, which is how
    ``tiktoken`` ranks them.  Texts that spell out a special token go to the
    tokenizer itself, which gives them its id.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [t["content"] for t in content["added_tokens"]]
        byte = _letters()
        ranks = {bytes(byte[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


@lru_cache(2)
def token_ids(path: str) -> TokenIds:
    """The vocabulary at ``path``, loaded once per process."""
    return TokenIds(path)


def document_ids(texts: Iterator[str | None], path: str, end: int) -> Iterator[np.ndarray]:
    """Ids of each text and the ``end`` id after them; a null text has only that."""
    encode = token_ids(path)
    for text in texts:
        yield np.append(encode(text) if text else np.empty(0, np.uint32), np.uint32(end))


WORD_VOCABULARY = "word_bpe_49k.json"
# How the lower-case vocabulary with word ends cuts a text; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ \t-\ra-z0-9]+")


class WordIds(dict):
    """Ids of texts by a vocabulary with word ends, as little-endian 32-bit integers.

    Such a vocabulary merges within words only, so the ids of a text are those of
    its words in turn.  The dictionary keeps the ids of the first ``most`` words.
    New words go to ``tiktoken``, with a space as the mark of their end: no word
    holds one, and as the vocabulary's first merges tie the mark to the last byte.
    """

    def __init__(self, path: str, most: int = 200_000) -> None:
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [t["content"] for t in content["added_tokens"]]
        byte, mark = _letters(), content["model"]["end_of_word_suffix"]
        ranks = {
            bytes(byte[c] for c in token.removesuffix(mark)) + b" " * token.endswith(mark): n
            for token, n in content["model"]["vocab"].items()
            if token not in self.special
        }
        self.fast = tiktoken.Encoding("word-ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encoded(self, text: str) -> bytes:
        """Ids of any text, by the tokenizer itself."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.fast.encode_ordinary(word + " "), "<u4").tobytes()
        if len(self) < self.most:
            self[word] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.encoded(text)
        if text.isascii():
            return b"".join(map(self.__getitem__, ASCII_WORDS.findall(text.lower())))
        lower = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()  # a capital sigma has one small form here
        return b"".join(map(self.__getitem__, WORDS.findall(lower)))


@lru_cache(2)
def word_ids(path: str) -> WordIds:
    """The vocabulary with word ends at ``path``, loaded once per process."""
    return WordIds(path)
