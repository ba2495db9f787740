"""Token ids of whole texts, with each distinct word encoded once per task.

The tokenizer drops white space before it merges, so a text's ids are those of
its words in order. Text is mostly repeated words; looking those up is many times
faster than encoding the text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np

from docketlens.llm.words import Hasher, Texts, Words, expand, find_words

TOKENIZER_FILE = "word_bpe_49k.json"
_REMEMBERED = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


def tokenizer_bytes(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job starts and sent to the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _units(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray]:
    """Lower-cased bytes, the units to encode, and which are all letters.

    Units are words, cut where an ASCII or Latin-1 letter meets a punctuation mark;
    the tokenizer cuts there too. Apostrophes (contractions) and the signs that
    enclose special tokens never cut."""
    data, words = _LOWER[texts.data], find_words(texts)
    if not len(data):
        return data, words, np.zeros(0, dtype=bool)
    letter, mark = _LETTER[data], _MARK[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    cuts = np.setdiff1d(cuts, words.starts, assume_unique=True)
    starts, ends = np.sort(np.concatenate([words.starts, cuts])), np.sort(np.concatenate([words.ends, cuts]))
    others = np.concatenate([[0], np.cumsum(~letter)])
    return data, Words(starts, ends, np.searchsorted(starts, texts.offsets)), others[starts] == others[ends]


class WordEncoder:
    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.hasher = Hasher()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def learn(self, keys: np.ndarray, encoded: np.ndarray, sizes: np.ndarray) -> None:
        while self.used + len(encoded) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(encoded)] = encoded
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.first = np.insert(self.first, at, (self.used + np.cumsum(sizes) - sizes)[order])
        self.size = np.insert(self.size, at, sizes[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.used += len(encoded)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and where each text's ids begin and end."""
        data, words, letters = _units(texts)
        hashes, first, each = np.unique(self.hasher.words(data, words), return_index=True, return_inverse=True)
        if len(self.keys) > _REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, hashes)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[at] != hashes) if len(self.keys) else np.arange(len(hashes))
        raw = data.tobytes()
        plain, rest = new[letters[first[new]]], new[~letters[first[new]]]
        if len(plain):
            # Each of these is one word to the tokenizer, so its last id ends a word.
            spans = list(zip(words.starts[first[plain]].tolist(), words.ends[first[plain]].tolist()))
            lines = [b" ".join([raw[a:b] for a, b in spans[i:i + 200]]).decode() for i in range(0, len(spans), 200)]
            ids = np.concatenate([np.array(x.ids, dtype=np.uint32) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
            self.learn(hashes[plain], ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        if len(rest):
            strings = [raw[words.starts[i]:words.ends[i]].decode() for i in first[rest].tolist()]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            self.learn(hashes[rest], np.array(list(chain.from_iterable(found)), dtype=np.uint32), np.array(list(map(len, found)), dtype=np.int64))
        known = np.searchsorted(self.keys, hashes)[each]
        counts = self.size[known]
        return self.pool[expand(self.first[known], counts)], np.concatenate([[0], np.cumsum(counts)])[words.ptr]
