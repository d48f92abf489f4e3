"""Encode whole texts with a byte-level tokenizer file, remembering the words already encoded."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from mapwatch.llm.bpe import printable_bytes


class _Known(dict):
    """Packed ids by word. A new word gets an empty array at once, to be filled with all others.

    ``older`` holds the words known before; those met again are taken over, the rest goes with it.
    """

    def __init__(self, older: dict[str, bytearray] | None = None) -> None:
        super().__init__()
        self.older = dict(older or {})
        self.new: list[str] = []

    def __missing__(self, word: str) -> bytearray:
        found = self.older.pop(word, None)
        if found is None:
            self.new.append(word)
            found = bytearray()
        self[word] = found
        return found


class TextTokenizer:
    """The ids that the tokenizer file at ``path`` gives to whole texts.

    A byte-level tokenizer never merges across a single line feed or the space in front of
    a word, so a text is encoded as the sequence of its words, each looked up among those
    seen before. New words are cut by the usual byte-level pattern and go through the
    library's model together. Texts where such a cut could fall into a run of white space,
    or that hold a special token, are encoded by the library as a whole.
    """

    # Beyond this number, words not met again since the last time are forgotten.
    REMEMBERED = 700_000
    PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        self.library, self.model = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.model.pre_tokenizer = Split("\x01", "removed")
        self.letters = dict(enumerate(printable_bytes())) | {1: "\x01"}
        self.dtype = np.dtype("<u2") if self.library.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        with open(path, encoding="utf-8") as file:
            self.reserved = ["\x00", *(t["content"] for t in json.load(file)["added_tokens"])]
        self.spaced = re.compile(r" (?:\s|\Z)")
        self.lined = re.compile(r"\n(?:\s|\Z)")
        self.plain = re.compile(r" ?[^\s\x01]+")
        self.line = self.library.encode("\n", add_special_tokens=False).ids[0]
        self.known = _Known()
        self.coded: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode plain words as lines of one text, and whatever else holds white space by itself."""
        lines = [w for w in words if self.plain.fullmatch(w)]
        cut = [[w] if w.lstrip(" ").isalpha() else self.PATTERN.findall(w) for w in lines]
        fresh = list(set(chain.from_iterable(cut)).difference(self.coded))
        if fresh:
            letters = "\x01\n\x01".join(fresh).encode().decode("latin-1").translate(self.letters)
            ids = np.array(self.model.encode_batch_fast([letters], add_special_tokens=False)[0].ids, dtype=self.dtype)
            packed, width = ids.tobytes(), self.dtype.itemsize
            ends = (np.flatnonzero(ids == self.line) * width).tolist()
            spans = zip(fresh, [0, *(e + width for e in ends)], [*ends, len(packed)], strict=True)
            self.coded.update((part, packed[start:end]) for part, start, end in spans)
        for word, parts in zip(lines, cut):
            for part in parts:
                self.known[word] += self.coded[part]
        rest = [w for w in words if w and not self.known[w]]
        for word, found in zip(rest, self.library.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] += np.array(found.ids, dtype=self.dtype).tobytes()

    def _parts(self, text: str) -> list[bytes | bytearray]:
        if any(r in text for r in self.reserved) or self.spaced.search(text) or self.lined.search(text):
            return [np.array(self.library.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()]
        words = text.replace(" ", "\x00 ").replace("\n", "\x00\n\x00").split("\x00")
        return list(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian numbers of ``self.dtype``."""
        if len(self.known) > self.REMEMBERED:
            self.known = _Known(self.known)
            self.coded.clear()
        parts = [self._parts(t) for t in texts]
        self._learn(self.known.new)
        self.known.new = []
        return [b"".join(p) for p in parts]


@lru_cache(maxsize=1)
def text_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of this Python process, so that later tasks find the words of earlier ones."""
    return TextTokenizer(path)
