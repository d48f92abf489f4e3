"""Byte pair encoding by speculation: longest matches first, checks of neighbours, exact merges for the rest."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Stands for the end of a word inside token texts; white space never occurs in a word.
_END = "\n"
_NEVER = np.iinfo(np.int32).max


def in_groups(texts: Iterable[str | None], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Lists of whole texts of about ``chars`` characters together; null texts as empty ones."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def printable_bytes() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordPairCoder:
    """Ids of texts under a lower-casing word-level BPE file, and back.

    A word's ids are guessed as the longest vocabulary entries from left to right. The guess
    is the exact encoding if and only if no two neighbours would have merged across their
    border, which is checked for all new pairs of neighbours together. Words with a failing
    pair are merged step by step. Pieces of text with characters that Unicode versions treat
    differently go to the library that defines the ids.
    """

    REMEMBERED = 500_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        end = model["end_of_word_suffix"]
        self.names = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = dict(enumerate(printable_bytes()))
        ids = {t.removesuffix(end) + _END if t.endswith(end) and t != end else t: i for t, i in model["vocab"].items()}
        inner = lambda t: t.removesuffix(end) + _END if t.endswith(end) and t != end else t
        self.rank: dict[tuple[int, int], int] = {}
        self.whole: list[int] = []
        size = max(self.names) + 1
        made = np.full(size, -1, np.int64)
        halves = np.full((size, 2), -1, np.int64)
        twice = set()
        for rank, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair, whole = (ids[inner(a)], ids[inner(b)]), ids[inner(a + b)]
            self.rank[pair] = rank
            self.whole.append(whole)
            if made[whole] >= 0:
                twice.add(whole)
            made[whole], halves[whole] = rank, pair
        # An entry that no merge makes, or that two different merges make, is never guessed.
        self.ids = {t: i for t, i in ids.items() if i not in twice and (made[i] >= 0 or len(t.removesuffix(_END)) == 1)}
        self.base = ids
        self.longest = max(map(len, self.ids))
        self.made = made
        self.right, self.right_until = self._borders(halves, made, 1)
        self.left, self.left_until = self._borders(halves, made, 0)
        pairs = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(pairs)
        self.pair_keys = np.append(pairs[order], np.iinfo(np.int64).max)
        self.pair_ranks = np.append(np.arange(len(pairs))[order], _NEVER)
        self.size = size
        self.known: dict[str, bytes] = {}
        self.coded: dict[str, bytes] = {}
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()

    @staticmethod
    def _borders(halves: np.ndarray, made: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, what stood at its border while it was merged, and the merge that ended each."""
        at, until = [np.arange(len(halves))], [np.full(len(halves), _NEVER, np.int64)]
        while (deeper := np.where(at[-1] >= 0, halves[at[-1], side], -1)).max() >= 0:
            until.append(np.where(deeper >= 0, made[at[-1]], -1))
            at.append(deeper)
        return np.stack(at, axis=1), np.stack(until, axis=1)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether entries ``a`` and ``b``, side by side, stay apart under exact merging.

        They merge if a piece at the end of ``a`` and one at the start of ``b`` form a pair
        whose merge comes before either piece is used up within its own entry. Of equal
        merges the left one comes first.
        """
        apart = np.ones(len(a), bool)
        for i in range(self.right.shape[1]):
            x, x_until = self.right[a, i], self.right_until[a, i]
            for j in range(self.left.shape[1]):
                y, y_until = self.left[b, j], self.left_until[b, j]
                live = np.flatnonzero((x >= 0) & (y >= 0) & apart)
                if not len(live):
                    continue
                keys = x[live] * self.size + y[live]
                found = np.searchsorted(self.pair_keys, keys)
                ranks = np.where(self.pair_keys[found] == keys, self.pair_ranks[found], _NEVER)
                when = np.maximum(ranks, np.maximum(self.made[x[live]], self.made[y[live]]))
                apart[live[(ranks < _NEVER) & (when < x_until[live]) & (when <= y_until[live])]] = False
        return apart

    def _guess(self, word: str) -> list[int]:
        out, at, end = [], 0, len(word)
        while at < end:
            for stop in range(min(end, at + self.longest), at, -1):
                if stop != end - 1 and (found := self.ids.get(word[at:stop])) is not None:
                    out.append(found)
                    at = stop
                    break
            else:
                return []
        return out

    def _merge(self, word: str) -> list[int]:
        """Apply the first merge that fits, leftmost first, until none fits."""
        parts, rank = [self.base[c] for c in [*word[:-2], word[-2:]]], self.rank.get
        ranks = [rank(p, _NEVER) for p in pairwise(parts)]
        while ranks and (first := min(ranks)) < _NEVER:
            at = ranks.index(first)
            parts[at : at + 2] = [self.whole[first]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), _NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), _NEVER)
        return parts

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of byte-level words, each ending in the end-of-word sign."""
        guesses = [self._guess(w) for w in words]
        pairs = np.array([p[0] * self.size + p[1] for g in guesses for p in pairwise(g)], np.int64)
        distinct, place = np.unique(pairs, return_inverse=True)
        apart = self.compatible(distinct // self.size, distinct % self.size)[place] if len(pairs) else np.zeros(0, bool)
        lengths = np.array([max(0, len(g) - 1) for g in guesses], np.int64)
        wrong = np.bincount(np.repeat(np.arange(len(words)), lengths), ~apart, minlength=len(words))
        return [g if g and not bad else self._merge(w) for w, g, bad in zip(words, guesses, wrong)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode pieces of text without white space, each distinct word in them once."""
        disputed = [c for c in chunks if not c.isascii() and not _settled(c)]
        for chunk, coded in zip(disputed, self.library.encode_batch_fast(disputed, add_special_tokens=False)):
            self.known[chunk] = np.array(coded.ids, "<u4").tobytes()
        chunks = [c for c in chunks if c not in self.known] if disputed else chunks
        found = []
        for chunk in chunks:
            plain = chunk.lower() if chunk.isascii() else _lower(unicodedata.normalize("NFC", chunk))
            found.append([plain] if plain.isalpha() else self.words.findall(plain))
        fresh = list(set(chain.from_iterable(found)).difference(self.coded))
        letters = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in fresh]
        ids = self.encode_words([w + _END for w in letters])
        ends = np.cumsum([4 * len(i) for i in ids]).tolist()
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        self.coded.update((w, packed[a:b]) for w, a, b in zip(fresh, [0, *ends], ends))
        for chunk, parts in zip(chunks, found):
            self.known[chunk] = self.coded[parts[0]] if len(parts) == 1 else b"".join([self.coded[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text as little-endian 32-bit numbers. Special tokens in a text keep their id."""
        parts = [self.cut.split(t) if "<|" in t else [t] for t in texts]
        chunks = [[p if p in self.special else _split(p) for p in text] for text in parts]
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
            self.coded.clear()
        every = set(chain.from_iterable(c for text in chunks for c in text if isinstance(c, list)))
        self._learn([c for c in every if c not in self.known])
        return [b"".join(self._joined(c) for c in text) for text in chunks]

    def _joined(self, part: str | list[str]) -> bytes:
        if isinstance(part, str):
            return self.special[part].to_bytes(4, "little")
        return b"".join(map(self.known.__getitem__, part))

    def decode(self, ids: bytes) -> str:
        """The vocabulary entries of ``ids``, separated by spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _settled(text: str) -> bool:
    """Whether all characters were assigned long ago, so that every Unicode table agrees on them."""
    return all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in text)


def _lower(text: str) -> str:
    """Letter by letter: a sigma at the end of a word has no form of its own."""
    return text.replace("Σ", "σ").lower()


def _split(text: str) -> list[str]:
    """Pieces between white space. The separators U+001C to U+001F are ordinary characters here."""
    return regex.split(r"[^\S\x1c-\x1f]+", text) if regex.search("[\x1c-\x1f]", text) else text.split()


@lru_cache(maxsize=1)
def word_pair_coder(path: str) -> WordPairCoder:
    """The coder of this Python process, so that later tasks find the words of earlier ones."""
    return WordPairCoder(path)


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` of each document: packed 32-bit ids of the whole text, and their text again.

    A null or empty text has no ids and decodes to an empty text. Rows are independent, so
    repeated ids and rows are no matter.
    """

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = word_pair_coder(tokenizer)
        for batch in batches:
            at = 0
            for group in in_groups(batch["text"]):
                ids = coder.encode(group)
                names = batch["doc_id"].iloc[at : at + len(group)].astype("Int64")
                yield pd.DataFrame({"doc_id": names, "ids": ids, "decoded": [coder.decode(i) for i in ids]})
                at += len(group)

    return documents.select("doc_id", "text").mapInPandas(code, "doc_id long, ids binary, decoded string")
