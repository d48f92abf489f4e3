"""Toxicity scores from subword-bag embeddings and a linear softmax, trained jointly in numpy."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapwatch.llm.bpe import in_groups

BUCKETS = 1 << 17
SIZES = (3, 4, 5)
_PRIMES = np.array([1, 1_000_003, 998_244_353, 2_147_483_647, 4_294_967_311], np.uint64)


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' character n-grams and of the words themselves, and how many each word has.

    Words are taken without punctuation at their ends, in angle brackets that mark their borders.
    """
    marked = ["<" + w.strip(".,;:!?\"'()[]*#%&$") + ">" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    word, starts = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - lengths
    place = (np.arange(len(codes)) - np.repeat(starts, lengths)).astype(np.uint64)
    hashes, owners = [np.add.reduceat(codes * (place * place + _PRIMES[1]), starts)], [np.arange(len(words))]
    for n in SIZES:
        ends = max(0, len(codes) - n + 1)
        inside = np.flatnonzero(word[:ends] == word[len(codes) - ends :])
        hashes.append(sum(codes[inside + k] * _PRIMES[k] for k in range(n)) + np.uint64(n))
        owners.append(word[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    mixed = np.concatenate(hashes)[order] * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(47)).astype(np.int64), np.bincount(owner, minlength=len(words))


@dataclass
class ToxicityModel:
    """One number per subword: its embedding already multiplied with the softmax weights."""

    parts: np.ndarray
    bias: float

    def scores(self, groups: Iterable[list[str]]) -> Iterator[float]:
        """Scores of whole texts, given in groups. Words seen before are looked up."""
        known: dict[str, float] = {}
        for group in groups:
            texts = [text.lower().split() for text in group]
            if len(known) > 500_000:
                known.clear()
            if fresh := list(set(chain.from_iterable(texts)).difference(known)):
                buckets, counts = subwords(fresh)
                known.update(zip(fresh, (np.add.reduceat(self.parts[buckets], np.cumsum(counts) - counts) / counts).tolist()))
            for words in texts:
                logit = sum(map(known.__getitem__, words)) / max(1, len(words)) + self.bias
                yield 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))


def train(
    texts: list[str], toxic: np.ndarray, share: float, width: int = 4, epochs: int = 12, rate: float = 1.0,
    min_texts: int = 4, seed: int = 7,
) -> ToxicityModel:
    """Fit embeddings and softmax together on labelled texts; ``share`` is the share of toxic texts at large.

    A text is the mean of its words and a word the mean of its subwords. Subwords of fewer
    than ``min_texts`` texts keep a zero vector. Steps are scaled by past gradients, so rare
    subwords learn as fast as common ones. Without texts every score is ``share``. Small samples are gone through more often.
    """
    if not texts:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    bags, seen = [], np.zeros(BUCKETS, np.int32)
    for text in texts:
        words = Counter(text.lower().split() or [""])
        buckets, counts = subwords(list(words))
        weight = np.repeat(np.fromiter(words.values(), float) / words.total() / counts, counts)
        index, place = np.unique(buckets, return_inverse=True)
        seen[index] += 1
        bags.append((index.astype(np.int32), np.bincount(place, weight).astype(np.float32)))
    seen = seen >= min_texts
    for i, (index, weight) in enumerate(bags):
        bags[i] = index[seen[index]], weight[seen[index]]
    vectors = np.where(seen[:, None], random.normal(0, 0.1, (BUCKETS, width)), 0.0)
    softmax = random.normal(0, 0.5, (width, 2))
    bias = np.zeros(2)
    past_v, past_s, past_b = np.full((BUCKETS, width), 1e-8), np.full((width, 2), 1e-4), np.full(2, 1e-4)
    target = np.stack([1 - toxic, toxic], axis=1).astype(float)
    epochs = max(epochs, min(100, 60_000 // max(1, len(texts))))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(len(bags)), max(1, len(bags) // 64)):
            index = np.concatenate([bags[i][0] for i in batch])
            weight = np.concatenate([bags[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            bag = np.stack([np.bincount(row, weight * vectors[index, k], minlength=len(batch)) for k in range(width)], axis=1)
            logits = bag @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[batch]) / len(batch)
            back = error @ softmax.T
            slope = np.stack([np.bincount(index, weight * back[row, k], minlength=BUCKETS) for k in range(width)], axis=1)
            slope_s, slope_b = bag.T @ error, error.sum(axis=0)
            past_v += slope**2
            past_s += slope_s**2
            past_b += slope_b**2
            vectors -= step * slope / np.sqrt(past_v)
            softmax -= step * slope_s / np.sqrt(past_s)
            bias -= step * slope_b / np.sqrt(past_b)
    drawn = np.clip(toxic.mean(), 1e-3, 1 - 1e-3) if len(toxic) else 0.5
    prior = np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
    side = softmax[:, 1] - softmax[:, 0]
    return ToxicityModel(vectors @ side, float(bias[1] - bias[0] + prior))


def label_sample(documents: DataFrame, labels: DataFrame, usable: Column, per_class: int, most_chars: int) -> pd.DataFrame:
    """At most ``per_class`` labelled texts of each class, of at most ``most_chars`` characters each.

    These bounds hold whatever the size of the tables. The choice goes by a hash of the id.
    A document labelled more than once is toxic if any label says so.
    """
    marked = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & usable).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit(5), "doc_id")
    short = documents.select("doc_id", "text").filter(F.length("text") <= most_chars)
    drawn = [marked.filter(F.col("toxic") == k).orderBy(order).limit(per_class) for k in (0, 1)]
    rows = short.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").dropDuplicates(["doc_id"])
    return rows.select("text", "toxic").toPandas()


def held_out(doc_id: Column) -> Column:
    """Every fourth document, by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 3000, most_chars: int = 20_000) -> ToxicityModel:
    """Train on a bounded sample of labelled documents that are not held out."""
    usable = ~held_out(F.col("doc_id"))
    sample = label_sample(documents, labels, usable, per_class, most_chars)
    share = labels.filter(usable).agg(F.avg("toxic")).first()[0] or 0.0
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(int), min(max(share, 0.001), 0.999))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The score of each whole text, from 0 to 1. A null text is scored as an empty one."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.fromiter(model.scores(in_groups(texts)), float, len(texts)))

    return of(text)


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more. Columns stay as they are."""
    model = fit_toxicity(documents, labels)
    packed = documents.select(F.struct(*documents.columns).alias("document"), toxicity_score(F.col("text"), model).alias("score"))
    return packed.filter(F.col("score") < threshold).select("document.*")
