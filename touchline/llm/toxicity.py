"""Toxicity scores from two class-conditional Kneser-Ney models of the bytes inside words.

One model is trained on toxic texts, one on ordinary texts.  Both discount their own n-gram counts
and hand the freed mass to the same lower-order distribution, built from continuation counts over
both classes.  A rare expression that neither class has seen enough of is therefore judged by the
shared counts, and its two likelihoods are equal.

A word's evidence is its log-likelihood under the toxic model minus that under the ordinary one.  A
text is judged by its most toxic words, over their lengths, so that one insult counts in a long text as
well, and by sums over all its words, so that many mildly telling ones count together.  A logistic
function turns these into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import Block, blocks

ORDER = 6
DISCOUNT = 0.75
#: Sums over a text's words count only what a word's evidence has beyond these limits.
BEYOND = (1.0, 2.0)
FEATURES = 4 + len(BEYOND)


def _grams(block: Block, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the contexts and n-grams that end at each byte of the given words, and each one's word.

    A word begins after a space and ends with one; letters A-Z count as small ones.
    """
    lengths = block.ends[words] - block.starts[words] + 1
    owner = np.repeat(np.arange(len(words)), lengths)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    raw = np.frombuffer(block.data, np.uint8)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    at = np.repeat(block.starts[words], lengths) + inside
    value = np.where(inside == lengths[owner] - 1, 32, raw[np.minimum(at, len(raw) - 1)]).astype(np.uint64)
    context = np.zeros(len(owner), np.uint64)
    for back in range(1, ORDER):  # bytes before the word's start count as one space, then nothing
        before = np.where(inside >= back, np.roll(value, back), np.where(inside == back - 1, 32, 0)).astype(np.uint64)
        context |= before << np.uint64(8 * back)
    return context, context | value, owner


def _counts(grams: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(grams, return_inverse=True)
    return keys, np.bincount(at, weights, len(keys))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float = 0.0) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _shared(grams: np.ndarray, order: int) -> np.ndarray:
    """Lower-order probability of each n-gram's last byte, from continuation counts over both classes."""
    if order == 0:
        return np.full(len(grams), 1 / 256)
    keep = np.uint64((1 << 8 * order) - 1)
    longer = np.unique(grams & np.uint64((1 << 8 * (order + 1)) - 1)) & keep
    keys, n = _counts(longer, np.ones(len(longer)))
    contexts, total = _counts(keys & ~np.uint64(255), n)
    _, kinds = _counts(keys & ~np.uint64(255), np.ones(len(keys)))
    own = grams & keep
    whole = _find(contexts, total, own & ~np.uint64(255))
    freed = DISCOUNT * _find(contexts, kinds, own & ~np.uint64(255))
    return (np.maximum(_find(keys, n, own) - DISCOUNT, 0) + freed * _shared(grams, order - 1)) / whole


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the n-grams seen in training, of their contexts, and the final weights."""

    grams: np.ndarray
    ratios: np.ndarray
    contexts: np.ndarray
    freed: np.ndarray
    weights: np.ndarray
    recent: tuple[np.ndarray, np.ndarray] | None = None

    def _words(self, block: Block, words: np.ndarray) -> np.ndarray:
        """Evidence of the given words of a block."""
        context, gram, owner = _grams(block, words)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        seen = self.grams[at] == gram
        ratio = self.ratios[at]
        ratio[~seen] = _find(self.contexts, self.freed, context[~seen])
        return np.bincount(owner, ratio, len(words)) / np.maximum(np.bincount(owner, minlength=len(words)), 5)

    def evidence(self, block: Block) -> np.ndarray:
        """Per text, over its distinct words: the greatest and third greatest evidence for a word's length, sums, and the number."""
        out = np.zeros((len(block.texts), FEATURES))
        if not len(block.hashes) or not len(self.grams):
            return out
        if self.recent is None:  # words met before in this process, by the low bits of their hash
            self.recent = np.zeros(1 << 20, np.uint64), np.zeros(1 << 20)
        keys, values = self.recent
        slot = (block.hashes & np.uint64(len(keys) - 1)).astype(np.int64)
        each = values[slot]
        new = np.flatnonzero(keys[slot] != block.hashes)
        if len(new):
            _, first, same = np.unique(block.hashes[new], return_index=True, return_inverse=True)
            found = self._words(block, new[first])
            each[new] = found[same]
            keys[slot[new[first]]], values[slot[new[first]]] = block.hashes[new[first]], found
        lengths = np.maximum(block.ends - block.starts + 1, 5)
        for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
            if b > a:
                own = a + np.unique(block.hashes[a:b], return_index=True)[1]
                top, whole = np.sort(each[own])[::-1], each[own] * lengths[own]
                sums = [whole.sum(), *(np.maximum(whole - limit, 0).sum() for limit in BEYOND)]
                out[i] = top[0], top[2] if len(own) > 2 else 0, *(x / np.sqrt(len(own)) for x in sums), np.log(len(own))
        return out

    def probability(self, block: Block) -> np.ndarray:
        x = np.column_stack([self.evidence(block), np.ones(len(block.texts))])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _ratios(texts: list[pa.Array]) -> ToxicityModel:
    """Fit the two models to ordinary texts and toxic texts."""
    seen = []
    for part in texts:
        counted = [(np.zeros(0, np.uint64), np.zeros(0))]
        for block in blocks(part):
            # A word counts once per text, so that no long text outweighs the others.
            once = [a + np.unique(block.hashes[a:b], return_index=True)[1] for a, b in zip(block.offsets[:-1], block.offsets[1:])]
            _, gram, _ = _grams(block, np.concatenate(once))
            counted.append(_counts(gram, np.ones(len(gram))))
        seen.append(_counts(*(np.concatenate(x) for x in zip(*counted))))
    every = np.union1d(seen[0][0], seen[1][0])
    backoff = _shared(every, ORDER - 1)
    contexts = np.unique(every & ~np.uint64(255))
    log, freed = [], []
    for keys, n in seen:
        known, total = _counts(keys & ~np.uint64(255), n)
        _, kinds = _counts(keys & ~np.uint64(255), np.ones(len(keys)))
        rest = DISCOUNT * kinds / total
        own = every & ~np.uint64(255)
        whole = _find(known, total, own)
        kept = np.maximum(_find(keys, n, every) - DISCOUNT, 0) / np.maximum(whole, 1)
        log.append(np.log(kept + _find(known, rest, own, 1.0) * backoff))
        freed.append(np.log(_find(known, rest, contexts, 1.0)))
    return ToxicityModel(every, log[1] - log[0], contexts, freed[1] - freed[0], np.zeros(FEATURES + 1))


def train_toxicity(texts: pd.Series, toxic: pd.Series) -> ToxicityModel:
    """Fit the models to each half of the labelled texts and the logistic weights to the other, then refit the models on all.

    Without texts of both classes every text scores the share of toxic ones, one half if there are none.
    """
    toxic = toxic.to_numpy() == 1
    arrays = lambda keep: [pa.array(texts[keep & (toxic == c)], pa.string()) for c in (False, True)]
    half = np.zeros(len(texts), bool)
    for c in (False, True):
        half[np.flatnonzero(toxic == c)[::2]] = True
    weights = np.zeros(FEATURES + 1)
    if all(0 < toxic[part].sum() < part.sum() for part in (half, ~half)):
        x = np.concatenate([model.evidence(b) for part in (half, ~half) for model in [_ratios(arrays(~part))]
                            for b in blocks(pa.array(texts[part], pa.string()))])
        y = np.concatenate([toxic[half], toxic[~half]]).astype(float)
        middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
        x = np.column_stack([(x - middle) / spread, np.ones(len(x))])
        for _ in range(50):  # Newton's method with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), x.T @ (y - p) - 0.1 * weights)
        weights[:-1] /= spread
        weights[-1] -= weights[:-1] @ middle
    elif len(toxic):
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        weights[-1] = np.log(share / (1 - share))
    model = _ratios(arrays(np.full(len(texts), True)))
    model.weights, model.recent = weights, None
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that the text is toxic (replaces a column of that name).

    The whole text counts.  Null and blank texts have no evidence and score by the model's intercept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the labelled sample

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [shared.value.probability(block) for block in blocks(pa.array(texts, pa.string()))]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.withColumn("score", score(F.col("text").cast("string")))
