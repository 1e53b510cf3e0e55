"""Text quality from a small convolutional network over bytes, written in numpy.

Every byte becomes a few learned numbers.  Learned filters slide over the whole text, eight bytes
wide, and its largest response is kept in every 32 bytes.  An overlapping chunk of 512 bytes is
described by each filter's largest response and by how much the responses in it change, which
is little where a text repeats itself.  A hidden layer judges each chunk, and the mean of all chunks
gives the text's probability of being good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH, STRIDE, HALF_CHUNK = 8, 4, 256
DEPTH, FILTERS, HIDDEN = 6, 32, 16
POOL = 32 // STRIDE


@dataclass
class QualityModel:
    """Weights by name: bytes, filters, filter_bias, hidden, hidden_bias, out, out_bias."""

    weights: dict[str, np.ndarray]

    def responses(self, raw: np.ndarray) -> np.ndarray:
        """Filter responses at every fourth byte of a padded text."""
        w = self.weights
        windows = np.lib.stride_tricks.sliding_window_view(raw, WIDTH)[::STRIDE]
        return w["bytes"][windows].reshape(len(windows), -1) @ w["filters"] + w["filter_bias"]

    def judge(self, pooled: np.ndarray) -> np.ndarray:
        """Log-odds of chunks from their description."""
        w = self.weights
        return np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0) @ w["out"] + w["out_bias"]

    def probability(self, text: bytes) -> float:
        halves, most = chunks(text), []
        for i in range(0, len(halves), 1024):  # long texts go through in pieces of 256 kB
            after = halves[i + 1024 : i + 1025].ravel()[: WIDTH - STRIDE]
            raw = np.concatenate([halves[i : i + 1024].ravel(), after, np.zeros(WIDTH - STRIDE - len(after), np.uint8)])
            most.append(self.responses(raw).reshape(-1, HALF_CHUNK // 32, POOL, FILTERS).max(axis=2))
        most = np.concatenate(most)
        return float(1 / (1 + np.exp(-np.clip(self.judge(describe(np.concatenate([most[:-1], most[1:]], axis=1))).mean(), -30, 30))))


def describe(most: np.ndarray) -> np.ndarray:
    """Largest response of each filter in a chunk, and the least, median and mean change from one 32 bytes to the next."""
    change = np.sort(np.abs(np.diff(most, axis=1)).mean(axis=2), axis=1)
    return np.concatenate([np.maximum(most.max(axis=1), 0), change[:, :1], change[:, 7:8], change.mean(axis=1, keepdims=True)], axis=1)


def chunks(text: bytes) -> np.ndarray:
    """A text as two or more rows of 256 bytes, filled up with zeros; two neighbouring rows make a chunk."""
    return np.frombuffer(text.ljust(max(2, -(-len(text) // HALF_CHUNK)) * HALF_CHUNK, b"\0"), np.uint8).reshape(-1, HALF_CHUNK)


def train_quality(texts: pd.Series, good: pd.Series, epochs: int = 10, per_text: int = 4, rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Fit the network to up to ``per_text`` random chunks of each text, with Adam.

    Without texts every probability is about one half.
    """
    rng = np.random.default_rng(seed)
    shapes = {"bytes": (256, DEPTH), "filters": (WIDTH * DEPTH, FILTERS), "filter_bias": (FILTERS,),
              "hidden": (FILTERS + 3, HIDDEN), "hidden_bias": (HIDDEN,), "out": (HIDDEN,), "out_bias": ()}
    w = {k: (rng.normal(0, 1 if k == "bytes" else (s[0] if s else 1) ** -0.5, s) * ("bias" not in k)).astype(np.float32) for k, s in shapes.items()}
    model = QualityModel(w)
    rows, labels = [], []
    for text, label in zip(texts, good):
        halves = chunks(text.encode())
        for at in rng.permutation(len(halves) - 1)[:per_text]:
            rows.append(np.pad(halves[at : at + 2].ravel(), (0, WIDTH - STRIDE)))
            labels.append(label)
    x, y = np.array(rows, np.uint8), np.array(labels, np.float32)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)) if len(x) else []:
            windows = np.lib.stride_tricks.sliding_window_view(x[at], WIDTH, axis=1)[:, ::STRIDE]
            seen = w["bytes"][windows].reshape(len(at), windows.shape[1], -1)
            answer = seen @ w["filters"] + w["filter_bias"]
            where = answer.argmax(axis=1)
            pooled = np.take_along_axis(answer, where[:, None], 1)[:, 0]
            active = describe(answer.reshape(len(at), -1, POOL, FILTERS).max(axis=2))
            inner = active @ w["hidden"] + w["hidden_bias"]
            odds = np.maximum(inner, 0) @ w["out"] + w["out_bias"]
            slope = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y[at]) / len(at)
            g = {"out": np.maximum(inner, 0).T @ slope, "out_bias": slope.sum()}
            back = np.outer(slope, w["out"]) * (inner > 0)
            g |= {"hidden": active.T @ back, "hidden_bias": back.sum(axis=0)}
            back = (back @ w["hidden"][:FILTERS].T) * (pooled > 0)  # the changes only train the hidden layer
            best = seen[np.arange(len(at))[:, None], where]  # the window that each filter answered most to
            g |= {"filters": np.einsum("nf,nfd->df", back, best), "filter_bias": back.sum(axis=0)}
            to_bytes = (back[:, :, None] * w["filters"].T[None]).reshape(-1, DEPTH)
            g["bytes"] = np.zeros_like(w["bytes"])
            np.add.at(g["bytes"], windows[np.arange(len(at))[:, None], where].reshape(-1), to_bytes)
            step += 1
            for k, (mean, square) in moments.items():
                mean += 0.1 * (g[k] - mean)
                square += 0.001 * (g[k] ** 2 - square)
                w[k] -= (rate * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability of good quality (replaces a column of that name).

    The whole text counts; null counts as empty, and an empty text is judged as a chunk of zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.probability((t.as_py() or "").encode()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.col("text").cast("string")))
