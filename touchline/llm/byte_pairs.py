"""Byte-level BPE as a reduction over a tree of halves.

An encoding is right exactly when every two neighbouring tokens, encoded together, stay as they are.
Encodings of adjacent byte strings can therefore be joined: where the two tokens at the seam do not
stay as they are, a window around the seam is encoded again and grows until its outer tokens and
their neighbours do.  ``encode_piece`` halves a byte string, encodes the halves and joins them;
decoding concatenates the tokens' bytes.  A very long string without a break so costs little more
per byte than a short one.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, letters, digits and other signs with the space before them, and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_BYTES = 24
#: Pieces of text whose tokens a process remembers, in each of two generations.
KEPT_PIECES = 200_000


class Pieces(dict):
    """Token ids by piece of text; a piece that is not known is encoded when it is looked up.

    Remembers two generations of KEPT_PIECES pieces each, and no piece of over 64 characters.
    """

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


class BytePairs:
    """Encoder and decoder for a vocabulary of byte strings, merged in the order of their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.split = regex.compile(SPLIT)
        self.pieces = Pieces(self._encode_text_piece)
        self.stays = lru_cache(1 << 16)(self._stays)

    def _merge(self, data: bytes) -> list[int]:
        """Encode a short byte string: merge the neighbours of lowest rank until none can be merged."""
        ranks, parts = self.ranks, [data[i : i + 1] for i in range(len(data))]
        costs = [ranks.get(data[i : i + 2], len(ranks)) for i in range(len(data) - 1)]
        while costs and (best := min(costs)) < len(ranks):
            if len(costs) > 40 and costs.count(best) > 8:  # the same pair again and again: merge it everywhere in one pass
                pair, merged, i = self.bytes_of[best], [], 0
                while i < len(parts):
                    both = i < len(costs) and costs[i] == best
                    merged.append(pair if both else parts[i])
                    i += 1 + both
                parts = merged
                costs = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
                continue
            i = costs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i < len(costs):
                costs[i] = ranks.get(parts[i] + parts[i + 1], len(ranks))
            if i:
                costs[i - 1] = ranks.get(parts[i - 1] + parts[i], len(ranks))
        return [ranks[p] for p in parts]

    def _stays(self, left: int, right: int) -> bool:
        return self._merge(self.bytes_of[left] + self.bytes_of[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two adjacent byte strings from their own encodings."""
        if not left or not right or self.stays(left[-1], right[0]):
            return left + right
        reach = 1
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self._merge(self.decode(left[a:] + right[:b]))
            if (a == 0 or self.stays(left[a - 1], window[0])) and (b == len(right) or self.stays(window[-1], right[b])):
                return left[:a] + window + right[b:]
            reach *= 2

    def encode_piece(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        half = len(data) // 2
        return self.join(self.encode_piece(data[:half]), self.encode_piece(data[half:]))

    def _encode_text_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.ranks.get(data)
        return tuple(self.encode_piece(data)) if whole is None else (whole,)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; each match of the split pattern is encoded by itself."""
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(1)
def load(path: str) -> BytePairs:
    """Read a rank file: one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))})


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """All columns of ``docs``, ``token_ids`` and ``decoded``, the bytes the ids stand for (columns of these names are replaced).

    A null text counts as empty.  ``rank_file`` is read once in every Python process, so it must
    exist on all machines.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def code(texts: pa.Array) -> pa.Array:
        pairs, ids, ends, decoded = load(rank_file), array("i"), [0], []
        for text in texts:
            own = pairs.encode(text.as_py() or "")
            ids.extend(own)
            ends.append(len(ids))
            decoded.append(pairs.decode(own))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], ["token_ids", "decoded"])

    coded = docs.withColumn("_coded", code(F.col("text").cast("string")))
    return coded.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
