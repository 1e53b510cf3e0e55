"""Log-probabilities of texts under a Katz back-off model of words and word pairs.

A pair seen in training has its share of the first word's occurrences, discounted by Good-Turing
estimates.  The mass that this frees goes to the pairs not seen, in proportion to the probability of
the second word, with a weight per first word that makes all probabilities add up to one.

Counts of all words and of all pairs are gathered by Spark over the training texts.  The score of a
text is a sum of terms, each looked up by one key: a word's own probability, its weight as a context,
and what a seen pair gains over an unseen one.  Terms of the ``HEAD`` most frequent words and of the
most frequent pairs are sent to every task, which bounds what is sent and keeps frequent keys out of
shuffles; all other words and pairs find their terms by a join.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.words import blocks, mix
from touchline.sources.catalog import checkpoint_root

HEAD = 1 << 19
FREQUENT_PAIRS = 1 << 20
START = HEAD  # the context of a text's first word
NONE = HEAD + 1  # the place in the head's arrays of any word outside it
END = np.uint64(0x5851F42D4C957F2D)  # the hash that stands for the end of a text
_WORD = np.uint64(1 << 63)  # keys of words are negative, those of pairs are not
_RARE_PAIR = np.uint64(1 << 62)  # set in the keys of pairs that are not within the head


def discounts(having: dict[int, int], most: int = 5) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``most``; larger counts are trusted.  ``having[r]``: how many have count r."""
    out = np.ones(most + 2)
    cut = (most + 1) * having.get(most + 1, 0) / max(having.get(1, 0), 1)
    for r in range(1, most + 1):
        raw = (r + 1) * having.get(r + 1, 0) / (r * max(having.get(r, 0), 1))
        factor = (raw - cut) / (1 - cut) if cut < 1 else 0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r  # too few counts for an estimate
    return out


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a batch, an end after every text, and the offsets of its texts."""
    words, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(texts):
        words.append(np.insert(block.hashes, block.offsets[1:], END))
        lengths.append(np.diff(block.offsets) + 1)
    return np.concatenate(words) | _WORD, np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)


@dataclass
class Head:
    """The most frequent words, sorted by hash; a word's place in this order is its number."""

    words: np.ndarray
    counts: np.ndarray

    def numbers(self, tokens: np.ndarray) -> np.ndarray:
        """The number of each word of the head, and the (negative) hash of any other word."""
        if not len(self.words):
            return tokens.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, tokens.view(np.int64))


def _contexts(numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The word before each token, or ``START``."""
    before = np.roll(numbers, 1)
    before[offsets[:-1]] = START
    return before


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One key per pair: exact within the head, a hash of 62 bits for others."""
    hashed = mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.view(np.uint64))
    return np.where((first < 0) | (second < 0), (hashed >> np.uint64(2) | _RARE_PAIR).view(np.int64), first << 20 | second)


def _slots(numbers: np.ndarray) -> np.ndarray:
    return np.where(numbers < 0, NONE, numbers)


def _word_counts(docs: DataFrame) -> DataFrame:
    """(key, n) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(_tokens(batch.column("text"))[0].view(np.int64), return_counts=True)
            yield pa.record_batch({"key": keys, "n": n})

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _pair_counts(docs: DataFrame, head: Broadcast, rare: bool) -> DataFrame:
    """(key, n) of the pairs within the head, or (first, second, n) of all others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, offsets = _tokens(batch.column("text"))
            second = head.value.numbers(tokens)
            first = _contexts(second, offsets)
            wanted = ((first < 0) | (second < 0)) == rare
            first, second = first[wanted], second[wanted]
            keys, at, n = np.unique(_pair_keys(first, second), return_index=True, return_counts=True)
            yield pa.record_batch({"first": first[at], "second": second[at], "n": n} if rare else {"key": keys, "n": n})

    by = ["first", "second"] if rare else ["key"]
    return docs.select("text").mapInArrow(count, ", ".join(f"{c} long" for c in [*by, "n"])).groupBy(*by).agg(F.sum("n").alias("n"))


def _counts_of_counts(table: DataFrame) -> dict[int, int]:
    return {r["n"]: r["count"] for r in table.where("n <= 6").groupBy("n").count().collect()}


def _discounted(factors: np.ndarray) -> Column:
    """The column ``n`` times the factor for counts of its size."""
    return F.element_at(F.array(*(F.lit(float(x)) for x in factors)), (F.least(F.col("n"), F.lit(6)) + 1).cast("int")) * F.col("n")


def _most_frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows of largest ``n``, at most ``most`` of them, cut where ``n`` grows by an eighth of a doubling."""
    level = F.floor(F.log2("n") * 8)
    held, least = 0, None
    for row in table.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return table.where(level >= least) if least is not None else table.limit(0)


def score_texts(docs: DataFrame, learned: str, head_words: int = HEAD) -> DataFrame:
    """Score every text by a model of those texts for which the SQL condition ``learned`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under add-one word counts) and score (that of the back-off model).
    Reads ``doc_id`` (unique), ``text`` and what the condition names.  A null text counts as empty
    and has its end only.  Without training texts nothing is known and all scores come from the
    mass of unseen words.  Rows without doc_id are left out.  ``head_words`` (at most ``HEAD``) sets
    how many words are sent to every task; it does not change the scores.
    """
    context = docs.sparkSession.sparkContext
    folder = f"{checkpoint_root(docs.sparkSession)}/language-model-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.expr(learned).alias("learned"))
    training = texts.where("learned")
    words = stored(_word_counts(training), "words")
    total, kinds = (int(x or 0) for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    top = _most_frequent(words, head_words).toArrow()
    keys = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    head = Head(keys[order], top["n"].to_numpy()[order])
    shared = context.broadcast(head)

    having = _counts_of_counts(words)
    word_factor = discounts(having)
    seen_mass = sum(r * having.get(r, 0) * (1 - word_factor[r]) for r in range(1, 6)) / max(total, 1)
    unseen = (seen_mass or 1.0) / (kinds + 1)  # as many words are unseen as seen, and one more
    word_log, base_log = np.zeros(HEAD + 2), np.zeros(HEAD + 2)
    word_log[: len(head.counts)] = np.log10(word_factor[np.minimum(head.counts, 6)] * head.counts / max(total, 1))
    base_log[: len(head.counts)] = np.log10((head.counts + 1) / (total + kinds + 1))

    # Pairs within the head, and all others with the probability of their second word.
    pairs = stored(_pair_counts(training, shared, rare=False), "pairs")
    rare = _pair_counts(training, shared, rare=True)

    def of_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("second_log", pa.array(word_log[batch.column("second").to_numpy()]))

    rare_schema = "first long, second long, n long, second_log double"
    own_log = F.log10(_discounted(word_factor) / max(total, 1))
    rare = stored(rare, "rare_counts")
    rare = stored(rare.where("second >= 0").mapInArrow(of_head, rare_schema).unionByName(
        rare.where("second < 0").join(words.select(F.col("key").alias("second"), own_log.alias("second_log")), "second")), "rare_pairs")
    having, more = _counts_of_counts(pairs), _counts_of_counts(rare)
    pair_factor = discounts({r: having.get(r, 0) + more.get(r, 0) for r in range(1, 7)})

    # Per context: its occurrences, what its seen pairs keep of them, and the mass that they cover of all words.
    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n = batch.column("key").to_numpy(), batch.column("n").to_numpy()
            first, at = np.unique(key >> 20, return_inverse=True)
            total_of = lambda x: np.bincount(at, x, len(first))
            yield pa.record_batch({
                "first": first, "times": total_of(n), "kept": total_of(pair_factor[np.minimum(n, 6)] * n), "covered": total_of(10 ** word_log[key & 0xFFFFF])})

    sums = [F.sum(c).alias(c) for c in ("times", "kept", "covered")]
    of_rare = rare.select(
        "first", F.col("n").cast("double").alias("times"), _discounted(pair_factor).alias("kept"), F.pow(F.lit(10.0), "second_log").alias("covered"))
    free = lambda part: F.greatest(1 - part, F.lit(1e-12))
    weight_of = F.log10(free(F.col("kept") / F.col("times")) / free(F.col("covered")))
    given = pairs.mapInArrow(covered, "first long, times double, kept double, covered double").unionByName(
        of_rare.where("first >= 0")).groupBy("first").agg(*sums).select("first", "times", weight_of.alias("weight")).toArrow()  # one row per word of the head at most
    weight, times = np.zeros(HEAD + 2), np.ones(HEAD + 2)
    weight[given["first"].to_numpy()], times[given["first"].to_numpy()] = given["weight"].to_numpy(), given["times"].to_numpy()
    rare_contexts = of_rare.where("first < 0").groupBy("first").agg(*sums).select("first", "times", weight_of.alias("weight"))
    rare_contexts = stored(rare_contexts, "rare_contexts")

    def gain(key: np.ndarray, n: np.ndarray, weight: np.ndarray, times: np.ndarray, word_log: np.ndarray) -> np.ndarray:
        """What a seen pair within the head adds to the score of its second word as an unseen one."""
        return np.log10(pair_factor[np.minimum(n, 6)] * n / times[key >> 20]) - weight[key >> 20] - word_log[key & 0xFFFFF]

    def rare_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, n, second_log, own_times, own_weight = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            inside, at = first >= 0, _slots(first)
            share = pair_factor[np.minimum(n, 6)] * n / np.where(inside, times[at], own_times)
            term = np.log10(share) - np.where(inside, weight[at], own_weight) - second_log
            yield pa.record_batch({"key": _pair_keys(first, second), "n": n, "term": term})

    columns = ["first", "second", "n", "second_log", "times", "weight"]
    scored_rare = rare.where("first < 0").join(rare_contexts, "first").select(columns).unionByName(
        rare.where("first >= 0").withColumns({"times": F.lit(1.0), "weight": F.lit(0.0)})).mapInArrow(rare_gains, "key long, n long, term double")
    often = _most_frequent(pairs, FREQUENT_PAIRS).toArrow().sort_by("key")
    often_keys = often["key"].to_numpy()
    model = context.broadcast((weight, times, word_log, base_log, often_keys, gain(often_keys, often["n"].to_numpy(), weight, times, word_log)))

    def parts(batches: Iterator[pa.RecordBatch], rest: bool) -> Iterator[pa.RecordBatch]:
        """Per text the score of all that the task knows, or the keys of the rest."""
        weight, _, word_log, base_log, pair_keys, pair_gains = model.value
        for batch in batches:
            tokens, offsets = _tokens(batch.column("text"))
            ids, numbers = batch.column("doc_id").to_numpy(), shared.value.numbers(tokens)
            before = _contexts(numbers, offsets)
            pair = _pair_keys(before, numbers)
            at = np.minimum(np.searchsorted(pair_keys, pair), max(len(pair_keys) - 1, 0))
            here = pair_keys[at] == pair if len(pair_keys) else np.zeros(len(pair), bool)
            known = numbers >= 0
            if rest:
                owner = np.repeat(ids, np.diff(offsets))
                yield pa.record_batch({
                    "doc_id": np.concatenate([owner[~known], owner[~here]]), "key": np.concatenate([numbers[~known], pair[~here]])})
                continue
            score = weight[_slots(before)] + word_log[_slots(numbers)]
            if len(pair_keys):
                score += np.where(here, pair_gains[at], 0)
            add = lambda x: np.add.reduceat(x, offsets[:-1]) if len(offsets) > 1 else np.zeros(0)
            yield pa.record_batch({
                "doc_id": ids, "n_tokens": np.diff(offsets), "n_known": add(known.astype(np.int64)).astype(np.int64),
                "base": add(base_log[_slots(numbers)]), "score": add(score)})

    own = texts.select("doc_id", "text").mapInArrow(
        lambda b: parts(b, False), "doc_id long, n_tokens long, n_known long, base double, score double")
    rest = texts.select("doc_id", "text").mapInArrow(lambda b: parts(b, True), "doc_id long, key long")

    # A word outside the head brings its own probability and its weight as the context of the next word.
    # The term of a pair within the head follows from its count, so only that is shuffled.
    word_facts = words.join(rare_contexts, F.col("key") == F.col("first"), "left").select(
        "key", "n", (own_log + F.coalesce("weight", F.lit(0.0))).alias("term"))
    facts = word_facts.unionByName(scored_rare).unionByName(pairs.withColumn("term", F.lit(None).cast("double")))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, times, word_log = model.value[:3]
        for batch in batches:
            ids, key, n, term = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            word, inside = key < 0, (key >= 0) & (key < int(_RARE_PAIR))
            score = np.where(word & (n == 0), math.log10(unseen), term)
            score[inside] = gain(key[inside], n[inside], weight, times, word_log)
            base = np.where(word, np.log10((n + 1) / (total + kinds + 1)), 0)
            yield pa.record_batch({"doc_id": ids, "more_known": (word & (n > 0)).astype(np.int64), "more_base": base, "more_score": score})

    found = rest.join(facts, "key", "left").where("key < 0 or n is not null").select(
        "doc_id", "key", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("term", F.lit(0.0)).alias("term")).mapInArrow(
            terms, "doc_id long, more_known long, more_base double, more_score double").groupBy("doc_id").agg(
                *(F.sum(c).alias(c) for c in ("more_known", "more_base", "more_score")))
    return own.join(found, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
