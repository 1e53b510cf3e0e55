"""Corpus operators on small made-up texts, against brute force, exact round trips or planted cases."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from touchline.llm import byte_pairs
from touchline.llm.contamination import contamination, is_contaminated
from touchline.llm.language_model import HEAD, discounts, score_texts
from touchline.llm.line_templates import drop_boilerplate
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.order_fingerprints import compare_with_edited
from touchline.llm.quality import score_quality, train_quality
from touchline.llm.repeated_passages import repeated_passages
from touchline.llm.toxicity import score_toxicity, train_toxicity
from touchline.llm.url_templates import judge_urls, matching_rule, url_parts

SCHEMA = "doc_id long, text string, count long, n long, item string"  # the last three clash with inner names


def prose(seed: int, words: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(2, 6))) for _ in range(words)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1, "x") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "two words", "x" * 5000, "same same same", "same same same", "ü漢字 🎉 \x1c mixed"]


@pytest.fixture(scope="module")
def copies():
    """A text, edited copies of it, exact copies, texts of their own and odd rows."""
    base = prose(1, 120)
    edited = [[*base[:i], "edit", *base[i + 1 :]] for i in range(0, 120, 12)]
    far = [w if i % 9 else "far" for i, w in enumerate(base)]
    return [*(" ".join(x) for x in (base, *edited, far, base, prose(2, 80), prose(3, 80))), *ODD]


def test_near_duplicates_match_brute_force(spark, copies):
    sets = []
    for t in copies:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table(spark, copies), 3, 85).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [60, 85])
def test_links_in_crowded_groups_match_brute_force(spark, percent):
    """Excerpts and extensions of one passage, in which some share a second passage, link with one another too."""
    r, passage, line = random.Random(5), prose(70, 60), prose(71, 12)
    texts = [passage, *(passage[: r.randint(30, 60)] for _ in range(20))]
    texts += [[*passage, *(line if i % 2 else []), *prose(72 + i // 4, 30), *prose(90 + i, r.randint(0, 12))] for i in range(40)]
    sets = [{tuple(t[i : i + 3]) for i in range(len(t) - 2)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {x.doc_id: x.component_id for x in near_duplicates(table(spark, [" ".join(t) for t in texts]), 3, percent).collect()}
    assert got == dict(enumerate(group))


def test_contamination_finds_exact_passages_only(spark):
    item, short = prose(7, 30), ["tiny", "item"]
    texts = [" ".join([*prose(8, 50), *item[5:20], *prose(9, 50)]), " ".join([*item[:12], "gap", *item[12:20]]),
             "A tiny, ITEM here", " ".join([*item, *item]), *ODD]
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination(table(spark, texts), items).withColumn("bad", is_contaminated()).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].item_ids, found[i].bad) for i in range(4)] == [
        (115, 15, ["1"], True), (21, 0, [], False), (4, 2, ["2"], True), (60, 60, ["1"], True)]
    assert len(found) == len(texts) and found[4].n_words == 0 and not found[4].bad


def test_byte_pairs_encode_like_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pairs = byte_pairs.load(path)
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})
    r = random.Random(4)
    texts = [*ODD, "na" * 3000, "=" * 999, *("".join(r.choice("abcinostr é'9\n") for _ in range(r.randint(1, 300))) for _ in range(200))]
    for row in byte_pairs.encode_documents(table(spark, texts), path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == known.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_language_model_counts_match_brute_force(spark):
    texts = ["a b a b a c", "b a b", "a d d", "Zeta unseen a", None]
    rows = {r.doc_id: r for r in score_texts(table(spark, texts), "doc_id < 3").collect()}
    counts = Counter(w for t in texts[:3] for w in [*t.split(), None])
    total, kinds = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), None]
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert rows[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
    usual, unusual = score_texts(table(spark, [*texts[:3], "a b a b", "b b a a"]), "doc_id < 3").where("doc_id > 2").orderBy("doc_id").collect()
    assert usual.base_score == pytest.approx(unusual.base_score) and usual.score > unusual.score


@pytest.mark.parametrize("head_words", [0, 6, HEAD])
def test_language_model_scores_match_brute_force(spark, head_words):
    r = random.Random(5)
    texts = [" ".join(r.choices("abcdefghijklmnopqrst", [1 / (i + 1) for i in range(20)], k=r.randint(0, 30))) for _ in range(40)]
    texts += ["a b new c", "t s r q p", None]
    sentences = [["<start>", *(t or "").split(), "<end>"] for t in texts]
    learned = sentences[:30]
    words = Counter(w for s in learned for w in s[1:])
    pairs = Counter(p for s in learned for p in zip(s, s[1:]))
    total, word_factor, pair_factor = sum(words.values()), discounts(Counter(words.values())), discounts(Counter(pairs.values()))
    share = {w: word_factor[min(n, 6)] * n / total for w, n in words.items()}
    unseen = (1 - sum(share.values()) or 1) / (len(words) + 1)
    followers = {}
    for (first, second), n in pairs.items():
        followers.setdefault(first, {})[second] = n

    def log_probability(first, second):
        seen = followers.get(first, {})
        times = sum(seen.values())
        if second in seen:
            return math.log10(pair_factor[min(seen[second], 6)] * seen[second] / times)
        free = 1 - sum(pair_factor[min(n, 6)] * n for n in seen.values()) / times if seen else 1
        return math.log10(free / (1 - sum(share[w] for w in seen)) * share.get(second, unseen))

    rows = score_texts(table(spark, texts), "doc_id < 30", head_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        s = sentences[row.doc_id]
        assert row.score == pytest.approx(sum(map(log_probability, s, s[1:])), abs=1e-6)
        assert row.n_known == sum(w in words for w in s[1:])


def test_repeated_passages_cover_planted_ones(spark):
    passage, longer = prose(20, 60), prose(21, 300)
    texts = [" ".join([*prose(30 + i, 90), *passage, *prose(40 + i, 70)]) for i in range(3)]
    texts += [" ".join([*prose(50, 40), *longer]), " ".join([*longer, *prose(51, 30)]), " ".join([*prose(52, 90), *passage[:30]]), *ODD]
    found = sorted((r.doc_id, r.first_word, r.n_words) for r in repeated_passages(table(spark, texts)).collect())
    assert found == [(0, 90, 60), (1, 90, 60), (2, 90, 60), (3, 40, 300), (4, 0, 300)]


def test_repeated_passages_match_brute_force_where_others_share_a_part(spark):
    texts = []
    for i in range(6):
        passage = prose(1000 + i, 60)
        texts += [[*prose(1100 + 50 * i + j, 30), *passage[0 if j < 2 else 15 :], *prose(1500 + 50 * i + j, 30)] for j in range(32)]
    texts += [[*texts[0][20:90], *texts[0][20:90]], [*texts[40][:75], *texts[80][30:90]]]
    places = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - 49):
            places.setdefault(tuple(t[at : at + 50]), []).append((i, at))
    covered = {(i, at + k) for found in places.values() if len({i for i, _ in found}) > 1 for i, at in found for k in range(50)}
    got = [(r.doc_id, r.first_word + k) for r in repeated_passages(table(spark, [" ".join(t) for t in texts])).collect() for k in range(r.n_words)]
    assert len(covered) >= 12 * 60 and sorted(got) == sorted(covered)


def test_repeated_passages_shuffle_their_windows_once(spark):
    text = " ".join(prose(5, 80))
    plan = repeated_passages(table(spark, [text, text]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(window") == 1


def test_boilerplate_goes_and_copied_documents_stay(spark):
    own = [[" ".join(prose(100 + 10 * i + j, 9)) for j in range(3)] for i in range(8)]
    texts = ["\n".join([*lines, f"Page {i} of 99"]) for i, lines in enumerate(own)]
    copied = "\n".join(" ".join(prose(900 + j, 9)) for j in range(4))
    texts += [copied] * 12 + ODD
    kept = {r.doc_id: r for r in drop_boilerplate(table(spark, texts)).collect()}
    assert [kept[i].text for i in range(8)] == ["\n".join(lines) for lines in own]
    assert [kept[i].text for i in range(8, len(texts))] == texts[8:]


def test_boilerplate_blocks_go_whole(spark):
    own = [[" ".join(prose(100 + 10 * i + j, 9)) for j in range(3)] for i in range(8)]
    head, foot = ([" ".join(prose(seed + j, 8)) for j in range(4)] for seed in (700, 710))
    texts = ["\n".join([*head, "", *lines, "", foot[0], "", *foot[1:]]) for lines in own]
    kept = [r.text for r in drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert [t.split() for t in kept] == [" ".join(lines).split() for lines in own]


def test_copies_do_not_protect_boilerplate(spark):
    own = [" ".join(prose(100 + i, 30)) for i in range(9)]
    line = " ".join(prose(700, 8))
    texts = [f"{t}\n{line}" for t in [*own, *[own[0]] * 60]]
    kept = [r.text for r in drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()]
    assert kept == [*own, *[own[0]] * 60]


def test_edited_copies_keep_their_text(spark):
    lines = [prose(800 + j, 12) for j in range(12)]
    texts = []
    for i in range(40):
        edited = [list(line) for line in lines]
        edited[i % 12][i % 11] = f"edit{'abcdefgh'[i % 8]}"
        texts.append("\n".join(map(" ".join, edited)))
    assert [r.text for r in drop_boilerplate(table(spark, texts)).orderBy("doc_id").collect()] == texts


def test_fingerprints_follow_edits_and_order(spark):
    words = prose(60, 200)
    texts = [" ".join(words), " ".join(words), " ".join(reversed(words)), *ODD]
    rows = {r.doc_id: r for r in compare_with_edited(table(spark, texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[1].near_next == 1 and rows[2].near_next < 0.1 and rows[2].near_edited > 0
    assert rows[0].n_chars == len(texts[0]) and rows[3].n_chars == 0


def test_classifiers_learn_made_up_labels(spark):
    """Insults and shouting are made up for the test."""
    good = [" ".join(prose(i, 60)) for i in range(80)]
    toxic = [f"{' '.join(prose(200 + i, 50))} blargface {' '.join(prose(300 + i, 9))}" for i in range(80)]
    loud = [" ".join(w.upper() + "!!" for w in prose(400 + i, 60)) for i in range(80)]
    half = lambda xs, ys: (pd.Series([*xs[:60], *ys[:60]]), pd.Series([0] * 60 + [1] * 60))
    rows = score_toxicity(table(spark, [*good[60:], *toxic[60:], *ODD]), train_toxicity(*half(good, toxic))).orderBy("doc_id").collect()
    assert all((r.score >= 0.5) == (r.doc_id >= 20) for r in rows[:40])
    assert all(0 <= r.score <= 1 for r in rows)
    rows = score_quality(table(spark, [*loud[60:], *good[60:], *ODD]), train_quality(*half(loud, good), epochs=20)).orderBy("doc_id").collect()
    assert sum((r.score >= 0.7) == (r.doc_id >= 20) for r in rows[:40]) >= 38
    assert all(0 <= r.score <= 1 for r in rows)


def test_urls_are_split_ruled_and_judged(spark):
    urls = ["http://WWW.Example.com/en/a?x=1", "https://a.net/es/1#t", "https://b.org", None, "no scheme", "x://H/p://q", *(f"http://s.org/bad/{i}" for i in range(9))]
    host, path = url_parts(F.col("url"))
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string").select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), ["com/", "example.com/en/", "net/es/"]))
    judged = {r.page_id: r for r in judge_urls(rows.withColumn("good", F.when(F.col("page_id").between(6, 12), False))).collect()}
    assert [(judged[i].host, judged[i].path, judged[i].rule) for i in range(6)] == [
        ("www.example.com", "/en/a", "example.com/en/"), ("a.net", "/es/1", "net/es/"), ("b.org", "", None), ("", "", None), ("", "", None), ("h", "/p://q", None)]
    assert judged[14].purity < 0.5 <= judged[2].purity and len(judged) == len(urls)


@pytest.mark.parametrize("times", [1, 20])
def test_a_blocked_branch_leaves_the_others_alone(spark, times):
    """Two branches alike without labels and a small one with bad urls, in a small and a large table."""
    branches = ["en"] * 11 + ["de"] * 11 + ["es"] * 2
    rows = [(f"/{b}/{i}", False if b == "es" else None) for i, b in enumerate(branches * times)]
    judged = judge_urls(spark.createDataFrame([("a.net", *r) for r in rows], "host string, path string, good boolean")).collect()
    assert len(judged) == len(rows) and all((r.purity < 0.5) == r.path.startswith("/es/") for r in judged)


def test_empty_tables_give_empty_results(spark):
    none = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), contamination(none, items), drop_boilerplate(none), repeated_passages(none),
                   compare_with_edited(none), score_texts(none, "true")):
        assert result.count() == 0
