"""Benchmark matches, phrases and conversation trees on made-up texts, against plain Python versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import conversation_trie, decontamination, phrases
from ledgerloom.llm.double_array import DoubleArray

ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return (text or "").encode().lower().decode()


def _text(rng, n, letters="abcde"):
    return "".join(rng.choice(letters).upper() if rng.random() < 0.1 else rng.choice(letters) + rng.choice([" ", " ", "-", ", ", "\n"])
                   for _ in range(n))


@pytest.mark.parametrize("block_words", [10_000, 150])
def test_benchmark_matches_are_those_of_every_window(spark, block_words):
    rng = random.Random(1)
    # Few letters, so that windows recur by chance; the texts are made up.
    items = [(i, _text(rng, rng.choice([3, 14, 30]))) for i in range(20)]
    items += [(20, None), (21, " .,"), (3, items[4][1]), (None, "q q q"), (22, "Été 2 Été"), (22, "x")]
    docs = [(i, _text(rng, rng.choice([0, 5, 200, 600])), "x") for i in range(60)]
    docs += [(60, None, "x"), (61, "a q Q, q été2 ÉtÉ x", "x"), (61, items[1][1] * 2, "x"), (62, "Été/2\x00Été", "x")]
    want = Counter()
    for doc_id, text, _ in docs:
        words, hit, named = ITEM_WORD.findall(_lower(text)), set(), set()
        for item_id, item in items:
            own = ITEM_WORD.findall(_lower(item))
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    named |= {str(item_id)} - {"None"}
        want[doc_id, len(words), len(hit), tuple(sorted(named))] += 1
    found = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string, items string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), block_words=block_words)
    got = found.select("*", decontamination.count_hits(found.hits).alias("n_hit")).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want


def test_benchmark_text_is_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before all this stood here, {item.upper()}! And after it the text goes on."), (2, f"see {item}"),
                                  (3, None), (4, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r.doc_id: r.text for r in decontamination.remove_benchmark_text(docs, items).collect()}
    assert left == {1: "Before all this stood here, ! And after it the text goes on.", 3: None, 4: "clean"}
    assert decontamination.find_benchmark_text(docs.limit(0), items).count() == 0
    assert decontamination.find_benchmark_text(docs, items.limit(0)).where("n_words > 0 AND size(hits) = 0").count() == 3


def test_trie_knows_its_phrases_and_no_others():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 700, 20_000).astype(np.int32)
    words[rng.random(len(words)) < 0.05] = -1
    pairs = {tuple(p) for p in np.stack([words[:-1], words[1:]], axis=1)[::3].tolist() if min(p) >= 0}
    table = np.array(sorted(pairs), np.int32)
    trie = DoubleArray(table)
    *_, (at, states) = trie.walk(words, 2)
    assert [tuple(table[p]) for p in trie.phrase[states]] == [(words[i], words[i + 1]) for i in at]
    assert at.tolist() == [i for i in range(len(words) - 1) if (words[i], words[i + 1]) in pairs]


def _plain_collocations(docs, min_count, top):
    total, f = Counter(), defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                f[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, own in f.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        gone = {p[i:i + n] for p, a in known.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= 80 * known[p[i:i + n]]}
        scored = []
        for p, a in known.items():
            if p not in gone:
                score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("block_phrases", [2_000_000, 40])
def test_phrases_match_a_plain_count(spark, block_phrases):
    rng = random.Random(3)
    words = ["la", "La", "de", "été", "x\x1cy", "b-c", "d", "e", "f", "gg"] + [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(len(words))]
    sep = [" "] * 12 + ["  ", "\t", ", ", ". ", "\n", "\x0b", "!"]
    docs = [(rng.choice(["en", "fr", None]), "".join(w + rng.choice(sep) for w in rng.choices(words, weights, k=rng.randint(0, 200))))
            for _ in range(600)]
    docs += [("en", "new york city hall " * 40), ("en", None), ("de", ""), (None, "a,b")]
    table = spark.createDataFrame([(l, t, "x", 1) for l, t in docs], "lang string, text string, word string, n int").repartition(3)
    got = sorted(tuple(r) for r in phrases.collocations(table, top=50, block_phrases=block_phrases).collect())
    want = _plain_collocations(docs, 30, 50)
    assert len(want) > 60 and got == want


def test_no_documents_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b c")], "lang string, text string")).count() == 0


def _plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = (0, 0) if children[path] else (1, 0)
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved + (len(members[path]) - 1) * (len(path[-1][1].split()) if path else 0)

    return Counter(
        (min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children[path]), *below(path),
         hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest())
        for path, own in members.items())


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_conversation_tree_matches_a_plain_one(spark, coalesce):
    # Without coalescing the few paths are spread over several tasks, and nodes between them are joined.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    rng = random.Random(4)
    # Made-up chat turns, few of them, so that conversations share beginnings.
    say = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hello there", "yes", "no  no no", "", None]))
    talks = {i: [say() for _ in range(rng.choice([1, 2, 2, 3, 12]))] for i in range(3, 400)}
    talks[1000] = talks[7][:1]
    talks |= {i: talks[7] for i in range(2000, 3200)}
    rows = [(i, None if n == 0 else n, role, text, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string").repartition(5)
    want = {i: tuple((r or "", t or "") for r, t in talk) for i, talk in talks.items()} | {5000: ()}
    also = spark.createDataFrame([(5000,), (3,)], "conv_id long")
    assert Counter(tuple(r) for r in conversation_trie.prefix_trie(turns, also).collect()) == _plain_trie(want)
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_phrase_counts_come_in_no_more_parts_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    parts = phrases.one_part_a_core(spark.range(0, 1000, 1, 5 * cores)).select(F.spark_partition_id().alias("part"))
    assert parts.distinct().count() == cores
