"""Corpus operators on small made-up texts, against plain Python versions of what they promise."""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken

from ledgerloom.llm import (
    byte_bpe, components, decision_list, exact_dedup, language_model, line_dedup, minimal_hash, mixing, passages,
    personal_data, quality_rules, simhash, toxicity,
)

SCHEMA = "doc_id long, text string, source string, digest string, count int"


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = _words(99, 60)
    texts = [None, "", " ", "one", "One", "ONE \u00c9", "one \u00e9", _words(1, 300), _words(1, 300), _words(2, 5000),
             f"{_words(3, 40)} {shared} {_words(4, 30)}", f"{shared} {_words(5, 80)}", f"{_words(6, 20)}\n{_words(7, 15)}",
             f"{_words(7, 15).upper()}\n{_words(8, 20)}\n{_words(7, 15)}", "a b c " * 100]
    # Columns that share names with those the operators use inside.
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(docs, rows, empty):
    fold = lambda t: (t or "").encode().lower()
    found = {r.doc_id: r for r in exact_dedup.find_duplicates(docs).collect()}
    for i, text, *_ in rows:
        same = [j for j, other, *_ in rows if fold(other) == fold(text)]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert bytes(found[i].digest) == hashlib.sha256(fold(text)).digest()
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns
    assert exact_dedup.find_duplicates(empty).count() == 0


def test_texts_known_from_earlier_documents_go(docs):
    found = {r.doc_id: r.kept for r in exact_dedup.find_duplicates(docs, earlier=docs.where("doc_id in (3, 9)")).collect()}
    assert [i for i in found if not found[i]] and not found[3] and not found[4] and not found[9]
    assert found[8] and not found[7]


def test_minimal_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    levels = minimal_hash.unpack(*minimal_hash.pack(minimal_hash.build(keys)))
    assert sorted(minimal_hash.slots(keys, levels)) == list(range(5000))


def test_token_ids_match_the_tokenizer_and_decode_to_the_text(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.decode_tokens(byte_bpe.encode_documents(docs, path), path).collect()}
    for i, text, *_ in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    for text in ("a \n" * 60_000, "x" + " " * 20_000 + "y", " " * 20_000, "\n" * 15_000 + "'s 12", "a" * 120_000):
        assert byte_bpe.encode_text(plain, text) == plain.encode_ordinary(text)
    assert len(byte_bpe.encode_text(plain, " " * 1_000_000 + "x")) > 0
    assert byte_bpe.encode_documents(empty, path).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint_text(t) for i, t, *_ in rows}
    reach = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3} for i in prints}
    for _ in prints:
        reach = {i: set().union(*(reach[j] for j in near)) for i, near in reach.items()}
    assert {i: r.component_id for i, r in got.items()} == {i: min(near) for i, near in reach.items()}
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_text_stays_where_ids_repeat(spark):
    a, b, c, d = (_words(i, 80) for i in range(60, 64))
    docs = spark.createDataFrame([(1, a), (1, a), (1, b), (2, a), (2, a), (None, c), (None, c), (None, d), (3, d)],
                                 "doc_id long, text string").repartition(3)
    rows = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    assert rows(exact_dedup.drop_duplicates(docs)) == sorted([(1, b), (2, a), (0, c), (3, d)])
    assert rows(simhash.keep_one_each(docs)) == sorted([(1, a), (1, b), (0, c), (3, d)])


def test_the_index_finds_every_pair_within_three_bits(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    found = {frozenset(np.array([r.a, r.b]).view(np.uint64).tolist()) for r in links}
    assert found == {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_mix_comes_near_every_target(spark, empty):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, _words(i, rng.randint(0, 60)), rng.choice(["a", "b", "c", None])) for i in range(900)],
                                 "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs).toPandas()
    for _, own in mix.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= own["size"].max()
        assert own.copies.between(0, 2).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(mix.doc_id, mix.copies)) == dict(zip(again.doc_id, again.copies))
    assert mixing.take_copies(docs).count() == mix.copies.sum()
    assert mixing.mix_sources(empty).count() == 0


def test_shared_passages(docs, empty):
    found = {(r.doc_id, r.start, r.end, r.other_id) for r in passages.shared_passages(docs).collect()}
    assert {(10, 40, 100, 11), (11, 0, 60, 10), (7, 0, 300, 8), (8, 0, 300, 7)} == found
    assert passages.shared_passages(empty).count() == line_dedup.repeated_lines(empty).count() == 0


def test_a_repeated_passage_retains_its_runs_at_each_place():
    shared = _words(20, 60).encode().split()
    at, runs = passages.retained([*shared, *_words(21, 70).encode().split(), *shared], passages._Hashes())
    first, second = ({(a - start, r) for a, r in zip(at.tolist(), runs.tolist()) if start <= a <= start + 48} for start in (0, 130))
    own, grams = passages.retained(shared, passages._Hashes())
    assert set(zip(own.tolist(), grams.tolist())) <= first & second


def test_every_shared_passage_is_found_whole(spark):
    rng = random.Random(30)
    # Few pieces in many orders: runs of words recur with other words on either side.
    pieces = [_words(40 + i, 17).split() for i in range(12)]
    texts = {i: [w for _ in range(12) for w in rng.choice(pieces)] for i in range(60)}
    holders = {}
    for i, words in texts.items():
        for at in range(len(words) - 49):
            holders.setdefault(tuple(words[at:at + 50]), set()).add(i)
    want = {(i, at + k) for i, words in texts.items() for at in range(len(words) - 49)
            if len(holders[tuple(words[at:at + 50])]) > 1 for k in range(50)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert want and {(r.doc_id, at) for r in found for at in range(r.start, r.end)} == want


def test_one_copy_of_every_shared_passage_stays(spark):
    rng = random.Random(33)
    pieces = [_words(60 + i, 23).split() for i in range(14)]
    texts = {i: [w for _ in range(9) for w in rng.choice(pieces)] for i in range(40)}
    first = {}
    for i, words in texts.items():
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    gone = {i: {at + k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(50)}
            for i, words in texts.items()}
    assert any(gone.values())
    # Texts without an id of their own stay whole, though other documents hold their words.
    whole = [(None, " ".join(texts[0])), (90, " ".join(texts[0])), (90, " ".join(texts[1])), (91, None), (92, "")]
    docs = spark.createDataFrame([(i, "\n".join(words), "x") for i, words in texts.items()] + [(*row, "x") for row in whole],
                                 "doc_id long, text string, removed string").repartition(4)
    cut = passages.drop_shared_passages(docs).collect()
    left = {i: [w for k, w in enumerate(words) if k not in gone[i]] for i, words in texts.items()}
    assert {r.doc_id: r.text.split() for r in cut if r.doc_id in texts} == left
    assert {r.doc_id: {k for a, b in r.removed or [] for k in range(a, b)} for r in cut if r.doc_id in texts} == gone
    key = lambda row: (row[0] or 0, row[1] or "")
    assert sorted([(r.doc_id, r.text) for r in cut if r.doc_id not in texts], key=key) == sorted(whole, key=key)


def test_repeated_paragraphs_match_a_plain_search(spark):
    rng = random.Random(31)
    pool = [_words(80 + i, rng.choice([1, 3, 8, 25])) for i in range(14)]
    line = lambda: rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", " "])
    texts = {i: "\n".join("" if rng.random() < 0.1 else line() for _ in range(rng.randint(0, 9))) for i in range(250)}
    places = {}
    for i, text in texts.items():
        spans, start = [], 0
        for line in text.split("\n"):
            spans.append((start, start + len(line)))
            start += len(line) + 1
        spans = [(a, b) for a, b in spans if text[a:b].strip()]
        n = lambda a, b: len(text[a:b].split())
        units = {(a, next((b for _, b in spans[k:] if n(a, b) >= 20), None)) for k, (a, _) in enumerate(spans)}
        units = {(a, b) for a, b in units if b}
        if spans:
            units.add((max((a for a, _ in spans if n(a, len(text)) >= 20), default=spans[0][0]), spans[-1][1]))
        for a, b in units:
            places.setdefault(" ".join(text[a:b].lower().split()), []).append((i, a, b))
    want = {(*place, place == min(own)) for own in places.values() if len(own) > 1 for place in own}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, removed string").repartition(5)
    assert len(want) > 100 and {(r.doc_id, r.start, r.end, r.kept) for r in line_dedup.repeated_lines(docs).collect()} == want
    cut = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    gone = {i: {k for j, a, b, kept in want if i == j and not kept for k in range(a, b + 1)} for i in texts}
    assert cut == {i: "".join(c for k, c in enumerate(t) if k not in gone[i]) for i, t in texts.items()}
    lines = lambda docs: {" ".join(line.lower().split()) for text in docs.values() for line in text.split("\n")} - {""}
    assert lines(cut) == lines(texts)


def test_passages_within_longer_lines_are_found(spark):
    # Made-up prose: one passage of five sentences, put between the words of other texts' lines.
    passage = " ".join(f"{_words(200 + i, 12)}." for i in range(5))
    texts = [f"{_words(210 + i, 30)} {passage} {_words(220 + i, 40)}. {_words(230 + i, 9)}" for i in range(3)] + [_words(240, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.repeated_lines(docs)
    assert {r.doc_id: r.kept for r in found.collect()} == {0: True, 1: False, 2: False}
    cut = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    # The first sentence goes on from the words before it, so it is not the same.
    shared = passage.split(". ", 1)[1] + " "
    assert cut == {i: t if i in (0, 3) else t.replace(shared, "") for i, t in enumerate(texts)}


def test_a_full_shard_of_word_pairs_is_merged_in_little_memory(tmp_path):
    rng = np.random.default_rng(5)
    blocks = [np.unique(rng.integers(0, 1 << 63, language_model.SHARD_BYTES // 60, dtype=np.uint64)) for _ in range(10)]
    group = language_model._frame([(1, 0, k.tobytes(), np.ones(len(k), np.int64).tobytes(), None) for k in blocks])
    tracemalloc.start()
    language_model._merge_counts(str(tmp_path), 40)(group)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 450_000_000


def test_language_model_is_a_distribution_that_beats_word_counts(docs, spark, empty):
    model = language_model.train_model(docs)
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    counts = Counter(w for r in docs.collect() for w in [*(r.text or "").encode().lower().split(), " "])
    total, kinds = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, kinds)
    base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in [b"one", " "])
    assert got[3].base_score == pytest.approx(base) and got[3].n_tokens == 2 and got[0].n_tokens == 1
    assert got[7].score > got[7].base_score
    # All one-word continuations of the begin mark, an unknown word among them, add up to 1.
    words = [w.decode() for w in counts if w != " "] + ["never-seen"]
    firsts = language_model.score_texts(spark.createDataFrame([(i, w) for i, w in enumerate(words)], "doc_id long, text string"), model)
    assert all(r.score < 0 for r in firsts.collect())
    nothing = language_model.train_model(empty)
    assert language_model.score_texts(docs, nothing).where("score > 0").count() == 0


def test_personal_data_is_confirmed(spark):
    # Made-up data: the numbers are published examples.
    text = "mail a.b@c.org, 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111 1111 1111 1112 +1 (212) 555-0100 " \
           "GB82 WEST 1234 5698 7654 32 GB82 WEST 1234 5698 7654 33 123-45-6789 and ssn 123-45-6789"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1-" * 50_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    get = lambda kind: [text[s.start:s.end] for s in found[1][kind]]
    assert get("email") == ["a.b@c.org"] and get("ip") == ["10.0.0.25"] and get("phone") == ["+1 (212) 555-0100"]
    assert get("iban") == ["GB82 WEST 1234 5698 7654 32"] and get("ssn") == ["123-45-6789"] * 2
    assert not any(found[i][k.name] for i in (2, 3) for k in personal_data.KINDS)


def test_personal_data_matches_plain_patterns(spark):
    # Made-up texts of the characters that addresses and numbers are made of.
    rng = random.Random(12)
    parts = ["a.b@c.de", "@", ".", "x_", "10.0.0.1", "300.1.2.3.4", " ", "-", "+1 (212) 555-0100", "4111 1111 1111 1111", "7", "12", "é", "+49", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.choice([5, 40]))) for _ in range(150)]
    luhn = lambda d: sum(int(c) if i % 2 == 0 else (2 * int(c) - 9 * (c > "4")) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda v: re.sub("[^0-9]", "", v)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(n) <= 255 for n in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    want = {i: [[m.span() for m in re.finditer(p, t) if good(m[0])] for p, good in plain.values()] for i, t in enumerate(texts)}
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [[(s.start, s.end) for s in r[kind]] for kind in plain] for r in found} == want


def test_a_text_of_many_addresses_is_searched_whole(spark):
    # Made-up addresses, enough of them that time growing with their square would show.
    text = " ".join(f"\u00e9 u{i}@example.org" for i in range(100_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().email
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"u[0-9]+@example\.org", text)]


def test_personal_data_is_told_by_words_on_both_sides(spark):
    # Made-up data: the numbers are published examples.
    want = {
        "SSNs: 123-45-6789, 234-56-7891": ["123-45-6789", "234-56-7891"], "123-45-6789 is my SSN": ["123-45-6789"],
        "part 123-45-6789 is in stock and ships from our store today, no SSN needed": [],
        "ES91 2100 0418 4502 0005 1332 BIC X": ["ES91 2100 0418 4502 0005 1332"],
        "BE68 5390 0754 7034 EUR": ["BE68 5390 0754 7034"], "BE68539007547034 BANK": ["BE68539007547034"],
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert {t: [t[s.start:s.end] for s in [*found[i].ssn, *found[i].iban]] for i, t in enumerate(want)} == want


def test_toxic_words_are_learned_and_scored(spark, empty):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = _words(i, 80).split()
        if i % 4 == 0:
            words[rng.randrange(80)] = words[rng.randrange(80)] = "zzinsult"  # stands for an insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id % 5 > 0"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = [i for i in scores if i % 5 == 0]
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in held_out)
    assert toxicity.fit_toxicity(empty, docs).lexicon == {}


def test_rare_and_ambiguous_toxic_words_are_learned(spark):
    rng, common = random.Random(8), _words(70, 30).split()
    rows = [(i, " ".join(rng.choices(common, k=20)), int(i < 300)) for i in range(3000)]
    # Stand for a rare insult, and for one that clean texts hold too.
    rows = [(i, t + " zzrare" * (i < 4) + " yyboth" * (280 <= i < 310), toxic) for i, t, toxic in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert {b"zzrare ", b"yyboth "} <= toxicity.fit_toxicity(docs.drop("toxic"), docs).lexicon.keys()


def test_passages_are_the_maximal_ones():
    assert toxicity.passages([(0, 4.0), (2, 3.0), (50, 2.0)], -1.0) == [(0, 3, 6.0), (50, 51, 2.0)]


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(6)
    table = {"a": rng.random(3000), "b": rng.random(3000), "c": rng.random(3000)}
    target = (table["a"] > 0.7) & (table["b"] < 0.4)
    rules = decision_list.learn_rules(table, target)
    hit = np.zeros(3000, dtype=bool)
    for rule in rules:
        hit |= np.logical_and.reduce([c.mask(table) for c in rule])
    assert (hit == target).mean() > 0.97


def test_quality_statistics(docs, rows, spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert (got[14].n_words, got[14].n_repeat_words, got[14].base_failed) == (300, 300, True)
    assert got[13].n_dup_lines == 0 and got[0].n_words == 0 and not got[0].kept and got[7].kept
    assert quality_rules.judge_quality(empty, labels).count() == 0
