"""Mine the phrases whose words belong together, language by language.

A phrase can only be frequent if all its parts are. Frequent words come first; texts are then stored as
numbers of frequent words. Pairs of such words, and longer runs made of frequent pairs only, are added up
over all shards, and those that may be frequent enter a trie. Numpy reads the trie from every position of
a shard at once and counts the states where phrases end; the sums over all shards are the counts.

Tries are broadcast in blocks of a bounded number of phrases; more phrases take more passes over the
stored numbers, not more memory. The frequent words are broadcast as 12 bytes each.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.double_array import DoubleArray
from ledgerloom.operators.identity import assign_dense_ids
from ledgerloom.plans.workspace import materialize

MIN_COUNT = 30
MAX_WORDS = 4
# A phrase goes if a longer one with its words has at least this percentage of its count.
CONTAINED = 80
BLOCK_PHRASES = 2_000_000
_SHARD_WORDS = 400_000
_HELD_WORDS = 50_000

# The byte 0xFF is in no UTF-8 text; it stands for the ends of pieces, the punctuation and line ends below.
_END = b"\xff"
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)
_COLUMNS = [f"w{i}" for i in range(MAX_WORDS)]
_COUNTED = ", ".join(f"{c} int" for c in _COLUMNS) + ", n long"


def words_and_ends(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and ``_END`` between and behind its pieces."""
    return [*(text or "").encode().lower().translate(_ENDS).replace(_END, b" \xff ").split(), _END]


def _count_words(frames):
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush(lang):
        own = counts.pop(lang)
        del own[_END]
        return pd.DataFrame([(lang, word.decode(), n) for word, n in own.items()], columns=["lang", "word", "n"])

    for frame in frames:
        for lang, text in zip(frame.lang, frame.text):
            counts[lang].update(words_and_ends(text))
            if len(counts[lang]) > _HELD_WORDS:
                yield flush(lang)
    for lang in list(counts):
        yield flush(lang)


class _Numbers(dict):
    """Numbers of one language's frequent words, -1 for others. Looked up by hash, recent ones kept."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray):
        # An array reads single values faster than numpy does.
        self.hashes, self.numbers = array("Q", hashes.tobytes()), numbers

    def __missing__(self, word: bytes) -> int:
        if len(self) > _HELD_WORDS:
            self.clear()
        value = xxhash.xxh64_intdigest(word, 42)
        at = bisect_left(self.hashes, value)
        known = word != _END and at < len(self.hashes) and self.hashes[at] == value
        self[word] = number = int(self.numbers[at]) if known else -1
        return number


def _encode(shared):
    """Every text as the numbers of its words, -1 for rare ones and where a piece ends."""
    def encode(frames):
        numbers = {lang: _Numbers(*arrays) for lang, arrays in shared.value.items()}
        for frame in frames:
            rows = []
            for lang, text in zip(frame.lang, frame.text):
                if lang in numbers:
                    words = words_and_ends(text)
                    rows.append(np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)).tobytes())
            yield pd.DataFrame({"words": rows})

    return encode


def _shards(frames) -> Iterator[np.ndarray]:
    """The numbers of many texts in a row. Numbers of different languages differ, so languages can mix."""
    held, size = [], 0
    for frame in frames:
        for words in frame.words:
            held.append(words)
            size += len(words)
            if size >= 4 * _SHARD_WORDS:
                yield np.frombuffer(b"".join(held), np.int32)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.int32)


def _counted(rows: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    """Phrases in the rows of an array, with -1 behind the last word, and their counts."""
    full = np.full((len(rows), MAX_WORDS), -1, np.int32)
    full[:, :rows.shape[1]] = rows
    return pd.DataFrame(full, columns=_COLUMNS).assign(n=n)


def _pairs(frames):
    """Neighbouring frequent words, the first one's number in the upper half of ``pair``."""
    for words in _shards(frames):
        first, second = words[:-1].astype(np.int64), words[1:]
        keys, n = np.unique((first << 32 | second)[(first >= 0) & (second >= 0)], return_counts=True)
        yield pd.DataFrame({"pair": keys, "n": n})


def _longer(shared, block: int, blocks: int):
    """Runs of three and more words, begun in this block, in which no pair is known to be rare."""
    def propose(frames):
        pairs = shared.value
        for words in _shards(frames):
            good = (words >= 0) & (words % blocks != block)
            good[:-1] &= words[1:] >= 0
            *_, (at, _) = pairs.walk(words, 2)
            good[at] = True
            run = good & (words % blocks == block)
            for length in range(3, MAX_WORDS + 1):
                run = run[:-1] & good[length - 2:][:len(run) - 1]
                at = np.flatnonzero(run)
                if len(at):
                    rows = np.stack([words[at + i] for i in range(length)], axis=1)
                    yield _counted(*np.unique(rows, axis=0, return_counts=True))

    return propose


def _count(shared, phrases):
    """How often each phrase of a trie occurs, added up over all shards that one task reads."""
    def count(frames):
        trie = shared.value
        total = np.zeros(len(trie.base), np.int64)
        for words in _shards(frames):
            for _, states in trie.walk(words, MAX_WORDS):
                total += np.bincount(states, minlength=len(total))
        ends = np.flatnonzero((trie.phrase >= 0) & (total > 0))
        yield _counted(phrases.value[trie.phrase[ends]], total[ends])

    return count


def _tries(phrases: DataFrame, block_phrases: int):
    """Broadcast tries of the phrases, each with its phrases, its number and the number of tries."""
    context = phrases.sparkSession.sparkContext
    blocks = max(1, -(-phrases.count() // block_phrases))
    for block in range(blocks):
        rows = phrases.where(F.col("w0") % blocks == block).select(_COLUMNS).toArrow()
        own = np.stack([column.to_numpy() for column in rows.columns], axis=1)
        yield context.broadcast(DoubleArray(own)), context.broadcast(own), block, blocks


def _summed(frames: list[DataFrame], min_count: int) -> DataFrame:
    rows = frames[0]
    for more in frames[1:]:
        rows = rows.unionByName(more)
    return rows.groupBy(_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def one_part_a_core(shards: DataFrame) -> DataFrame:
    """The shards in no more parts than there are cores. Every part returns a count of its own for each phrase,
    so more parts for more texts would multiply the rows to add up."""
    return shards.coalesce(shards.sparkSession.sparkContext.defaultParallelism)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, lang_col: str = "lang", text_col: str = "text",
                  block_phrases: int = BLOCK_PHRASES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``MAX_WORDS`` words that occur ``min_count`` times in a language.

    Returns the phrases (``words``: array of word numbers, ``f``), the frequent words (``number``, ``lang``,
    ``word``) and the number ``n`` of all words per ``lang``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = materialize(texts.mapInPandas(_count_words, "lang string, word string, n long")
                         .groupBy("lang", "word").agg(F.sum("n").alias("f")), "word-counts")
    frequent = materialize(assign_dense_ids(counts.where(F.col("f") >= min_count), [F.col("lang"), F.col("word")], "number", 0),
                           "frequent-words")
    context = docs.sparkSession.sparkContext
    hashed = frequent.select("lang", F.xxhash64("word").alias("hash"), F.col("number").cast("int")).toArrow().to_pandas()
    hashed["hash"] = hashed["hash"].to_numpy(np.int64).view(np.uint64)
    numbers = {lang: (own["hash"].to_numpy(), own.number.to_numpy())
               for lang, own in hashed.sort_values("hash").groupby("lang")}
    shards = materialize(texts.mapInPandas(_encode(context.broadcast(numbers)), "words binary"), "word-numbers")

    paired = shards.mapInPandas(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    both = [F.expr("int(shiftright(pair, 32))"), F.expr("int(pair & 4294967295)"), *[F.lit(-1)] * (MAX_WORDS - 2)]
    pairs = materialize(paired.select(*[c.alias(name) for c, name in zip(both, _COLUMNS)], "n"), "pairs")
    longer = _summed([shards.mapInPandas(_longer(trie, block, blocks), _COUNTED)
                      for trie, _, block, blocks in _tries(pairs, block_phrases)], min_count)
    candidates = materialize(pairs.unionByName(longer), "candidate-phrases")
    found = _summed([one_part_a_core(shards).mapInPandas(_count(trie, phrases), _COUNTED)
                     for trie, phrases, _, _ in _tries(candidates, block_phrases)], min_count)
    words = F.filter(F.array(_COLUMNS), lambda w: w >= 0)
    phrases = found.select(words.alias("words"), F.col("n").alias("f")).unionByName(
        frequent.select(F.array(F.col("number").cast("int")).alias("words"), "f"))
    return (materialize(phrases, "phrase-counts"), frequent.select("number", "lang", "word"),
            counts.groupBy("lang").agg(F.sum("f").alias("n")))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text", block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language whose words most often occur together.

    Texts are cut at punctuation and line ends, and phrases of 2 to 4 words lie within one piece. With
    ``a`` occurrences of a phrase, ``l`` and ``r`` of its two parts, the score is 2,000,000 a / (l + r),
    rounded down, at the cut where it is lowest. A phrase is left out if a longer one that contains it is
    nearly as frequent. ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score`` are returned; equal scores rank by ``a``, then by the phrase.

    A null language is ``und``, null and empty texts have no words, repeated rows count each, and other
    columns are ignored.
    """
    phrases, frequent, totals = count_phrases(docs, min_count, lang_col, text_col, block_phrases)
    candidates = phrases.where(F.size("words") > 1)
    parts = [phrases.select(F.col("words").alias(side), F.col("f").alias(f)) for side, f in (("first", "l"), ("rest", "r"))]
    cuts = candidates.select("words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.select("*", F.expr("slice(words, 1, cut)").alias("first"),
                       F.expr("slice(words, cut + 1, size(words) - cut)").alias("rest"))
    scored = cuts.join(parts[0], "first").join(parts[1], "rest").withColumn(
        "score", F.expr("2000000 * cast(a AS decimal(20, 0)) div (l + r)"))
    lowest = scored.groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    inside = candidates.where(F.size("words") > 2).select("f", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))"
    )).alias("words")).groupBy("words").agg(F.max("f").alias("longer"))
    kept = lowest.join(inside, "words", "left").where(F.expr(f"longer IS NULL OR 100 * longer < {CONTAINED} * a"))

    spelled = kept.select("words", "a", "at.*", F.posexplode("words").alias("at", "number")).join(frequent, "number")
    named = spelled.groupBy("words", "a", "l", "r", "score", "lang").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every part of a language first, so that no task sorts all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    first = named.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
