"""An interpolated modified Kneser-Ney model of word pairs, for scoring how predictable texts are.

Counting is spread over the cluster. Tasks count the words and pairs of their texts and cut the counts
into shards by hash; each shard of pairs is merged by one task, written as sorted hash arrays, and
reduced to what it adds to each word's statistics, which are merged by shard in turn. Workers map the
arrays into memory from the shared folder instead of loading them, so a model may outgrow them. The
folder must therefore be one that workers reach as a path (a ``file:`` location on shared storage).

Words are known by 64-bit hashes. A pair is the lower halves of its two words' hashes, so in very large
vocabularies a few pairs share their counts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import folded_words
from ledgerloom.plans.workspace import materialize, new_run_folder

SHARD_BYTES = 12_000_000  # of text, about two million words; one task merges a shard in memory
BLOCK_TOKENS = 1_000_000
_LOW = np.uint64(0xFFFFFFFF)
_HIGH = np.uint64(32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# No word holds white space, so these can't be words.
_BEGIN, _END = xxhash.xxh64_intdigest(b" begin"), xxhash.xxh64_intdigest(b" end")
_WORDS, _PAIRS, _FOLLOWS, _CONTEXTS = range(4)
_BLOCK = "kind int, shard long, keys binary, counts binary, tally array<long>"


@dataclass(frozen=True)
class LanguageModel:
    folder: str
    shards: int
    n_tokens: int
    n_words: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    n_follows: int
    word_rest: float


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _tokens(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Hashes of the begin mark, the words and the end mark."""
    return np.array([_BEGIN, *map(hashes.__getitem__, folded_words(text)), _END], dtype=np.uint64)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first & _LOW) << _HIGH | second & _LOW


def _word_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return (keys & _LOW) % np.uint64(shards)


def _pair_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    mixed = keys * _MIX
    return (mixed ^ mixed >> _HIGH) % np.uint64(shards)


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their columns of ``counts``."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[:, order], starts, axis=1)


def _blocks(kind: int, keys: np.ndarray, counts: np.ndarray, shard: np.ndarray) -> list[tuple]:
    order = np.argsort(shard, kind="stable")
    keys, counts, shard = keys[order], counts[:, order], shard[order]
    cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]])) if len(shard) else []
    return [(kind, int(shard[a]), keys[a:b].tobytes(), np.ascontiguousarray(counts[:, a:b]).tobytes(), None)
            for a, b in zip(cuts, [*cuts[1:], len(shard)])]


def _unpack(group: pd.DataFrame, columns: int) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.frombuffer(k, np.uint64) for k in group["keys"]]
    counts = [np.frombuffer(c, np.int64).reshape(columns, -1) for c in group["counts"]]
    return _merge(np.concatenate([np.empty(0, np.uint64), *keys]),
                  np.concatenate([np.empty((columns, 0), np.int64), *counts], axis=1))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["kind", "shard", "keys", "counts", "tally"])


def _count(shards: int):
    def block(texts: list[np.ndarray]) -> pd.DataFrame:
        tokens = np.concatenate(texts)
        begins = tokens == np.uint64(_BEGIN)
        words, n = np.unique(tokens, return_counts=True)
        n[words == np.uint64(_BEGIN)] = 0
        pairs, m = np.unique(_pairs(tokens[:-1], tokens[1:])[~begins[1:]], return_counts=True)
        return _frame([*_blocks(_WORDS, words, n[None], _word_shard(words, shards)),
                       *_blocks(_PAIRS, pairs, m[None], _pair_shard(pairs, shards))])

    def count(frames):
        hashes, texts, size = _Hashes(), [], 0
        for frame in frames:
            for text in frame.text:
                texts.append(_tokens(text, hashes))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield block(texts)
                    texts, size = [], 0
        if texts:
            yield block(texts)

    return count


def _write(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a name of this attempt's own first, so that a repeated task never leaves half a file."""
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{name}.{os.getpid()}.{os.urandom(4).hex()}"
    with open(draft, "wb") as file:
        np.save(file, array)
    os.replace(draft, f"{folder}/{name}.npy")


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and 3 or more; and their sum."""
    return [*(int((counts == i).sum()) for i in (1, 2, 3, 4)), int((counts >= 3).sum()), int(counts.sum())]


def _merge_counts(folder: str, shards: int):
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        kind, shard = int(group.kind.iloc[0]), int(group.shard.iloc[0])
        keys, counts = _unpack(group, 1)
        if kind == _WORDS:
            return _frame([(kind, shard, keys.tobytes(), counts.tobytes(), None)])
        _write(folder, f"pairs-{shard}", keys)
        _write(folder, f"pair-counts-{shard}", counts[0].astype(np.uint32 if counts.max() < 1 << 32 else np.uint64))
        n, first = counts[0], keys >> _HIGH  # sorted, as the pairs are
        starts = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
        first = first[starts]
        by_first = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (n, n == 1, n == 2, n >= 3)])
        second, by_second = np.unique(keys & _LOW, return_counts=True)
        return _frame([*_blocks(_CONTEXTS, first, by_first, _word_shard(first, shards)),
                       *_blocks(_FOLLOWS, second, by_second[None], _word_shard(second, shards)),
                       (_PAIRS, shard, b"", b"", _tally(n))])

    return merge


def _write_words(folder: str):
    """Per shard, one sorted array of words and one of their statistics: count, distinct words before,
    and as a context the total and how many words follow once, twice and more often."""
    def write(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group.shard.iloc[0])
        words, counts = _unpack(group[group.kind == _WORDS], 1)
        table = np.zeros((6, len(words)), np.int64)
        table[0] = counts[0]
        for kind, rows in ((_FOLLOWS, slice(1, 2)), (_CONTEXTS, slice(2, 6))):
            keys, values = _unpack(group[group.kind == kind], rows.stop - rows.start)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, words & _LOW), len(keys) - 1)
                table[rows] = np.where(keys[at] == words & _LOW, values[:, at], 0)
        _write(folder, f"words-{shard}", words)
        _write(folder, f"word-counts-{shard}", np.ascontiguousarray(table.T))
        return _frame([(_WORDS, shard, b"", b"", [*_tally(table[1]), int((counts > 0).sum()), int(counts.sum())])])

    return write


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4."""
    if not n1 or not n2:
        return 0.0, 0.5, 0.75, 0.75
    y = n1 / (n1 + 2 * n2)
    return (0.0, 1 - 2 * y * n2 / n1, max(0.0, 2 - 3 * y * n3 / n2), max(0.0, 3 - 4 * y * n4 / n3) if n3 else 0.75)


def _worker_path(location: str) -> str:
    parts = urlsplit(location)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"workers can't map files from {parts.scheme}: locations into memory; "
                         "set spark.ledgerloom.workspace to a shared folder they reach as a path")
    return unquote(parts.path)


def train_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count all whole texts of ``docs`` (null: empty) and write the model to the shared folder."""
    spark = docs.sparkSession
    folder = _worker_path(new_run_folder(spark, "language-model"))
    texts = docs.select(F.col(text_col).alias("text"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    counted = texts.mapInPandas(_count(shards), _BLOCK).groupBy("kind", "shard")
    merged = materialize(counted.applyInPandas(_merge_counts(folder, shards), _BLOCK), "word-statistics")
    words = merged.where(F.col("kind") != _PAIRS).groupBy("shard").applyInPandas(_write_words(folder), _BLOCK)

    def totals(tallies: DataFrame, n: int) -> list[int]:
        row = tallies.agg(*[F.sum(F.col("tally")[i]) for i in range(n)]).first()
        return [int(x or 0) for x in row]

    pairs, follows = totals(merged.where(F.col("kind") == _PAIRS), 6), totals(words, 8)
    of_words = _discounts(*follows[:4])
    taken = of_words[1] * follows[0] + of_words[2] * follows[1] + of_words[3] * follows[4]
    return LanguageModel(folder, shards, follows[7], follows[6], _discounts(*pairs[:4]), of_words, follows[5],
                         taken / follows[5] if follows[5] else 1.0)


class _Arrays(dict):
    """A model's arrays by name, mapped at first use. One task holds them, so that a worker which serves
    many tasks keeps neither their pages nor those of earlier models."""

    def __init__(self, folder: str):
        super().__init__()
        self.folder = folder

    def __missing__(self, name: str) -> np.ndarray | None:
        path = f"{self.folder}/{name}.npy"
        self[name] = array = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return array


def _look_up(arrays: _Arrays, kind: str, keys: np.ndarray, shard: np.ndarray, columns: int) -> np.ndarray:
    """The stored counts of sorted distinct keys, 0 where there are none."""
    out = np.zeros((len(keys), columns), np.int64)
    order = np.argsort(shard, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        one = shard[own[0]]
        known = arrays[f"{kind}s-{one}"]
        if known is None or not len(known):
            continue
        counts = arrays[f"{kind}-counts-{one}"]
        at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
        hit = known[at] == keys[own]
        out[own[hit]] = counts[at[hit]].reshape(-1, columns)
    return out


def _score(model: LanguageModel, arrays: _Arrays, texts: list[np.ndarray]) -> pd.DataFrame:
    tokens = np.concatenate(texts)
    words, word_at = np.unique(tokens, return_inverse=True)
    stats = _look_up(arrays, "word", words, _word_shard(words, model.shards), 6)
    inside = tokens != np.uint64(_BEGIN)
    second, first = word_at[inside], word_at[np.flatnonzero(inside) - 1]
    pairs, pair_at = np.unique(_pairs(words[first], words[second]), return_inverse=True)
    seen = _look_up(arrays, "pair", pairs, _pair_shard(pairs, model.shards), 1)[pair_at, 0]

    off = np.array(model.word_discounts)[np.minimum(stats[:, 1], 3)]
    follows = (stats[:, 1] - off) / max(1, model.n_follows) + model.word_rest / (model.n_words + 1)
    cut = np.array(model.pair_discounts)
    total = np.maximum(stats[:, 2], 1)
    rest = np.where(stats[:, 2] > 0, stats[:, 3:6] @ cut[1:] / total, 1.0)
    chance = (seen - cut[np.minimum(seen, 3)]) / total[first] + rest[first] * follows[second]
    count = stats[second, 0]
    base = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
    starts = np.concatenate([[0], np.cumsum([len(t) - 1 for t in texts])[:-1]])
    return pd.DataFrame({
        "n_tokens": [len(t) - 1 for t in texts], "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chance), starts),
    })


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` (words and one end mark), ``n_known`` (those seen in training),
    ``base_score`` (log10 probability under add-one word counts), ``score`` (under the model) and
    ``perplexity`` of every whole text.

    A null text counts as empty and has the end mark alone. Repeated rows are scored each. A model
    trained on nothing gives every token the probability 1.
    """
    def score(frames):
        hashes, arrays = _Hashes(), _Arrays(model.folder)
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = frame.iloc[at:at + 500]
                part = _score(model, arrays, [_tokens(text, hashes) for text in rows.text])
                yield part.assign(doc_id=rows.doc_id.to_numpy())

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
