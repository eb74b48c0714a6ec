"""Toxic passages: stretches of text whose words speak for toxicity more than chance explains.

Words and word beginnings get log-odds between toxic and clean labelled texts, with a Dirichlet prior
in proportion to their overall use, and only those far from chance form the lexicon; every other
word pulls slightly towards clean. One linear scan then finds all maximal-scoring passages of a
text. How high the best passage of a clean text of some length scores by chance follows an
extreme-value (Gumbel) law, fitted on the clean labelled texts, which turns scores into probabilities.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.workspace import materialize

PREFIX_BYTES = (4, 5, 6)
# A feature must occur in this many toxic texts. As the sample is bounded, so is the lexicon.
MIN_TOXIC_TEXTS = 3
# Among the texts that hold a feature, the odds of a toxic one must be this many times those among all
# texts. The difference between the classes must also be larger than the largest that so many
# features would show by chance.
MIN_ODDS_RATIO = 8
# Labelled texts to learn from: those whose ids come first in hash order.
TRAINING_TEXTS = 40_000
# Chance probability of a best passage at which a text counts as likely toxic as not.
EVEN_CHANCE = 0.01
_PRIOR_TOKENS = 1000.0
_EULER = 0.5772156649
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return text.encode().lower().translate(_BLANKS).split() if text else []


def features_of(token: bytes) -> list[bytes]:
    """The word itself, marked as whole by a closing space, and its beginnings, longest first."""
    return [token + b" ", *(token[:n] for n in reversed(PREFIX_BYTES) if len(token) >= n)]


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]
    drift: float
    location: float = 0.0
    scale: float = 1.0


class _Scores(dict):
    """Token scores looked up once each; emptied when it grows large."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        found = (self.model.lexicon[f] for f in features_of(token) if f in self.model.lexicon)
        self[token] = score = next(found, 0.0)
        return score


def passages(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, end, score) given the scored words of a text, in
    order, while every other word scores ``drift``.

    A passage is kept open with the running totals before and after it; a new one swallows earlier
    ones when that raises the total. Each keeps a pointer to the last one that began lower, so the
    scan is linear.
    """
    kept: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at, score in hits:
        total += drift * (at - last)
        start, end, low, high, last = at, at + 1, total, total + score, at + 1
        total = high
        if score <= 0:
            continue
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][3] >= high:
                kept.append((start, end, low, high, j))
                break
            start, low = kept[j][0], kept[j][2]
            del kept[j:]
    return [(start, end, high - low) for start, end, low, high, _ in kept]


def _scan(texts: pd.Series, model: ToxicityModel) -> pd.DataFrame:
    scores, rows = _Scores(model), []
    for text in texts:
        tokens = tokens_of(text)
        hits = [(i, s) for i, s in enumerate(map(scores.__getitem__, tokens)) if s]
        rows.append((len(tokens), [{"start": a, "end": b, "score": s} for a, b, s in passages(hits, model.drift)]))
    return pd.DataFrame(rows, columns=["n_words", "passages"])


def find_passages(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``found``: ``n_words`` and ``passages`` (``start``, ``end`` in words and ``score``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_words long, passages array<struct<start:int,end:int,score:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return _scan(texts, shared.value)

    return docs.withColumn("found", scan(F.col(text_col)))


_COUNTS = ["toxic", "clean", "toxic_texts", "clean_texts"]


def _count_features(frames):
    for frame in frames:
        counts: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for text, toxic in zip(frame.text, frame.toxic):
            seen = set()
            for token in tokens_of(text):
                for feature in features_of(token):
                    own = counts[feature]
                    own[0 if toxic else 1] += 1
                    if feature not in seen:
                        seen.add(feature)
                        own[2 if toxic else 3] += 1
        yield pd.DataFrame([(f, *n) for f, n in counts.items()], columns=["feature", *_COUNTS])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Learn from the whole texts of up to ``rows`` documents with a label ``toxic`` of 0 or 1.

    Other labels and null ids are passed over. Repeated texts with one label count once, or a much
    copied text would make its words look telling. Without toxic or clean texts the lexicon is empty
    and every text is clean.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    labelled = materialize(texts.join(F.broadcast(sample), "doc_id"), "labelled-texts")
    first = labelled.groupBy(F.sha2("text", 256), "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    once = labelled.join(F.broadcast(first), "doc_id", "left_semi")
    n_texts, n_toxic = once.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    counts = once.mapInPandas(_count_features, "feature binary, " + ", ".join(f"{c} long" for c in _COUNTS))
    counts = materialize(counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in _COUNTS]), "feature-counts")
    whole = F.substr("feature", F.length("feature"), F.lit(1)) == F.lit(b" ")
    all_toxic, all_clean = counts.where(whole).agg(F.sum("toxic"), F.sum("clean")).first()
    by_chance = 2 * math.log(max(2, counts.count()))
    if not all_toxic or not all_clean:
        return ToxicityModel({}, 0.0)

    prior = _PRIOR_TOKENS * (F.col("toxic") + F.col("clean")) / (all_toxic + all_clean)
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (all_toxic + _PRIOR_TOKENS - a)) - F.log(b / (all_clean + _PRIOR_TOKENS - b))
    texts = F.col("toxic_texts") + F.col("clean_texts")

    def surprise(seen: str, share: float):
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (texts * share))).otherwise(0.0)

    ratio = 2 * (surprise("toxic_texts", n_toxic / n_texts) + surprise("clean_texts", 1 - n_toxic / n_texts))
    words = counts.where(F.col("toxic_texts") >= MIN_TOXIC_TEXTS).where(
        (F.col("toxic_texts") * (n_texts - n_toxic) >= MIN_ODDS_RATIO * n_toxic * F.col("clean_texts")) & (ratio >= by_chance)
    ).select("feature", "toxic", "clean", odds.alias("odds")).collect()
    lexicon = {bytes(w.feature): w.odds for w in words}
    toxic, clean = (sum(w[c] for w in words if bytes(w.feature).endswith(b" ")) for c in ("toxic", "clean"))
    drift = min(-1e-3, math.log((1 - toxic / (all_toxic + 1)) / (1 - clean / (all_clean + 1))))
    model = ToxicityModel(lexicon, drift)

    best = F.coalesce(F.array_max(F.col("found.passages.score")), F.lit(0.0))
    chance = find_passages(once.where("toxic = 0"), model).select(
        best.alias("best"), F.log(F.col("found.n_words") + 1).alias("length"))
    spread, mean, length = chance.agg(F.stddev_pop("best"), F.mean("best"), F.mean("length")).first()
    # Log-odds have scale 1 by their nature; clean texts may only show that chance spreads wider.
    model.scale = max(1.0, spread * math.sqrt(6) / math.pi)
    model.location = mean - model.scale * (length + _EULER)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the ``passages`` that stand out, for every row.

    The score is 0.5 where a clean text of that length reaches its best passage with the probability
    ``EVEN_CHANCE``, and 0 for texts without such words, null and empty ones among them.
    """
    found = find_passages(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), model)
    height = F.col("found.n_words") + 1

    def chance(score):
        return 1 - F.exp(-height * F.exp(-(score - F.lit(model.location)) / F.lit(model.scale)))

    best = F.array_max(F.col("found.passages.score"))
    return found.select("doc_id", F.coalesce(EVEN_CHANCE / (EVEN_CHANCE + chance(best)), F.lit(0.0)).alias("score"),
                        F.filter("found.passages", lambda p: chance(p["score"]) <= EVEN_CHANCE).alias("passages"))
