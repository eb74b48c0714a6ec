"""Learn an ordered list of rules, each a conjunction of thresholds, by sequential covering.

Rules pick out the rare class. One at a time, a rule grows threshold by threshold on two thirds of the
rows until it covers few others, then loses its last thresholds again as long as that helps on the
remaining third. Rows that it covers are set aside and the next rule is grown, until none is precise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_CONDITIONS = 4
THRESHOLDS = 64  # per feature and step, at even shares of the rows


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values >= self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= F.lit(self.threshold) if self.above else value <= F.lit(self.threshold)

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.mask(table)
    return rows


def _grow(table: dict[str, np.ndarray], target: np.ndarray, rows: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and (rows & ~target).any():
        hits, all_rows = int((rows & target).sum()), int(rows.sum())
        best, gain = None, 1e-9
        for feature, values in table.items():
            own, own_target = values[rows], target[rows]
            for threshold in np.unique(np.quantile(own, np.linspace(0, 1, THRESHOLDS), method="nearest")):
                for above in (True, False):
                    inside = own >= threshold if above else own <= threshold
                    p = int((inside & own_target).sum())
                    if p and (g := p * (math.log2(p / inside.sum()) - math.log2(hits / all_rows))) > gain:
                        best, gain = Condition(feature, above, float(threshold)), g
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.mask(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], target: np.ndarray, precision: float = 0.95, min_rows: int = 5,
                seed: int = 42) -> list[Rule]:
    """Rules that each cover at least ``min_rows`` rows not covered before, of which at least the
    share ``precision`` is in the target class, both overall and on the rows held back."""
    left, rules = np.ones(len(target), dtype=bool), []
    growing = np.random.default_rng(seed).random(len(target)) < 2 / 3
    while (left & growing & target).sum() >= min_rows:
        rule = _grow(table, target, left & growing)

        def worth(rule: Rule) -> float:
            inside = _covers(rule, table, left & ~growing)
            return 2 * (inside & target).sum() / max(1, inside.sum()) - 1

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        inside = _covers(rule, table, left)
        if not rule or inside.sum() < min_rows or target[inside].mean() < precision or worth(rule) < 2 * precision - 1:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def first_match(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or 0: the rules as one conditional expression."""
    out = None
    for number, rule in enumerate(rules, 1):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds = holds & condition.column()
        out = F.when(holds, number) if out is None else out.when(holds, number)
    return F.lit(0) if out is None else out.otherwise(0)
