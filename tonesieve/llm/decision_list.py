"""A decision list of threshold conjunctions, learned by sequential covering (Cohen, 1995)."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import and_, itemgetter
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Every Nth example is held out from rule growing and used for pruning.
PRUNING_STRIDE = 3


class Example(NamedTuple):
    """The statistics of a labelled document, and whether it should be rejected."""

    statistics: Mapping[str, float]
    bad: bool


class Condition(NamedTuple):
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def test(self, statistics):
        """Evaluate the predicate on a mapping of numbers, or build its expression for a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. The first matching rule rejects a document; unmatched documents are kept."""

    rules: tuple[Rule, ...]

    def first_match(self, statistics: Column) -> Column:
        """Build a CASE expression over a statistics struct that returns the first matching rule's text, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(and_, (condition.test(statistics) for condition in rule))
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def learn_decision_list(
    examples: Sequence[Example], min_support: int, min_precision: float
) -> DecisionList:
    """Learn a decision list by repeatedly growing a rule, pruning it and removing the examples it covers.

    One candidate is grown per statistic, because the split with the highest initial gain often conflates two
    kinds of bad examples. A rule's score is the number of bad examples it rejects minus a penalty for false
    positives, weighted so that the score is zero at ``min_precision``. The candidate with the highest score
    per condition is accepted if that value is at least ``min_support``. The examples should be in random order.
    """

    def score_rule(rule: Rule, eval_set: list[Example]) -> float:
        n_bad, n_good = _count_labels(_filter_covered(rule, eval_set))
        return n_bad - n_good * min_precision / (1 - min_precision)

    rules, remaining = [], list(examples)
    while all(
        _count_labels(
            grow_set := [
                example for n, example in enumerate(remaining, 1) if n % PRUNING_STRIDE
            ]
        )
    ):
        score_on_holdout = partial(
            score_rule, eval_set=remaining[PRUNING_STRIDE - 1 :: PRUNING_STRIDE]
        )
        candidates = filter(
            None,
            (_grow_rule(grow_set, [statistic]) for statistic in grow_set[0].statistics),
        )
        # Prune each rule to the shortest prefix with the best score on the holdout set.
        pruned = (
            max((rule[:end] for end in range(1, len(rule) + 1)), key=score_on_holdout)
            for rule in candidates
        )
        score, best_rule = max(
            ((score_rule(rule, remaining) / len(rule), rule) for rule in pruned),
            default=(0, ()),
        )
        if score < max(min_support, 1):
            break
        rules.append(best_rule)
        remaining = [
            example for example in remaining if not _rule_matches(best_rule, example)
        ]
    return DecisionList(tuple(rules))


def _grow_rule(examples: list[Example], statistics: Iterable[str]) -> Rule:
    """Greedily add conditions while the gain is positive. The first must use one of ``statistics``."""
    if not all(_count_labels(examples)):
        return ()
    (gain, _), condition = max(
        (_best_condition(name, examples) for name in statistics), key=itemgetter(0)
    )
    return (
        (
            condition,
            *_grow_rule(
                _filter_covered((condition,), examples), examples[0].statistics
            ),
        )
        if gain > 0
        else ()
    )


def _best_condition(
    statistic: str, examples: list[Example]
) -> tuple[tuple[float, float], Condition | None]:
    """Find the split on ``statistic`` with the highest FOIL gain, breaking ties by the widest relative gap."""
    total_bad, _ = _count_labels(examples)
    log_base_rate = math.log2(total_bad / len(examples))
    ordered = sorted(
        (example.statistics[statistic], example.bad) for example in examples
    )
    best_score = (0.0, 0.0)
    best_split = None
    bad_below = 0
    for n_below, ((low, is_bad), (high, _)) in enumerate(pairwise(ordered), 1):
        bad_below += is_bad
        if low == high:
            continue
        branches = (
            (True, total_bad - bad_below, len(ordered) - n_below),
            (False, bad_below, n_below),
        )
        for above, n_bad, n in branches:
            score = (
                n_bad and n_bad * (math.log2(n_bad / n) - log_base_rate),
                (high - low) / (abs(high) + abs(low)),
            )
            if score > best_score:
                best_score, best_split = score, (above, low, high)
    return best_score, best_split and Condition(
        statistic, best_split[0], _round_number_between(*best_split[1:])
    )


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits near the midpoint, to keep thresholds readable."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            x
            for x in rounded
            if abs(x - midpoint) <= (high - low) / 8 and low <= x < high
        ),
        low,
    )


def _rule_matches(rule: Rule, example: Example) -> bool:
    return all(condition.test(example.statistics) for condition in rule)


def _filter_covered(rule: Rule, examples: list[Example]) -> list[Example]:
    return [example for example in examples if _rule_matches(rule, example)]


def _count_labels(examples: list[Example]) -> tuple[int, int]:
    n_bad = sum(example.bad for example in examples)
    return n_bad, len(examples) - n_bad
