"""Test that Sainte-Lague apportionment matches sequential allocation and each source meets its target share."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tonesieve.llm.apportionment import allocate_sainte_lague
from tonesieve.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tonesieve.sources.tables import create_small_dataframe

ROUND_ROBIN_WEIGHTS = round_robin_weights([3, 1, 2])


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def sum_by_source(pairs) -> Counter:
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


def test_apportionment_matches_sequential_highest_quotient_allocation(spark):
    rng, parties, expected = random.Random(0), [], {}
    for group_id in range(60):
        votes = [1] + [
            rng.choice([0, 1, 3, 9, rng.randrange(10**6)])
            for _ in range(rng.randrange(12))
        ]
        n_seats, seats = rng.choice([0, 1, 5, rng.randrange(400)]), [0] * len(votes)
        for _ in range(n_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        parties += [
            (group_id, party, count, n_seats) for party, count in enumerate(votes)
        ]
        expected |= {(group_id, party): count for party, count in enumerate(seats)}
    parties_df = create_small_dataframe(
        spark, parties, "house int, party int, votes long, size long"
    )
    allocated_df = allocate_sainte_lague(
        parties_df, ["house"], "votes", "size", col("party")
    )
    assert {
        (row.house, row.party): row.seats for row in allocated_df.collect()
    } == expected


def test_sources_meet_targets_regardless_of_partitioning(spark, without_broadcasts):
    sources = ["hot"] * 5 + ["B", "a", "a", "a", "é", "～", "😀", "😀", None, None]
    rows = [
        (n, generate_text(n, 20 + n * 7 % 300), sources[n % len(sources)])
        for n in range(600)
    ]
    docs = make_documents_df(spark, rows, "source string")
    plan_df = plan_mix(docs, ROUND_ROBIN_WEIGHTS, shard_words=4000)
    plan_rows = sorted(plan_df.collect())
    sizes = sum_by_source((source, len(split_words(text))) for _, text, source in rows)
    targets = compute_expected_targets(sizes)
    allocated_words = sum_by_source((row.source, row.taken) for row in plan_rows)
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert dict(allocated_words) == pytest.approx(targets, rel=0.01)
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        for row in plan_rows
    )
    shards = {(row.source, row.shard) for row in plan_rows}
    assert sum(source == "hot" for source, _ in shards) > 5
    assert sum(row.taken % row.size > 0 for row in plan_rows) <= 2 * len(shards)

    mixed_rows = apply_mix_plan(plan_df).collect()
    assert (
        sum_by_source((row.source, len(split_words(row.text))) for row in mixed_rows)
        == allocated_words
    )
    assert all(row.text in rows[row.doc_id][1] for row in mixed_rows)
    repartitioned_df, reseeded_df = (
        plan_mix(docs.repartition(7), ROUND_ROBIN_WEIGHTS, shard_words=4000, seed=seed)
        for seed in (0, 1)
    )
    assert (
        collect_in_input_order(repartitioned_df, "taken")
        == [(row.taken,) for row in plan_rows]
        != collect_in_input_order(reseeded_df, "taken")
    )


def test_edge_case_rows(spark):
    rows = [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (1, "one two three", "same")
    ] * 4
    rows += [
        (2, generate_text(0, 100_000), "long"),
        (3, None, "blank"),
        (4, "not wanted", "other"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, "source string"),
        "doc",
        "draw",
        "block",
        "name",
        "taken",
    )
    plan_df = plan_mix(
        docs, weights_by_name({"odd": 1, "same": 1, "long": 1, "blank": 1}), budget=0.5
    )
    allocated_words = sum_by_source(collect_in_input_order(plan_df, "source", "taken"))
    assert allocated_words == {
        "odd": 20,
        "same": 24,
        "long": 50_012 - 44,
        "blank": 0,
        "other": 0,
    }
    assert_columns_preserved(
        plan_df, "doc", "draw", "block", "name", "start", "source_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, " ", None)]], ids=["empty", "no words"])
def test_empty_or_blank_input_produces_empty_mix(spark, rows):
    plan_df = plan_mix(
        make_documents_df(spark, rows, "source string"), ROUND_ROBIN_WEIGHTS
    )
    assert collect_in_input_order(
        plan_df, "size", "source_size", "target", "taken"
    ) == [(0, 0, 0.0, 0)] * len(rows)
    assert apply_mix_plan(plan_df).collect() == []
