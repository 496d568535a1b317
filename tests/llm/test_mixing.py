import random
from collections import Counter

import pytest

from slatewise.llm import mixing, queries
from tests.llm.corpus import COLLIDING_COLUMN_VALUES
from tests.support import assert_same_rows

SOURCE_SCHEMA = "source string, source_size long, weight double"


def reference_capped_targets(sizes, weights, budget=1.5, max_rate=2):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: max_rate * sizes[source]
            for source in uncapped
            if targets[source] > max_rate * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.mark.parametrize("budget", [0.4, 1.5, 3])
def test_targets_match_iterative_redistribution(table, budget):
    rng = random.Random(budget)
    rows = [
        (f"s{n}", rng.choice([0, 10, 100, rng.randrange(10_000)]), rng.randint(1, 5))
        for n in range(200)
    ]
    expected = reference_capped_targets(
        {s: size for s, size, _ in rows}, {s: weight for s, _, weight in rows}, budget
    )
    assert_same_rows(
        mixing.plan_mix(table(SOURCE_SCHEMA, rows), budget).select("source", "target"),
        expected.items(),
    )


def test_sampling_matches_planned_rates_regardless_of_partitioning(documents, table):
    docs = documents(
        [
            (n, "one two", ["hot", "hot", None, "unweighted"][n % 4])
            for n in range(8_000)
        ]
    )
    plan = mixing.plan_mix(
        table(
            SOURCE_SCHEMA,
            [("hot", 8_000, 2.0), (None, 4_000, 5.0), ("unweighted", 4_000, None)],
        ),
        0.5,
    )
    mixed = mixing.mix_documents(docs, plan).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"hot": 8_000 / 7, None: 20_000 / 7}, rel=0.06
    )
    assert {row[3:] for row in mixed} == {COLLIDING_COLUMN_VALUES}
    assert_same_rows(mixing.mix_documents(docs.repartition(3), plan), mixed)


def test_empty_input_yields_empty_mix_with_same_columns(documents):
    docs = documents([])
    mixed = mixing.mix_documents(
        docs, queries.plan_standard_mix(mixing.compute_source_sizes(docs))
    )
    assert mixed.columns == docs.columns and mixed.count() == 0
