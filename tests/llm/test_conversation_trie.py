"""Subtree sums by centroid decomposition, and tries cut into components of every size."""

import random

import numpy as np
import pytest

from costlens.llm.conversation_trie import centroid_sums, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_centroid_sums_equal_plain_sums(shape):
    rng = random.Random(3)
    parents = [-1] + [{"chain": i - 1, "star": 0, "random": rng.randrange(i)}[shape] for i in range(1, 700)] + [-1, 700]
    values = np.array([[rng.randrange(9), i] for i in range(len(parents))])
    want = values.copy()
    for node in reversed(range(len(parents))):
        if parents[node] >= 0:
            want[parents[node]] += want[node]
    assert (centroid_sums(np.array(parents), values) == want).all()


def _conversations(spark):
    # Made-up turns: copies, shared beginnings, one very long conversation that others leave, and odd rows.
    rng = random.Random(7)
    rows = [(c, t, "user", rng.choice("ab")) for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(100, t, "user", f"{t % 3}") for t in range(2500)] + [(101, t, "user", f"{t % 3}") for t in range(1200)]
    rows += [(c, t, "assistant", "same") for c in range(200, 260) for t in range(3)]
    rows += [(300, None, None, None), (300, None, None, None), (300, 1, "user", ""), (None, 1, "user", "a")]
    return spark.createDataFrame(rows, SCHEMA)


def test_components_of_any_size_give_the_same_trie(spark):
    turns = _conversations(spark)
    whole = sorted(map(tuple, prefix_trie(turns).collect()), key=repr)
    assert len({(r[0], r[1]) for r in whole}) == len(whole)
    root = next(r for r in whole if r[1] == 0)
    assert root[0] == 0 and root[2] is None and root[3] == 123
    assert root[5] == sum(r[4] == 0 for r in whole)
    assert sorted(map(tuple, prefix_trie(turns, component_rows=40).collect()), key=repr) == whole


def test_empty_tables_and_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    only = prefix_trie(none, spark.createDataFrame([(5,), (3,), (5,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]
