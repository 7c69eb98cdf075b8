"""The compact leader record against hand-written expectations."""

import pytest

from kestrel.operators.keyed import leader_changes


@pytest.mark.parametrize("keys,want", [
    ("aaab", [(1, "a", "new")]),
    ("abba", [(1, "a", "new"), (2, "b", "tie"), (3, "b", "new"), (4, "a", "tie")]),
])
def test_only_changes_of_the_leading_set_are_reported(spark, keys, want):
    rows = [(i, "t", 0, i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "timestamp long, topic string, partition int, offset long, "
                                     "key_text string")
    assert sorted((r.step, r.key_text, r.kind) for r in leader_changes(df).collect()) == want
