"""Source mixing: targets, exact budgets and stable choices."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wagerkit.llm import mixing

SCHEMA = "doc_id long, source string, text string"


@given(st.lists(st.tuples(st.integers(1, 60), st.integers(1, 9)), min_size=1, max_size=8, unique_by=lambda p: p[0]), st.data())
@settings(max_examples=200, deadline=None)
def test_budget_is_filled_as_far_as_possible(lengths, data):
    sizes, counts = (np.array(column, np.int64) for column in zip(*lengths))
    total = int((sizes * counts).sum())
    budget = data.draw(st.integers(0, total))
    taken = mixing.fit_budget(sizes, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    # proportional shares come first; what remains is filled as closely as any choice could
    floor = np.floor(counts * (budget / total)).astype(np.int64) if budget < total else counts
    reachable = {0}
    for size, spare in zip(sizes.tolist(), (counts - floor).tolist()):
        reachable = {r + k * size for r in reachable for k in range(spare + 1)}
    left = budget - int((floor * sizes).sum())
    assert int((taken * sizes).sum()) == budget - left + max(r for r in reachable if r <= left)


def test_large_budgets_are_met_to_the_word():
    generator = np.random.default_rng(1)
    sizes = np.unique(generator.integers(1, 20_000, 4000))
    counts = generator.integers(1, 50, sizes.size)
    budget = int((sizes * counts).sum() * 0.37)
    assert int((mixing.fit_budget(sizes, counts, budget) * sizes).sum()) == budget


@pytest.mark.parametrize(
    "sizes, expected",
    [([100, 100, 100], [50, 100, 150]), ([10, 290, 300], [30, 228, 342]), ([0, 60], [0, 60]), ([], []), ([0, 0], [0, 0])],
)
def test_targets_reshare_what_is_above_the_cap(sizes, expected):
    assert mixing.word_targets(sizes, [1, 2, 3][: len(sizes)]) == pytest.approx(expected)


def words(count):
    return " ".join(["w"] * count)


def test_each_source_meets_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANKED_TOGETHER", 40)
    rows = [(i, "big", words(3 + i % 5)) for i in range(900)] + [(1000 + i, "tiny", words(2)) for i in range(3)]
    rows += [(2000 + i, None, words(1 + i % 9)) for i in range(100)] + [(5, "big", None), (6, "big", ""), (7, "big", words(4))]
    rows += [(8, "big", words(6))] * 5 + [(None, "tiny", words(2))]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 AS size", "2 AS part")
    got = mixing.mix(documents).collect()
    again = mixing.mix(documents.repartition(3)).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, again))
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
        taken[r["target"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert target[8] == 24  # four documents of two words, three times each
    assert all(abs(words_taken - wanted) <= 1 for wanted, words_taken in taken.items())


def test_mixed_documents_keep_their_columns(spark):
    rows = [(1, "a", words(5)), (1, "a", words(5)), (2, "b", words(5)), (3, "b", None)]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 AS taken", "8 AS note")
    got = mixing.mixed_documents(documents).collect()
    assert set(got[0].asDict()) == {"doc_id", "source", "text", "note", "size", "source_size", "target", "taken"}
    assert sum(r["taken"] for r in got) == 15 and len({r["doc_id"] for r in got}) == len(got)
    assert mixing.mixed_documents(documents.limit(0)).collect() == []
