"""Connected components against a plain search, and how many passes long chains take."""

import random

from wagerkit.llm import components


def plain_components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def test_long_chains_take_few_passes(spark, monkeypatch):
    names = []
    staged = components.staged
    monkeypatch.setattr(components, "staged", lambda df, name: (names.append(name), staged(df, name))[1])
    order = list(range(2000, 3000))
    random.Random(3).shuffle(order)
    chains = [list(range(1000)), list(range(1999, 999, -1)), order]
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(3)).collect()
    assert {r["node"]: r["component"] for r in got} == plain_components(links) and len(got) == 3000
    assert names.count("next-labels") <= 20


def test_random_graphs(spark):
    dice = random.Random(4)
    links = [(dice.randrange(300), dice.randrange(300)) for _ in range(140)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == plain_components(links)


def test_no_links_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
