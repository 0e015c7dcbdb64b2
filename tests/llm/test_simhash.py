"""SimHash fingerprints, links and groups against brute-force versions."""

import random

import numpy as np
import pytest
import xxhash

from wagerkit.llm import simhash
from wagerkit.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\r\x0b\x0c" else c for c in lower).split(" ") if w]
    if not words:
        return 0
    n = min(3, len(words))
    values = [xxhash.xxh64(" ".join(words[i : i + n]).encode(), seed=42).intdigest() for i in range(len(words) - n + 1)]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))


def plain_groups(prints, most_bits):
    """Smallest reachable id per (id, fingerprint) row."""
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if bin(a ^ b).count("1") <= most_bits and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    return {(i, p): min(j for j, q in prints if q in group[p]) for i, p in prints}


@pytest.mark.parametrize(
    "text", [None, "", " \t\n", "one", "One two", "A b c", "É b  c\x0bd e f a b c a b c", "x " * 5000]
)
def test_fingerprint_matches_the_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("segments, most_bits", [(8, 2), (4, 2), (8, 1), (16, 2), (8, 0)])
def test_every_near_pair_shares_a_key(segments, most_bits):
    masks = simhash.key_masks(segments, most_bits)
    pairs = [(a, b) for a in range(64) for b in range(a + 1, 64)] if most_bits == 2 else [(a, a) for a in range(64)]
    for a, b in pairs if most_bits else []:
        difference = (1 << a) | (1 << b)
        assert any(difference & mask == 0 for mask in masks)


def test_groups_match_brute_force_with_many_near_copies(spark):
    chooser = random.Random(4)
    centre = chooser.getrandbits(64)
    prints = [(i, chooser.getrandbits(64)) for i in range(100, 140)]
    # one dense cluster, more than are ever paired, and a chain whose ends are far apart
    prints += [(i, centre ^ (1 << chooser.randrange(64)) ^ (1 << chooser.randrange(64))) for i in range(200, 400)]
    chain = chooser.getrandbits(64)
    for i in range(12):
        chain ^= 0b11 << (5 * i)
        prints.append((500 - i, chain))
    prints += prints[:3]
    signed = [(i, int(np.uint64(p).view(np.int64))) for i, p in prints]
    found = simhash.groups(spark.createDataFrame(signed, "doc_id long, bits long")).collect()
    component = {int(np.int64(r["bits"]).view(np.uint64)): r["component_id"] for r in found}
    for (_, p), smallest in plain_groups(prints, 2).items():
        assert component[p] == smallest


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(7, text), (3, text.upper()), (3, text.upper()), (9, None), (8, ""), (5, "alone here"), (None, text)]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS bits", "2 AS component_id")
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got} == {(7, 3), (3, 3), (9, 8), (8, 8), (5, 5), (None, 3)}
    assert {r["fingerprint"] for r in got if r["doc_id"] in (8, 9)} == {"0" * 16}


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (3, "a b c d", 1), (4, "A B C D", 2), (3, "quite another text of its own", 3), (1, None, 4), (2, "", 5)]
    documents = spark.createDataFrame(rows, SCHEMA + ", first int")
    got = [tuple(r) for r in simhash.keep_one_per_group(documents).collect()]
    assert sorted(got, key=lambda r: r[2]) == [rows[0], rows[3], rows[4]]
    assert simhash.keep_one_per_group(documents.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(101, 100), (100, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}
