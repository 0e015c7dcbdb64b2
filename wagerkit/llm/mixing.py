"""Mix sources to target weights by fitting whole documents into a word budget.

Each source gets a share of all words by weight, at most three times what it has. Its target
is met by whole passes over its documents plus a part of one more pass. That part is a
subset-sum problem over document lengths: documents are counted by exact length, every length
gives its proportional share, and bounded-knapsack dynamic programming fills what remains to
the word. Which documents of a length go in is decided by a seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wagerkit.llm.staging import staged
from wagerkit.sources import read_source

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 42
#: Budgets up to this many words are filled exactly; proportional shares reduce them that far.
EXACT_WORDS = 1 << 16
#: Documents of one source and length are ranked in groups of about this many.
RANKED_TOGETHER = 100_000

_WORD = r"[^\x20\x09-\x0D]+"


def word_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_COPIES) -> list[float]:
    """Share the total size out by weight, none above ``most`` times its own size.

    What capped sources leave over is shared again among the others until none is above.
    """
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        total = sum(weights[i] for i in free)
        capped = {i for i in free if left * weights[i] / total >= most * sizes[i]}
        if not capped:
            return [left * weights[i] / total if i in free else targets[i] for i in range(len(sizes))]
        for i in capped:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in capped)
        free -= capped
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come closest below ``budget``.

    ``sizes`` are distinct and positive; at most ``counts`` documents of each exist.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    share = counts * (budget / total)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    left = budget - int((taken * sizes).sum())
    for i in np.argsort(taken - share, kind="stable"):
        if left <= EXACT_WORDS:
            break
        if sizes[i] <= left and taken[i] < counts[i]:
            taken[i] += 1
            left -= int(sizes[i])

    # reached[w] is the last piece of a choice of w words, or -1; pieces are 1, 2, 4, ... documents
    pieces: list[tuple[int, int]] = []
    reached = np.full(left + 1, -1, np.int64)
    reached[0] = -2
    for i in np.flatnonzero((sizes <= left) & (taken < counts)):
        spare, many = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while spare > 0 and reached[left] == -1:
            many = min(many, spare)
            words = many * int(sizes[i])
            fresh = np.flatnonzero((reached[: left + 1 - words] != -1) & (reached[words:] == -1)) + words
            reached[fresh] = len(pieces)
            pieces.append((int(i), many))
            spare, many = spare - many, many * 2
    at = int(np.flatnonzero(reached != -1)[-1])
    while at:
        i, many = pieces[reached[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken


def mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """How often each document row enters the mix.

    Returns ``doc_id``, ``row_key`` (a hash of id, source and text), ``size`` (its words),
    ``source_size``, ``target`` (both of its source) and ``taken`` (words it contributes: 0 to
    3 times its size). Sources in code-point order, null last, have ``weights`` in turn. Null
    and blank texts have size 0 and contribute nothing; repeated rows count each.

    One row per source passes through the driver, and one per distinct length of a source
    through a task; documents never do.
    """
    rows = staged(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "source", "text").alias("row_key"),
        ),
        "sizes",
    )
    lengths = staged(rows.groupBy("source", "size").agg(F.count("*").alias("documents")), "lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("total")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["total"] for r in totals]
    targets = word_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    sources = rows.sparkSession.createDataFrame(
        [(r["source"], size, target) for r, size, target in zip(totals, sizes, targets)],
        "of_source string, source_size long, target double",
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        total, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
        passes = int(target // total) if total else 0
        group = group.sort_values("size").reset_index(drop=True)
        extra = np.zeros(len(group), np.int64)
        some = (group["size"] > 0).to_numpy()
        if some.any():
            counts = group["documents"].to_numpy(np.int64)[some]
            extra[some] = fit_budget(group["size"].to_numpy(np.int64)[some], counts, round(target - passes * total))
        return group.assign(passes=passes, extra=extra)

    plan = staged(
        lengths.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of_source")))
        .drop("of_source")
        .groupBy("source")
        .applyInPandas(
            choose,
            "source string, size long, documents long, source_size long, target double, passes long, extra long",
        ),
        "mix-plan",
    )
    plan = plan.withColumnsRenamed({"source": "of_source", "size": "of_size"})
    # a uniform number from 0 to 1 ranks the documents of a length; crowded lengths are ranked in parts
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key", "doc_id"), 11) / float(1 << 53)
    parts = F.ceil(F.col("documents") / RANKED_TOGETHER)
    planned = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size")))
        .withColumn("chance", chance)
        .withColumn("part", F.floor(F.col("chance") * parts))
    )
    part = ["of_source", "of_size", "part"]
    earlier = Window.partitionBy("of_source", "of_size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    crowded = (
        planned.where(parts > 1)
        .groupBy(*part)
        .agg(F.count("*").alias("here"))
        .select(*[F.col(c).alias(f"{c}_") for c in part], F.sum("here").over(earlier).alias("before"))
    )
    same_part = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in part]
    rank = F.row_number().over(Window.partitionBy(*part).orderBy("chance", "doc_id"))
    ranked = planned.join(crowded, same_part, "left").withColumn("rank", rank + F.coalesce("before", F.lit(0)))
    copies = F.col("passes") + (F.col("rank") <= F.col("extra")).cast("long")
    return ranked.select("doc_id", "row_key", "size", "source_size", "target", (F.col("size") * copies).alias("taken"))


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = SEED) -> DataFrame:
    """The documents that enter the mix, with ``size``, ``source_size``, ``target`` and
    ``taken`` added (replacing columns of those names). Rows that repeat id, source and text
    become one, which carries all their words."""
    added = ["size", "source_size", "target", "taken"]
    chosen = (
        mix(documents, weights, seed)
        .groupBy("row_key")
        .agg(*[F.max(c).alias(c) for c in added[:3]], F.sum("taken").alias("taken"))
        .where("taken > 0")
    )
    kept = [name for name in documents.columns if name.lower() not in added]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.xxhash64("doc_id", "source", "text").alias("row_key"))
    return rows.join(chosen, "row_key").dropDuplicates(["row_key"]).select("row.*", *added)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Words of every document in a mix of all sources weighted 1, 2, 3 in turn."""
    return mix(read_source(spark, source, "documents")).drop("row_key")
