"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as a few symbols (insult, threat, target, negation, reported speech, clause
end, other) and small transducers run over them side by side. Their composition weighs each
insult by its setting: aimed at somebody it counts more, negated or reported less, and a
threat counts once it meets a target in its clause. The document's score is a calibrated sum
over matched clauses.

Insults differ by language and fashion, so their list is learned from labelled texts: words
and word beginnings that toxic texts use in many settings and clean texts hardly ever.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.llm.samples import labelled_texts, split_of
from wagerkit.llm.tasks import map_batches
from wagerkit.llm.words import MARK, WORD, Tokens, mix, tokens_of
from wagerkit.sources import read_source

TRAINING_ROWS = 20_000
REJECT = 0.7

# Word lists of the grammar in English, German, Spanish and French.
INSULTS = "idiot moron stupid loser scum trash arschloch trottel schlampe pendejo imbécil estúpido connard salaud crétin"
THREATS = "kill murder hurt töten umbringen matar matarte tuer frapper"
TARGETS = "you your he she they them du dich dir ihr usted tú ellos tu toi vous"
NEGATIONS = "not never isn't nicht kein keine nie nunca jamás ne jamais pas"
REPORTS = "said says called wrote sagte nannte dijo llamó appelé disait"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

#: Transducers: state -> {symbol: next state}; symbols not listed lead to the entry for None.
#: A state's weight multiplies an insult (or a threat) that is read in it.
MACHINES = {
    "target": ({0: {TARGET: 1, None: 0}, 1: {END: 0, None: 1}}, {0: 1.0, 1: 1.25}),
    "negation": (
        {0: {NEGATION: 1, None: 0}, 1: {NEGATION: 1, END: 0, None: 2}, 2: {NEGATION: 1, None: 0}},
        {0: 1.0, 1: 0.3, 2: 0.3},
    ),
    "report": ({0: {REPORT: 1, None: 0}, 1: {END: 0, None: 1}}, {0: 1.0, 1: 0.6}),
}
THREAT_WEIGHT = 4.0

_PREFIXES = (4, 5, 6)
_SETTINGS = 4
_LEAST_WEIGHT, _MOST_WEIGHT = 3.0, 6.0


class Grammar(NamedTuple):
    """Learned insult weights by unit hash (sorted), and the score's calibration."""

    units: np.ndarray
    weights: np.ndarray
    slope: float = 1.5
    offset: float = -3.0


def _hashes(words: str) -> np.ndarray:
    found = next(tokens_of([words]))
    return found.hashes[found.classes == WORD]


def _marks(text: str) -> np.ndarray:
    return next(tokens_of([text])).hashes


def _symbol_table() -> tuple[np.ndarray, np.ndarray]:
    pairs = [
        (h, symbol)
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
        for h in _hashes(words)
    ] + [(h, END) for h in _marks(". ! ? ; : ... !! ?!")]
    pairs = sorted(dict(pairs).items())
    return np.array([p[0] for p in pairs], np.uint64), np.array([p[1] for p in pairs], np.int8)


_KNOWN, _SYMBOLS = _symbol_table()


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted hash in a sorted table, 0 where it is missing."""
    if keys.size == 0:
        return np.zeros(wanted.shape, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), keys.size - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _units(tokens: Tokens) -> np.ndarray:
    """Each token as a whole and by its beginnings, one row per kind; marks are 0."""
    whole = np.where(tokens.classes == WORD, tokens.hashes, np.uint64(0))
    return np.vstack([whole, np.where(tokens.classes == WORD, tokens.prefixes, np.uint64(0))])


def clause_weight(symbols: Sequence[int], weights: Sequence[float]) -> float:
    """Total weight of insults and threats in a run of symbols, by the composed transducers."""
    states = dict.fromkeys(MACHINES, 0)
    total, threat = 0.0, 0.0
    for symbol, weight in zip(symbols, weights):
        factor = {name: MACHINES[name][1][state] for name, state in states.items()}
        calm = factor["negation"] * factor["report"]
        for name, (moves, _) in MACHINES.items():
            move = moves[states[name]]
            states[name] = move.get(symbol, move[None])
        if symbol == INSULT:
            total += weight * calm * factor["target"]
        elif symbol == THREAT:
            threat = THREAT_WEIGHT * calm
        elif symbol == END:
            threat = 0.0
        if threat and states["target"]:
            total += threat
            threat = 0.0
    return total


def document_weight(tokens: Tokens, grammar: Grammar) -> float:
    """Sum over the clauses of a text that hold an insult or a threat; 0 for an empty text."""
    if tokens.hashes.size == 0:
        return 0.0
    weights = _look_up(grammar.units, grammar.weights, _units(tokens)).max(axis=0)
    symbols = _look_up(_KNOWN, _SYMBOLS, tokens.hashes)
    symbols[weights > 0] = INSULT
    hits = np.flatnonzero((symbols == INSULT) | (symbols == THREAT))
    if hits.size == 0:
        return 0.0
    ends = np.concatenate([[-1], np.flatnonzero(symbols == END), [symbols.size]])
    clauses = np.unique(np.searchsorted(ends, hits))
    return sum(
        clause_weight(symbols[low:high].tolist(), weights[low:high].tolist())
        for low, high in zip(ends[clauses - 1] + 1, ends[clauses])
    )


def learn_units(rows: Iterator[tuple[Tokens, float]]) -> tuple[np.ndarray, np.ndarray]:
    """Insult units and weights from (tokens, label) rows that come with all toxic ones first.

    A unit's support is the number of different words it follows in toxic texts, not its
    count, so that copies of one text do not make its every word an insult. Its weight is the
    log ratio of its rates in toxic and clean texts.
    """
    seeds = _hashes(INSULTS)
    pairs: list[np.ndarray] = []
    units, support = np.empty(0, np.uint64), np.empty(0)
    toxic, clean, counts = 1, 1, None
    for tokens, target in rows:
        found = _units(tokens)
        if target:
            toxic += tokens.hashes.size
            before = np.concatenate([[np.uint64(0)], tokens.hashes[:-1]]) if tokens.hashes.size else tokens.hashes
            both = np.vstack([found.ravel(), mix(found * np.uint64(3) + before).ravel()])[:, found.ravel() != 0]
            pairs.append(both[:, np.unique(both[1], return_index=True)[1]])
            continue
        if counts is None:
            units, support = _supported(pairs)
            counts, pairs = np.zeros(units.size), []
        clean += tokens.hashes.size
        if units.size:
            at = np.minimum(np.searchsorted(units, found), units.size - 1)
            counts += np.bincount(at[units[at] == found], minlength=units.size)
    if counts is None:
        units, support = _supported(pairs)
        counts = np.zeros(units.size)
    weights = np.log((support + 0.5) / toxic) - np.log((counts + 0.5) / clean)
    chosen = weights >= _LEAST_WEIGHT
    learned = dict(zip(units[chosen].tolist(), np.minimum(weights[chosen], _MOST_WEIGHT).tolist()))
    table = sorted(({int(s): _LEAST_WEIGHT for s in seeds} | learned).items())
    return np.array([t[0] for t in table], np.uint64), np.array([t[1] for t in table])


def _supported(pairs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Units that follow at least a few different words, with that number."""
    if not pairs:
        return np.empty(0, np.uint64), np.empty(0)
    both = np.concatenate(pairs, axis=1)
    units, settings = np.unique(both[0][np.unique(both[1], return_index=True)[1]], return_counts=True)
    return units[settings >= _SETTINGS], settings[settings >= _SETTINGS]


def calibrate(weights: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from log(1 + weight) to the label, lightly regularised."""
    x = np.column_stack([np.log1p(weights), np.ones(weights.size)])
    prior = np.array([Grammar._field_defaults["slope"], Grammar._field_defaults["offset"]])
    now = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ now, -35, 35)))
        gradient = x.T @ (p - targets) + 0.1 * (now - prior)
        now = now - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient)
    return float(max(now[0], 0.1)), float(now[1])


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Grammar:
    """Learn the insult units and the calibration from at most ``rows`` labelled documents.

    The bounded sample is read by one task, toxic texts first. Without labels the grammar
    keeps its built-in word lists and default calibration.
    """
    sample = labelled_texts(documents, labels, label, rows)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            row
            for batch in batches
            for row in zip(
                tokens_of(batch.column("text").to_pylist(), _PREFIXES), batch.column("target").to_pylist()
            )
        )
        units, weights = learn_units(stream)
        yield pa.RecordBatch.from_arrays([pa.array(units.view(np.int64)), pa.array(weights)], names=["unit", "weight"])

    toxic_first = sample.repartition(1).sortWithinPartitions(F.desc("target"), "order").select("target", "text")
    found = map_batches(toxic_first, learn, "unit long, weight double").toPandas()
    if found.empty:
        units, weights = learn_units(iter(()))
    else:
        units, weights = found["unit"].to_numpy(np.int64).view(np.uint64), found["weight"].to_numpy()
    grammar = Grammar(units, weights)

    known = _with_weight(sample.select("target", "text"), grammar, "target").toPandas()
    return grammar._replace(**dict(zip(("slope", "offset"), calibrate(known["weight"], known["target"]))))


def _with_weight(rows: DataFrame, grammar: Grammar, kept: str) -> DataFrame:
    """Column ``kept`` of ``rows`` and the grammar's weight of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = _weights(batch.column("text").to_pylist(), grammar)
            yield pa.RecordBatch.from_arrays([batch.column(kept), pa.array(weights)], names=[kept, "weight"])

    kind = rows.schema[kept].dataType.simpleString()
    return map_batches(rows.select(kept, "text"), run, f"{kept} {kind}, weight double")


def _weights(texts: Sequence[str | None], grammar: Grammar) -> np.ndarray:
    found = (document_weight(tokens, grammar) for tokens in tokens_of(texts, _PREFIXES))
    return np.fromiter(found, np.float64, len(texts))


def score(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """Probability that each whole text is toxic: columns doc_id and score.

    Null and empty texts match no clause and get the lowest score. Repeated rows are scored
    each; other columns of ``documents`` are ignored.
    """
    chance = 1 / (1 + F.exp(-(F.log1p("weight") * grammar.slope + grammar.offset)))
    return _with_weight(documents, grammar, "doc_id").select("doc_id", chance.alias("score"))


def keep_civil(documents: DataFrame, grammar: Grammar, reject: float = REJECT) -> DataFrame:
    """The rows of ``documents`` whose toxicity score is below ``reject``, unchanged."""
    limit = np.expm1((np.log(reject / (1 - reject)) - grammar.offset) / grammar.slope)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array(_weights(text.to_pylist(), grammar) < limit))

    return map_batches(documents, run, documents.schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the documents that may be learned from: two thirds of the ids."""
    return labels.where(~_held_out())


def _held_out():
    return F.coalesce(split_of(F.col("doc_id"), 3) == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of every document, with a third of the ids held out of training.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7).
    """
    documents, labels = read_source(spark, source, "documents"), read_source(spark, source, "labels")
    grammar = train(documents, training_labels(labels))
    return score(documents, grammar).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted")
    )
