"""Quality and toxicity classifiers: held-out accuracy on the sample tables, and odd rows."""

import numpy as np
import pytest

from tests.conftest import data_root
from wagerkit.llm import quality, toxicity
from wagerkit.llm.words import tokens_of

SCHEMA = "doc_id long, text string"


def held_out_rates(result, labels, label):
    """Share of predicted ones among held-out documents labelled 1, and among those labelled 0."""
    rows = result.where("held_out").join(labels.select("doc_id", label), "doc_id").collect()
    return tuple(np.mean([r["predicted"] for r in rows if r[label] == value]) for value in (1, 0))


@pytest.fixture(scope="module")
def middle_dir():
    return str(data_root() / "sf0.1")


def test_quality_holds_on_unseen_documents(spark, middle_dir):
    result = quality.document_quality(spark, middle_dir)
    good, bad = held_out_rates(result, spark.read.parquet(f"{middle_dir}/labels.parquet"), "quality")
    assert good > 0.97 and bad < 0.05


def test_toxicity_holds_on_unseen_documents(spark, middle_dir):
    result = toxicity.document_toxicity(spark, middle_dir)
    toxic, clean = held_out_rates(result, spark.read.parquet(f"{middle_dir}/labels.parquet"), "toxic")
    assert toxic > 0.85 and clean < 0.01


@pytest.mark.parametrize("module, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows_are_all_scored(spark, module, label):
    rows = [(1, None), (1, None), (None, "some text"), (2, ""), (3, " \n"), (4, "word " * 300_000), (5, "fine words")]
    documents = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS score", "1 AS weight", "2 AS target")
    labels = spark.createDataFrame([(1, 1), (1, 0), (5, 0), (None, 1), (9, None)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        result = module.score(documents, module.train(documents, known)).collect()
        assert len(result) == len(rows)
        assert all(0 <= r["score"] <= 1 for r in result)
    assert module.score(documents.limit(0), module.train(documents, labels)).collect() == []


def symbols(text, grammar=None):
    return toxicity.document_weight(next(tokens_of([text], (4, 5, 6))), grammar or GRAMMAR)


GRAMMAR = toxicity.Grammar(*toxicity.learn_units(iter(())))


def test_setting_changes_an_insults_weight():
    """The sentences are invented for the test."""
    plain = symbols("what an idiot")
    assert symbols("you are an idiot") > plain > symbols("they said idiot") > 0
    assert plain > symbols("not an idiot") > 0
    assert symbols("not here. what an idiot") == plain
    assert symbols("a calm and friendly sentence") == 0


def test_threats_need_a_target():
    """The sentences are invented for the test."""
    assert symbols("i will kill you") > symbols("i will not kill you") > 0
    assert symbols("we kill the lights. you stay") == 0


def test_copies_of_a_toxic_text_do_not_make_its_words_insults():
    """All words are invented."""
    copied = "zorble found the quiet harbour"
    settings = [f"w{i} grumfel x{i}" for i in range(30)]
    clean = [f"w{i} good x{i}" for i in range(300)]
    texts = [copied] * 30 + settings + clean
    units, weights = toxicity.learn_units(
        zip(tokens_of(texts, (4, 5, 6)), [1.0] * 60 + [0.0] * 300)
    )
    grammar = toxicity.Grammar(units, weights)
    assert symbols("some grumfel here", grammar) > 0
    assert symbols("some grumfy here", grammar) > 0
    assert symbols("the zorble harbour", grammar) == 0


def test_ftrl_ignores_useless_features():
    rows = [(np.array([i % 2, 5]), np.array([0.7, 0.7]), float(i % 2)) for i in range(400)]
    model = quality.fit_ftrl(rows)
    weights = model.dense()
    assert weights[1] > 1 > -1 > weights[0]
    assert abs(weights[5]) < 0.2


def test_civil_documents_stay_as_they_are(spark):
    """The insult is invented input."""
    rows = [(1, "a friendly text", "en"), (2, "you idiot, you moron, you idiot and moron", "en"), (3, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA + ", lang string")
    got = toxicity.keep_civil(documents, GRAMMAR).collect()
    assert [tuple(r) for r in got] == [rows[0], rows[2]]
