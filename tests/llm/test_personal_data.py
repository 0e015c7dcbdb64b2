"""Personal data spans against plain regular expressions, and redaction. All data are invented."""

import hashlib
import re

import pytest

from wagerkit.llm import boosting, personal_data

SCHEMA = "doc_id long, text string"
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
        "card": 16 <= len(digits) <= 19 and luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    return [
        (kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(kind, m[0])
    ]


TEXTS = [
    None,
    "",
    "nothing here",
    "write to ann.b+c@mail.example.com or a@b, x@y.z@w.v, é@x.fr",
    "a@b.com_x@y.z and q@-.-",
    "hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8 and 0001.002.3.255 🙂 9.9.9.9",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111  1111",
    "two 4111111111111111 5500005555555559 in a row",
    "call +1 (829) 555-9504 or +12 or +49 (0) 30.",
    "+1 (569) 555-6633 4111111111111111",
    "1 2 " * 3000,
    "7" * 40000 + " a" + ".b" * 5000 + "@",
    "x" * 40000,
    "🙂 é ü +1 (829) 555-9504, 🙂@x.com",
]


def test_plain_finds_match_the_patterns(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA).selectExpr("*", "1 AS plain", "2 AS body")
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = plain_spans(text)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert [got[i][f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]
        assert set(listed) <= set(got[i]["spans"].split(","))


def test_lookalikes_are_learned_from_plain_finds(spark):
    good = [f"tell me +1 ({200 + i}) 555-{1000 + i} and go" for i in range(300)]
    bad = [f"token a{i}f5550{100000 + i}0c and go" for i in range(300)]
    rows = [*enumerate(good + bad), (1000, "ring (415) 555-2671 now"), (1001, "id x4155552671y now")]
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1000] == "phone:5:19"
    assert got[1001] == ""


def test_spelled_out_addresses_are_found_without_an_at_sign(spark):
    # made-up addresses; each stands alone in its text
    forms = [f"ann.lee{at}example{dot}com" for at in (" at ", "[at]", " (at) ") for dot in (".", " dot ", "[dot]", " (dot) ")]
    good = [f"write to user{i}@example.com today" for i in range(300)]
    bad = [f"token a{i}f5550{100000 + i}0c and go" for i in range(300)]
    rows = [*enumerate(good + bad), *((1000 + i, f"write: {form}, today") for i, form in enumerate(forms))]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents).collect()}
    assert [got[1000 + i] for i in range(len(forms))] == [f"email:7:{7 + len(form)}" for form in forms]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(documents).where("doc_id >= 1000").collect()}
    assert set(clean.values()) == {"write: [email], today"}


ORDINARY = """we met at cafe.com today
Visit us at example.com for details
Read more at wikipedia.org today
Contact us at example.com
email me at once, or look at example.org
order 1712345678 was shipped
population 1234567890 people
part 1001 2002 3003 4004
invoice 2023 0415 0001 7789 is due
see page 1234567890123
version 10.2.300.4 is out
stop at shop.de or at home""".splitlines()
PERSONAL = {
    "call 415-555-2671 now": "call [phone] now",
    "ring (415) 555-2671 now": "ring [phone] now",
    "write: ann.lee at example.com": "write: [email]",
    "write: ann [at] example [dot] com": "write: [email]",
    "write: ann at example dot com": "write: [email]",
    "card 4111 1111 1111 1111, thanks": "card [card], thanks",
    "from ann@example.com": "from [email]",
}


def test_ordinary_text_is_not_redacted(spark, small_dir):
    """Trees learn from the sample documents; the phrases above are made up and labelled by hand."""
    phrases = [*ORDINARY, *PERSONAL]
    known = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    documents = known.unionByName(spark.createDataFrame([(-1 - i, text) for i, text in enumerate(phrases)], SCHEMA))
    clean = {phrases[-1 - r["doc_id"]]: r["text"] for r in personal_data.redact(documents).where("doc_id < 0").collect()}
    assert {text: clean[text] for text in ORDINARY} == {text: text for text in ORDINARY}
    assert {text: clean[text] for text in PERSONAL} == PERSONAL


def test_redaction_keeps_everything_else(spark):
    rows = [
        (1, "a@b.com, then 🙂 10.0.0.1 and +1 (829) 555-9504!", "en", 99),
        (2, "nothing", "en", 7),
        (3, None, "de", None),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    got = [tuple(r) for r in personal_data.redact(documents).orderBy("doc_id").collect()]
    clean = "[email], then 🙂 [ip] and [phone]!"
    assert got == [(1, clean, "en", len(clean)), *rows[1:]]
    assert personal_data.redact(documents.drop("n_chars", "lang").limit(0)).collect() == []


def test_boosted_trees_learn_an_interaction():
    rows = [boosting.Counted((a, b), 100 * (a and not b), 100 * (not a or b)) for a in (False, True) for b in (False, True)]
    model = boosting.fit(rows)
    assert [model.score(r.features) >= model.threshold for r in rows] == [False, False, True, False]
    assert boosting.fit([boosting.Counted((True,), 5, 0)]) is None


@pytest.mark.parametrize("text", ["1 2 " * 20000, "a." * 50000 + "@"])
def test_long_runs_do_not_exhaust_the_stack(spark, text):
    assert personal_data.find_personal_data(spark.createDataFrame([(1, text)], SCHEMA)).count() == 1
