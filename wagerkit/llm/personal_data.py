"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the plain forms. High-recall generators also propose look-alikes: phone
numbers without a plus sign, cards with other separators, spelled-out e-mail addresses. Boosted
trees score those from their format and surroundings. They learn from the data itself: plain
finds are the good examples; candidates stuck inside longer words, failing a checksum or range,
or without anything that marks them as personal are the bad ones. A calibrated threshold picks
which further spans to report. Ordinary text such as "met at cafe.com" or "order 1712345678" has
no such mark and is never taken for personal data.

Everything is built-in column functions; no Python runs on the executors. Repeated groups in
the patterns are possessive, so the regular expression engine never backtracks or recurses on
long runs, and each pattern matches exactly what its plain greedy form would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerkit.llm.boosting import Counted, Model, fit
from wagerkit.llm.staging import staged
from wagerkit.sources import read_source

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Look-alikes: sixteen digits in fours, ten to thirteen digits in a phone's grouping, and
#: addresses with "at" and "dot" spelled out.
CARD_LIKE = r"(?<![0-9])[0-9]{4}(?:[ ./-]?[0-9]{4}){3}(?![0-9])"
PHONE_LIKE = r"(?<![0-9])[+]?(?:[0-9]{1,3}[ ./-]?)?[(]?[0-9]{3}[)]?[ ./-]?[0-9]{3}[ ./-]?[0-9]{4}(?![0-9])"
MAIL_LIKE = (
    rf"(?<!{_LOCAL}){_LOCAL}++(?: ?+(?:[(\[]at[)\]]|@) ?+| at )[A-Za-z0-9-]++"
    r"(?:(?: ?+[(\[]dot[)\]] ?+| dot |\.)[A-Za-z0-9-]++)++"
)
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ALL_BYTES = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"
#: What a text must hold for a pattern to be tried at all; every match contains a match of its hint.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": "[+]"}
MAIL_LIKE_HINT = r"@|[(\[]at[)\]]| at "
_SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def matches(text: Column, pattern: str, hint: str) -> Column:
    """All matches of a pattern in order: start and end (code points, end exclusive), value,
    and the characters around it (up to 24 before, one after). Texts without a match of the
    much simpler pattern ``hint`` are passed over."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(
        found.alias("value"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next")
    )

    def extend(done: Column, piece: Column) -> Column:
        start = done["at"] + F.char_length(piece["gap"])
        end = start + F.char_length(piece["value"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            piece["value"].alias("value"),
            F.right(piece["gap"], F.lit(24)).alias("before"),
            F.left(piece["next"], F.lit(1)).alias("after"),
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(_SPAN)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), extend, lambda done: done["spans"])
    return F.when(text.rlike(hint) & text.rlike(pattern), spans).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn checksum of a string of digits."""

    def doubled(digit: Column, place: Column) -> Column:
        twice = digit * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    each = F.transform(F.sequence(F.lit(1), F.char_length(digits)), lambda i: F.substr(F.reverse(digits), i, F.lit(1)).cast("int"))
    return F.aggregate(F.transform(each, doubled), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """What a match of a kind's pattern must also satisfy."""
    count = F.char_length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": value.rlike(_ALL_BYTES),
        "card": F.when(count.between(16, 19), passes_luhn(_digits(value))).otherwise(False),
        "phone": count.between(8, 15),
    }[kind]


def _plain_spans_of(kind: str, text: Column) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    valid = F.filter(matches(text, PATTERNS[kind], HINTS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(number, m["start"].alias("start"), m["end"].alias("end")))


def plain_spans(text: Column) -> Column:
    """Spans of the exact patterns, by kind and then start: array of (kind, start, end), kind
    being a position in KINDS."""
    return F.concat(*[_plain_spans_of(kind, text) for kind in KINDS])


def _count_of(kind: str) -> Column:
    number = KINDS.index(kind)
    return F.size(F.filter("plain", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")


#: Yes/no features of a candidate (value, digits, surroundings) for the boosted trees.
FEATURES = {
    "spelled": lambda c: c["value"].rlike("[A-Za-z]"),
    "inside_word": lambda c: c["before"].rlike("[\\p{L}0-9_=\"+]$") | c["after"].rlike("^[\\p{L}0-9_\"]"),
    "separated": lambda c: c["value"].rlike("[0-9][^0-9]+[0-9]+[^0-9]+[0-9]"),
    "dotted_quad": lambda c: c["value"].rlike("^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$"),
    "in_byte_range": lambda c: c["value"].rlike(_ALL_BYTES),
    "phone_length": lambda c: F.char_length(_digits(c["value"])).between(8, 15),
    "long_phone": lambda c: F.char_length(_digits(c["value"])).between(10, 13),
    "card_length": lambda c: F.char_length(_digits(c["value"])).between(16, 19),
    "checksum": lambda c: F.when(F.char_length(_digits(c["value"])).between(16, 19), passes_luhn(_digits(c["value"]))).otherwise(False),
    "domain_ending": lambda c: c["value"].rlike("(?i)(?:[.]|dot[)\\]]? ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"),
    "named_before": lambda c: c["before"].rlike("(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa|host|server)[^\\p{L}]*$"),
    "supported": lambda c: _supported(c["value"], c["before"]),
}
NAMED = "(?i)(?:mail|contact|phone|tel|call|fax|mobile|card|visa)[^\\p{L}]*$"
COMMON_WORDS = "(?i)^(?:us|me|him|her|them|it|more|now|here|out|online|live|and|or|is|are) at "


def _supported(value: Column, before: Column) -> Column:
    """Whether anything marks a candidate as personal: an at sign, a spelled-out dot, a name with
    a dot or digit, a number's grouping or checksum, or a word such as "call" before it."""
    named, digits = before.rlike(NAMED), _digits(value)
    mail = value.rlike("@|[(\\[](?:at|dot)[)\\]]| dot |^[A-Za-z]*[0-9._%+-]") | (named & ~value.rlike(COMMON_WORDS))
    card = F.when(F.char_length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    number = F.when(F.char_length(digits) >= 16, card).otherwise(~value.rlike("^[0-9]+$"))
    return F.when(value.rlike("[A-Za-z]"), mail).otherwise(number | named)


def _candidates(text: Column, plain: Column) -> Column:
    """Proposed spans with their features; ``known`` marks those that a plain span covers."""
    proposed = F.concat(
        matches(text, CARD_LIKE, "[0-9]"), matches(text, PHONE_LIKE, "[0-9]"), matches(text, MAIL_LIKE, MAIL_LIKE_HINT)
    )

    def described(c: Column) -> Column:
        kind = F.when(c["value"].rlike("[A-Za-z]"), 0).when(c["value"].rlike(_ALL_BYTES), 1)
        kind = kind.when(F.char_length(_digits(c["value"])) >= 16, 2).otherwise(3)
        known = F.exists(plain, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
        features = [F.coalesce(test(c), F.lit(False)).alias(name) for name, test in FEATURES.items()]
        return F.struct(kind.alias("kind"), c["start"].alias("start"), c["end"].alias("end"), known.alias("known"), *features)

    return F.transform(proposed, described)


def _with_candidates(documents: DataFrame, *kept: Column) -> DataFrame:
    """``kept`` columns, then the plain spans and candidates of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(*kept, text.alias("body")).select("*", plain_spans(F.col("body")).alias("plain"))
    return rows.select("*", _candidates(F.col("body"), F.col("plain")).alias("candidates"))


def train(rows: DataFrame) -> Model | None:
    """Fit the trees to counts of feature combinations over all candidates in ``rows``.

    None (and so no further spans) where the data hold no good or no bad examples.
    """
    c = F.col("c")
    bad = (
        c["inside_word"]
        | (c["card_length"] & ~c["checksum"])
        | (c["dotted_quad"] & ~c["in_byte_range"])
        | (c["spelled"] & ~c["domain_ending"])
        | ~c["supported"]
    )
    counts = (
        rows.select(F.explode("candidates").alias("c"))
        .groupBy(*[c[name].alias(name) for name in FEATURES])
        .agg(F.count_if(c["known"]).alias("good"), F.count_if(~c["known"] & bad).alias("bad"))
        .where("good + bad > 0")
    )
    return fit([Counted(tuple(row[: len(FEATURES)]), row["good"], row["bad"]) for row in counts.collect()])


def _further_spans(model: Model | None) -> Column:
    """Supported candidates that no plain span covers and whose score reaches the threshold."""
    if model is None:
        return F.array().cast("array<struct<kind:int,start:int,end:int>>")
    names = list(FEATURES)
    chosen = F.filter(
        "candidates", lambda c: ~c["known"] & c["supported"] & (model.column(lambda i: c[names[i]]) >= model.threshold)
    )
    return F.transform(chosen, lambda c: F.struct(c["kind"], c["start"], c["end"]))


def _all_spans(model: Model | None) -> Column:
    return F.array_sort(F.array_distinct(F.concat("plain", _further_spans(model))))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data per document row: doc_id, the number of plain finds of each kind, a digest
    of their list, and all spans. Null and empty texts have none; repeated rows are returned
    each; other columns are ignored."""
    found = staged(_with_candidates(documents, F.col("doc_id")).drop("body"), "personal-data")
    model = train(found)
    return found.select(
        "doc_id",
        *[_count_of(kind) for kind in KINDS],
        F.sha2(_listed(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
        _listed(_all_spans(model)).alias("spans"),
    )


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in square brackets.

    ``n_chars``, where present, is brought up to date; all other columns stay as they are, and
    so does a text without personal data. Overlapping spans are covered by the first one's tag.
    Numbers that pass for cards but begin with a digit that no card issuer uses are left alone.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in documents.columns]).alias("row")
    # spans are searched for once; training and replacing then read them back
    found = staged(_with_candidates(documents, whole).drop("body"), "personal-data")
    model = train(found)
    found = found.withColumn("body", F.coalesce("row.text", F.lit("")))
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    issued = F.filter(
        _all_spans(model), lambda s: (s["kind"] != 2) | F.substr("body", s["start"] + 1, F.lit(1)).between("2", "6")
    )
    spans = F.array_sort(F.transform(issued, lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substr(F.col("body"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        tag = F.when(span["start"] >= done["at"], F.get(names, span["kind"])).otherwise("")
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.array(gap, tag)).alias("parts")
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substr(F.col("body"), done["at"] + 1))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rows = found.select("row", "body", spans.alias("spans"))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, replace, finish)).otherwise(F.col("row.text"))
    rows = rows.select("row", clean.alias("clean"))
    fresh = {"text": F.col("clean"), "n_chars": F.when(F.col("clean").eqNullSafe(F.col("row.text")), F.col("row")["n_chars"]).otherwise(F.char_length("clean")) if "n_chars" in documents.columns else None}
    return rows.select(
        *[
            (fresh[f.name].cast(f.dataType) if f.name in fresh else F.col("row")[f.name]).alias(f.name)
            for f in documents.schema.fields
        ]
    )


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document's whole text."""
    return find_personal_data(read_source(spark, source, "documents"))
