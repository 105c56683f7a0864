"""Personal data in texts, by weak supervision, in DataFrame and SQL functions only.

Patterns with strict formats find emails, network addresses, card numbers and
phone numbers.  Looser patterns propose further spans: phone numbers without a
country code and addresses written out with "at" and "dot".  Three kinds of
labelers vote on every span: its format (strict or not), a gazetteer (known
domain endings, well-formed area codes), and the words before it.  Expectation-
maximisation finds from their agreement how reliable each labeler is, and a
span classifier over simple features is trained on the resulting
probabilities.  Strict spans always count; a proposed one counts if the
classifier is sure enough.

Only counts of distinct vote and feature patterns leave the cluster, and there
are as many of these at any table size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.common import id_and_text, stored

KINDS = ("email", "ip", "card", "phone")
MAIL = "A-Za-z0-9._%+-"
# Kind, whether the format is strict, pattern, and a cheap test that a text
# can have a match.  Possessive repeats and the looks behind keep the search
# linear on long runs of one character; the matches are the same.
PATTERNS = (
    ("email", True, rf"(?:\G|(?<![{MAIL}]))[{MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    ("ip", True, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]"),
    ("card", True, r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", "[0-9]"),
    ("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    ("email", False, r"(?i)(?<![\w.])[\w.]{1,64}\x20?[(\[]at[)\]]\x20?[\w-]{1,64}(?:\x20?[(\[]dot[)\]]\x20?[\w-]{1,64})++", r"(?i)[(\[]at[)\]]"),
    ("phone", False, r"(?<![\w+).-]|\)\x20|[0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])", "[0-9]"),
)
# What a match must satisfy besides its pattern.
VALID = {
    "email": lambda m: m.isNotNull(),
    "ip": lambda m: m.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:[.]|$)){4}$"),
    "card": lambda m: F.length(F.translate(m, " -", "")).between(16, 19) & F.call_function("luhn_check", F.translate(m, " -", "")),
    "phone": lambda m: F.length(F.regexp_replace(m, "[^0-9]", "")).between(8, 15),
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse)\b",
    "card": r"(?i)\b(?:card|visa|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
}
BEFORE = 30
RUN = 256
SPANS = "array<struct<kind:string,strict:boolean,start:int,stop:int,m:string,before:string>>"
LABELERS = ("format", "gazetteer", "context")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_running(rows: Column, values: Column, total: Callable[[Column], Column], use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of every row of an array and the total (a sum or a maximum from 0) of the values before it.

    Totals are kept for every RUN rows, and those in between are added anew, so
    the work doesn't grow with the square of the number of rows.
    """
    def runs(given: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(given), F.lit(1)), F.lit(RUN))
        return F.transform(starts, lambda at: total(F.slice(given, at, RUN)))

    def before_runs(each: Column) -> Column:
        first = F.array(F.lit(0))
        return F.aggregate(each, first, lambda seen, one: F.concat(seen, F.array(total(F.array(F.element_at(seen, -1), one)))))

    def each_row(given: Column, before: Column) -> Column:
        def at(row: Column, i: Column) -> Column:
            inside = total(F.slice(given, i - i % RUN + 1, i % RUN))
            return use(row, total(F.array(F.element_at(before, F.floor(i / RUN).cast("int") + 1), inside)))

        return F.transform(rows, at)

    return let(values, lambda given: let(let(runs(given), before_runs), lambda before: each_row(given, before)))


def spans_of(kind: str, strict: bool, pattern: str, test: str) -> Column:
    """Valid matches of one pattern in ``text``, with their positions in code points.

    The text between matches comes from splitting at the same pattern, so the
    lengths of all parts before a match give where it begins.
    """
    text = F.col("text")
    none = F.array().cast(SPANS)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )

    def located(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), start.alias("start"),
            (start + F.length(part["match"])).alias("stop"), part["match"].alias("m"),
            F.right(part["gap"], F.lit(BEFORE)).alias("before"),
        )

    def found(cut: Column) -> Column:
        lengths = F.transform(cut, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0)))
        spans = with_running(cut, lengths, lambda many: F.aggregate(many, F.lit(0), lambda a, b: a + b), located)
        return F.filter(spans, lambda span: span["m"].isNotNull() & VALID[kind](span["m"]))

    can_match = F.contains(text, F.lit(test)) if test == "@" else text.rlike(test)
    return F.when(can_match, let(parts, found)).otherwise(none)


def overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["stop"]) & (other["start"] < one["stop"])


def candidates(docs: DataFrame) -> DataFrame:
    """Add ``strict`` and ``proposed``: arrays of spans; proposals never overlap strict spans."""
    strict = F.concat(*[spans_of(*p) for p in PATTERNS if p[1]])
    loose = F.concat(*[spans_of(*p) for p in PATTERNS if not p[1]])
    return docs.withColumn("strict", strict).withColumn("loose", loose).withColumn(
        "proposed", F.filter("loose", lambda s: ~F.exists("strict", lambda b: overlaps(s, b)))
    ).drop("loose")


def votes(span: Column) -> list[Column]:
    """Each labeler's vote on a span: 1 for personal data, 0 against, -1 for no opinion."""
    kind, text = span["kind"], span["m"]
    listed = (
        F.when(kind == "email", text.rlike(r"(?i)(?:\.|dot[)\]]\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$"))
        .when(kind == "phone", ~text.rlike(r"^\(?[01]"))
        .when(kind == "card", text.rlike("^[3-6]"))
    )
    context = F.lit(False)
    for name, words in CONTEXT.items():
        context = F.when(kind == name, span["before"].rlike(words)).otherwise(context)
    return [
        span["strict"].cast("int"),
        F.coalesce(listed.cast("int"), F.lit(-1)),
        F.when(context, 1).otherwise(-1),
    ]


def features(span: Column) -> list[Column]:
    """What the final classifier sees of a span, each as a short text."""
    text = span["m"]
    return [
        F.concat(F.lit("kind="), span["kind"]),
        F.concat(F.lit("digits="), F.least(F.length(F.regexp_replace(text, "[^0-9]", "")), F.lit(20)).cast("string")),
        F.concat(F.lit("brackets="), text.rlike(r"[(\[]").cast("string")),
        F.concat(F.lit("listed="), votes(span)[1].cast("string")),
        F.concat(F.lit("context="), votes(span)[2].cast("string")),
    ]


class SpanModel(NamedTuple):
    reliability: dict[str, tuple[float, float]]
    prior: float
    weights: dict[str, float]


def fit(patterns: list[tuple[tuple[int, ...], tuple[str, ...], int]], rounds: int = 50) -> SpanModel:
    """Labeler reliabilities by expectation-maximisation, then feature weights.

    ``patterns`` lists votes, features and how many spans have them.  A
    labeler's reliability is how often it votes 1 on personal data and on
    other spans; the counts begin at what a careful labeler would do.
    """
    start = {name: (8.0, 2.0, 2.0, 8.0) for name in LABELERS}
    rates = {name: (0.8, 0.2) for name in LABELERS}
    prior, belief = 0.5, {}
    for _ in range(rounds):
        for given, _, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for name, vote in zip(LABELERS, given):
                if vote >= 0:
                    yes, no = rates[name]
                    odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
            belief[given] = 1 / (1 + math.exp(-odds))
        total = sum(n for *_, n in patterns)
        prior = (1 + sum(belief[v] * n for v, _, n in patterns)) / (2 + total)
        for k, name in enumerate(LABELERS):
            yes_true, no_true, yes_false, no_false = start[name]
            for given, _, n in patterns:
                if given[k] == 1:
                    yes_true, yes_false = yes_true + belief[given] * n, yes_false + (1 - belief[given]) * n
                elif given[k] == 0:
                    no_true, no_false = no_true + belief[given] * n, no_false + (1 - belief[given]) * n
            rates[name] = (yes_true / (yes_true + no_true), yes_false / (yes_false + no_false))
    good, bad = Counter(), Counter()
    sums = defaultdict(float)
    for given, seen, n in patterns:
        for feature in seen:
            good[feature] += belief[given] * n
            bad[feature] += (1 - belief[given]) * n
        sums[True] += belief[given] * n
        sums[False] += (1 - belief[given]) * n
    weights = {
        f: math.log((good[f] + 1) / (sums[True] + 2)) - math.log((bad[f] + 1) / (sums[False] + 2)) for f in good
    }
    return SpanModel(rates, prior, weights)


def learn(found: DataFrame) -> SpanModel:
    """Fit the model on all spans of a table made by ``candidates``."""
    spans = found.select(F.explode(F.concat("strict", "proposed")).alias("span"))
    counted = spans.groupBy(F.array(*votes(F.col("span"))).alias("v"), F.array(*features(F.col("span"))).alias("f")).count()
    return fit([(tuple(r["v"]), tuple(r["f"]), r["count"]) for r in counted.collect()])


def positions(spans: Column) -> Column:
    """Spans reduced to where they are and of which kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind")))


def decided(found: DataFrame, model: SpanModel, least: float = 0.9) -> DataFrame:
    """Add ``spans``: all strict spans and the proposals that the classifier accepts, by kind and start."""
    odds = math.log(model.prior / (1 - model.prior))
    table = F.create_map(*[F.lit(x) for pair in model.weights.items() for x in pair]) if model.weights else None

    def accepted(span: Column) -> Column:
        if table is None:
            return F.lit(False)
        return F.lit(odds) + sum(F.coalesce(table[f], F.lit(0.0)) for f in features(span)) >= math.log(least / (1 - least))

    every = F.concat("strict", F.filter("proposed", accepted))

    def of_kind(kind: str) -> Column:
        return F.array_sort(positions(F.filter(every, lambda s: s["kind"] == kind)))

    return found.withColumn("spans", F.concat(*map(of_kind, KINDS)))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text.

    Columns: ``doc_id``, ``base`` (strict spans) and ``spans`` (all), arrays of
    (start, stop, kind) by kind and start, in code points, the stop exclusive.
    Null and empty texts have none; repeated rows are searched each.
    """
    rows = id_and_text(docs, id_col, text_col)
    found = stored(candidates(rows).select("doc_id", "strict", "proposed"), "spans")
    return decided(found, learn(found)).select("doc_id", positions(F.col("strict")).alias("base"), "spans")


def redact(docs: DataFrame, model: SpanModel, text_col: str = "text") -> DataFrame:
    """The same rows with every span in the text replaced by its kind in angle brackets.

    Overlapping spans are replaced together, by the kind of the first.  Null
    texts stay null.
    """
    found = decided(candidates(docs.select(F.struct("*").alias("row"), docs[text_col].alias("text"))), model)

    def largest(many: Column) -> Column:
        return F.greatest(F.coalesce(F.array_max(many), F.lit(0)), F.lit(0))

    def pieces(text: Column, spans: Column) -> Column:
        """What replaces a run of spans and the text between them, given the text from ``at`` on."""
        def piece(span: Column, at: Column) -> Column:
            kept = F.substring(text["part"], at - text["at"] + 1, span["start"] - at)
            return F.when(span["start"] >= at, F.concat(kept, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")

        return F.array_join(F.transform(spans, lambda x: piece(x["span"], x["at"])), "")

    def replaced(spans: Column) -> Column:
        stops = F.transform(spans, lambda span: span["stop"])
        return with_running(spans, stops, largest, lambda span, at: F.struct(span.alias("span"), at.alias("at")))

    def joined(placed: Column) -> Column:
        def run(first: Column) -> Column:
            some = F.slice(placed, first, RUN)
            at = placed[first - 1]["at"]
            long = F.element_at(some, -1)["span"]["start"] - at
            part = F.struct(at.alias("at"), F.substring(F.col("text"), at + 1, F.greatest(long, F.lit(0))).alias("part"))
            return let(part, lambda text: pieces(text, some))

        firsts = F.sequence(F.lit(1), F.greatest(F.size(placed), F.lit(1)), F.lit(RUN))
        end = largest(F.transform(placed, lambda x: x["span"]["stop"]))
        return F.concat(F.array_join(F.transform(firsts, run), ""), F.substring(F.col("text"), end + 1, F.length("text")))

    clean = let(F.array_sort("spans"), lambda spans: let(replaced(spans), joined))
    return found.select("row.*", F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("_redacted")).select(
        *[F.col("_redacted").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    )
