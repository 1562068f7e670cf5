"""Personal data in texts, found by weak supervision with Spark's own functions.

Strict patterns find the plain cases. Wide patterns find further candidates,
such as spelled-out addresses and numbers in unusual forms. Three labelers
vote on every candidate: the strict rule, a gazetteer (top-level domains,
card issuers, calling codes, private networks) and the words before it.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is; the likely labels that follow train a classifier of
spans, which decides about the candidates that the strict rules don't cover.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tasteflow.llm.text import read_corpus, whole_text
from tasteflow.session import materialize

KINDS = ["email", "ip", "card", "phone"]

#: The strict patterns. Possessive repeats and the conditions on where a match may start
#: change no match, but keep the time in proportion to the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDE = {
    "email": r"(?i)(?<![\w.])[\w.+-]{1,64} ?(?:\[at\]|\(at\)|<at>) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)|<dot>) ?[\w-]{2,63}){1,4}",
    "ip": r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![\w.])",
    "card": r"(?<![\w.+-])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![\w-])",
    "phone": r"(?<![\w.+-])(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ /.-])[0-9]{3,4}[ .-][0-9]{3,5}(?![\w-])",
}
#: What a text must contain for a wide pattern to be tried.
HINT = {"email": r"(?i)[\[(<]at[\])>]", "ip": r"[0-9][\[(]\.[\])]", "card": r"[0-9]{4}[ .-]?[0-9]{4}", "phone": r"[0-9][ .-][0-9]{3}"}

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

#: Gazetteer: common top-level domains, first digits of card issuers, calling codes, and networks that name no one.
DOMAINS = r"(?i)[.\])> ](?:com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|fr|es|it|nl|be|ch|at|pl|pt|se|no|dk|fi|br|mx|ar|in|jp|cn|kr|ru)$"
ISSUERS = r"^(?:3[47]|4|5[1-5]|2[2-7]|6)"
CALLING_CODES = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
PRIVATE_NETWORKS = r"^(?:0|10|127|169\.254|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."

#: Words before a candidate that speak for it, and words that speak for some other number.
CUES = {
    "email": r"mail|contact|write to|reach", "ip": r"\bip\b|host|server|address|login|client",
    "card": r"card|visa|amex|credit|debit|payment", "phone": r"phone|call|tel\b|mobile|fax|contact",
}
OTHER_CUES = r"version|order|invoice|isbn|issn|section|chapter|token|serial|item"

VOTES = ["rule", "listed", "cue"]
FEATURES = ["listed", "cue", "style", "size"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column, strict: bool) -> Column:
    """Whether the digits of a match can be what the pattern looks for."""
    n_digits = F.length(_digits(value))
    plain = F.regexp_replace(value, r"[\[\]()]", "")
    return {
        "email": F.lit(True),
        "ip": plain.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "card": n_digits.between(16, 19) & F.call_function("luhn_check", _digits(value)),
        "phone": n_digits.between(8 if strict else 9, 15),
    }[kind]


def _is_listed(kind: str, value: Column) -> Column:
    return {
        "email": value.rlike(DOMAINS), "ip": ~value.rlike(PRIVATE_NETWORKS), "card": value.rlike(ISSUERS),
        "phone": F.when(value.startswith("+"), value.rlike(CALLING_CODES)),
    }[kind]


def _style(value: Column) -> Column:
    """How the parts of a value are set apart."""
    marks = [("(", "("), ("[", "["), (" ", " "), ("-", "-"), (".", ".")]
    return reduce(lambda rest, mark: F.when(value.contains(mark[0]), mark[1]).otherwise(rest), marks[::-1], F.lit(""))


def _spans(kind: str, strict: bool, matches: str, gaps: str) -> Column:
    """The matches that hold with their places and votes, from the texts between them.

    A text can be one long list of numbers of which few hold, so the list of
    spans is copied only for those.
    """
    def step(state: Column, i: Column) -> Column:
        value, gap = F.get(matches, i), F.get(gaps, i)
        start = state["at"] + F.length(gap)
        end = start + F.length(value)
        before = F.lower(F.right(gap, F.lit(30)))
        found = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
            F.lit(strict).alias("rule"),
            _is_listed(kind, value).alias("listed"),
            F.when(before.rlike(CUES[kind]), True).when(before.rlike(OTHER_CUES), False).alias("cue"),
            _style(value).alias("style"), F.least(F.length(_digits(value)), F.lit(20)).alias("size"))
        spans = F.when(_holds(kind, value, strict), F.concat(state["spans"], F.array(found))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,rule:boolean,"
                          "listed:boolean,cue:boolean,style:string,size:int>>")
    steps = F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1),
                        F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.size(matches) > 0, steps).otherwise(none)


def _candidates(docs: DataFrame) -> DataFrame:
    """Per row its strict matches that hold, and wide matches apart from them."""
    found = docs.select(docs["doc_id"], whole_text(docs).alias("text"))
    text, names = F.col("text"), {}
    for strict, patterns in ((True, STRICT), (False, WIDE)):
        for kind, pattern in patterns.items():
            name = names[kind, strict] = f"{'strict' if strict else 'wide'}_{kind}"
            hint = text.contains({"email": "@", "phone": "+"}.get(kind, "")) if strict else text.rlike(HINT[kind])
            matches = F.when(hint, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
            found = found.withColumn(name, F.coalesce(matches, F.array().cast("array<string>")))
    found = found.withColumns({
        f"{name}_gaps": F.when(F.size(name) > 0, F.split("text", (STRICT if strict else WIDE)[kind], -1))
        for (kind, strict), name in names.items()})
    spans = {strict: F.concat(*(_spans(kind, strict, name, f"{name}_gaps")
                                for (kind, is_strict), name in names.items() if is_strict == strict))
             for strict in (True, False)}
    found = found.select("doc_id", spans[True].alias("base"), spans[False].alias("wide"))
    apart = F.filter("wide", lambda new: ~F.exists(
        "base", lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"])))
    return found.select("doc_id", "base", apart.alias("wide"))


def estimate_labels(rows: list[Row], steps: int = 50) -> list[float]:
    """The chance that each vote pattern of one kind is personal data.

    ``rows`` hold the votes and how often they occur. Votes count as independent given the truth;
    the estimates start from labelers that are mostly right.
    """
    share, right, wrong = 0.5, dict.fromkeys(VOTES, 0.9), dict.fromkeys(VOTES, 0.3)
    chances = [0.5] * len(rows)
    for _ in range(steps):
        for i, row in enumerate(rows):
            yes, no = share, 1 - share
            for vote in VOTES:
                if row[vote] is not None:
                    yes *= right[vote] if row[vote] else 1 - right[vote]
                    no *= wrong[vote] if row[vote] else 1 - wrong[vote]
            chances[i] = yes / (yes + no)
        total = sum(row["n"] for row in rows)
        share = (sum(row["n"] * chance for row, chance in zip(rows, chances)) + 1) / (total + 2)
        for vote in VOTES:
            cast = [(row["n"], chance, row[vote]) for row, chance in zip(rows, chances) if row[vote] is not None]
            right[vote] = (sum(n * p for n, p, v in cast if v) + 9) / (sum(n * p for n, p, _ in cast) + 10)
            wrong[vote] = (sum(n * (1 - p) for n, p, v in cast if v) + 3) / (sum(n * (1 - p) for n, p, _ in cast) + 10)
    return chances


def train_span_classifier(rows: list[Row]) -> set[tuple]:
    """The feature combinations (kind first) that a naive Bayes classifier takes for personal data.

    It is trained on the estimated labels of all candidates, weighted by their chances.
    """
    accepted = set()
    for kind in KINDS:
        own = [row for row in rows if row["kind"] == kind]
        chances = estimate_labels(own)
        counts: dict[tuple, list[float]] = defaultdict(lambda: [0.5, 0.5])
        totals = [1.0, 1.0]
        for row, chance in zip(own, chances):
            for side, weight in enumerate((row["n"] * chance, row["n"] * (1 - chance))):
                totals[side] += weight
                for feature in FEATURES:
                    counts[feature, row[feature]][side] += weight
        for row in own:
            odds = math.log(totals[0] / totals[1]) + sum(
                math.log(counts[feature, row[feature]][0] / totals[0])
                - math.log(counts[feature, row[feature]][1] / totals[1]) for feature in FEATURES)
            if odds > 0 and not row["rule"]:
                accepted.add((kind, *(row[feature] for feature in FEATURES)))
    return accepted


def _key(span: Column) -> Column:
    return F.concat_ws("|", span["kind"], *(F.coalesce(span[name].cast("string"), F.lit("none")) for name in FEATURES))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

    Returns one row per input row: ``doc_id``, ``base`` (matches of the strict
    patterns) and ``spans`` (those and what the classifier adds), both arrays of
    ``kind``, ``start`` and ``end`` in characters, end exclusive, ordered by
    kind as in ``KINDS`` and by start. Null texts count as empty and have no
    spans. Only counts of vote patterns, at most a few thousand whatever the
    corpus, reach Spark's driver.
    """
    found = materialize(_candidates(docs))
    votes = (found.select(F.explode(F.concat("base", "wide")).alias("span")).select("span.*")
             .groupBy("kind", "rule", "listed", "cue", "style", "size").agg(F.count("*").alias("n")))
    accepted = ["|".join("none" if part is None else str(part).lower() if isinstance(part, bool) else str(part)
                         for part in key) for key in sorted(train_span_classifier(votes.collect()), key=str)]
    added = F.filter("wide", lambda span: _key(span).isin(accepted)) if accepted else F.filter("wide", lambda _: F.lit(False))

    def ordered(spans: Column) -> Column:
        ranked = F.transform(spans, lambda span: F.struct(
            F.array_position(F.lit(KINDS), span["kind"]).alias("rank"), span["start"].alias("start"),
            span["end"].alias("end"), span["kind"].alias("kind")))
        return F.transform(F.array_sort(ranked), lambda span: F.struct(
            span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))

    return found.select("doc_id", ordered(F.col("base")).alias("base"),
                        ordered(F.concat(F.col("base"), added)).alias("spans"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each kind the strict rules find, and all spans."""
    found = find_personal_data(read_corpus(spark, data_dir))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
