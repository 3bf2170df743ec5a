"""Find personal data in documents without labelled examples.

Patterns propose spans of several kinds. Four labelers then vote on every proposal (yes,
no or no opinion): one checks the form of the value, one looks it up in word lists, one
reads the words before it, one looks for characters that tie it to a longer token.
Expectation maximisation estimates from the agreement of the votes alone how reliable
each labeler is and how likely each proposal is personal data. With these likelihoods as
soft labels a logistic regression is trained on the features of the spans.

Valid e-mail addresses, IP addresses, card numbers and international phone numbers are
always reported; the classifier decides about all other kinds.

Everything runs as DataFrame expressions. The texts are read once, and the matched
values themselves are never stored. Votes and features have few possible values, so the
tables that reach the driver have a fixed largest size. Null text counts as empty.
Positions are code points, the end is exclusive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Row
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table, running, saved, sha256_of, span_list

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Common first names of several languages.
_FIRST_NAMES = """
Ahmed Aisha Alejandro Alexander Alice Amelia Amir Ana Andrea Andrew Anita Anna Anne Anthony Antonio Arthur Ayşe
Barbara Ben Bernd Björn Brian Carlos Carmen Caroline Catherine Charles Charlotte Chen Chloé Christian Christine Claire Claudia
Daniel David Deborah Diego Dimitri Dieter Dorothy Edward Elena Élise Elizabeth Emily Emma Eric Ernst Eva Fatima Fernando
Francesca Francisco Franz François Friedrich Fritz Gabriel George Giovanni Giulia Günter Hannah Hans Heike Heinrich Helen Helga
Henry Hiroshi Ibrahim Ingrid Isabel Ivan Jacques Jakob James Jan Jane Javier Jean Jennifer Jessica João John Jonas José Joseph
Juan Julia Jürgen Karen Karin Karl Katarzyna Katharina Kevin Klaus Kofi Krzysztof Lars Laura Léa Lena Linda Louis Lucas Lucía
Luis Łukasz Manuel Margaret Maria María Marie Mark Markus Martin Mary Matthew Maximilian Mehmet Michael Michelle Miguel Mohammed
Monika Nancy Natalia Nicolas Nicole Nina Noah Olga Oliver Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre
Priya Rachel Rafael Ravi Rebecca Richard Robert Rosa Ruth Samuel Sandra Sara Sarah Sebastian Sofia Søren Stefan Stephen Susan
Sven Theresa Thomas Ursula Uwe Wei Werner William Wolfgang Yuki Yusuf Zoë
""".split()
#: The names by their first letter, so that a word is not tried against all of them.
FIRST_NAMES = "|".join(f"{letter}(?:{'|'.join(name[1:] for name in names)})" for letter, names in groupby(sorted(_FIRST_NAMES, key=itemgetter(0)), itemgetter(0)))
TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Señor|Señora|Don|Doña"
#: A capitalised word in any letters, with parts like O' and a hyphen.
_CAPITALISED = r"\p{Lu}[\p{L}\p{M}]*+(?:['’-]\p{Lu}?[\p{L}\p{M}]++)*+"


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes spans. ``form`` is the expression a well-formed value matches,
    ``known`` one for values with a listed part, such as a first name. Values with fewer
    or more digits than allowed are no proposals. Texts without ``sign`` hold no match."""

    name: str
    pattern: str
    form: str
    known: str
    digits: tuple[int, int] = (0, 1 << 30)
    luhn: bool = False
    always: bool = False
    sign: str = ""


#: Java expressions. Where a match can only begin where a run of its first characters
#: begins, or where the last match ended, that is stated, so that long runs are read once.
#: Each first looks for a character that a match can begin with, as most begin with none.
KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"^[A-Za-z0-9].*\.[A-Za-z]{2,}$",
        r"(?i)@(?:[a-z0-9-]+\.)*(?:mail|post|gmail|outlook|yahoo|proton)[a-z0-9-]*\.",
        always=True,
        sign="@",
    ),
    Kind(
        "ip",
        r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"^(?!0|127\.|255\.)",
        r"^(?:10|172|192)\.",
        always=True,
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", r"^[3-6]", r"^(?:4|5[1-5]|3[47]|6011)", digits=(13, 19), luhn=True, always=True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"^\+[1-9]", r"^\+(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-58])", digits=(9, 15), always=True),
    Kind("local_phone", r"(?=[0-9(])(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-. ][0-9]{4}(?![0-9-])", r"^\(?[2-9]", r"^\(?(?:800|888|877)"),
    Kind("tax_number", r"(?=[0-9])(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9.-])", r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", r"^$"),
    Kind("bank_account", r"(?=[A-Z])\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b", r"^[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4} ?[0-9]{4}", r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL)"),
    Kind(
        "name",
        # Capitalised words alone are mostly places, titles or, in German, nouns.
        rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}0-9'’-])(?:(?:{TITLES})\.? {_CAPITALISED}|(?:{FIRST_NAMES})(?:-{_CAPITALISED})? {_CAPITALISED})(?: {_CAPITALISED})?",
        r"^[^ ]{2,} [^ ]{2,}",
        rf"(?:^| )(?:{FIRST_NAMES})[ -]",
    ),
)

BEFORE_PERSONAL = r"(?i)\b(?:account|address|by|call|card|cell|contact|dear|email|e-mail|fax|iban|from|login|mail|mobile|name|phone|social security|ssn|tel|telephone|visa|write to)\W*$"
BEFORE_OTHER = r"(?i)\b(?:build|figure|invoice|isbn|issn|item|model|no|number|order|page|part|ref|release|section|serial|table|version)\W*$"
CONTEXT = 40
VOTERS = ("form", "listed", "context", "apart")
FEATURES = ("length", "digits", "capitals", *VOTERS, *(f"is_{kind.name}" for kind in KINDS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def term(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(_digits(value)), i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), term) % 10 == 0


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, -1).when(yes, 1).otherwise(0)


def _proposals(text: Column, kind: Kind) -> Column:
    """All valid matches of one kind with their votes and features. The gaps between the
    matches give their positions and what stands around them."""

    text = F.when(text.contains(kind.sign), text).otherwise("") if kind.sign else text

    def placed(parts: Column) -> Column:
        """Positions are running sums, so many matches take little more than linear time."""
        found, gaps, n = parts["found"], parts["gaps"], F.size(parts["found"])
        before = F.zip_with(F.concat(F.array(F.lit("")), F.slice(found, F.lit(1), n - 1)), F.slice(gaps, F.lit(1), n), lambda value, gap: F.right(F.concat(value, gap), F.lit(CONTEXT)))
        after = F.zip_with(F.slice(gaps, F.lit(2), n), F.concat(F.slice(found, F.lit(2), n), F.array(F.lit(""))), lambda gap, value: F.left(F.concat(gap, value), F.lit(1)))
        ends = running(F.zip_with(found, F.slice(gaps, F.lit(1), n), lambda value, gap: F.length(value) + F.length(gap)), lambda a, b: a + b)
        spans = F.arrays_zip(found.alias("value"), ends.alias("end"), before.alias("before"), after.alias("after"))
        return F.when(n > 0, spans).otherwise(F.array().cast("array<struct<value:string,end:int,before:string,after:string>>"))

    def valid(span: Column) -> Column:
        checks = [F.length(_digits(span["value"])).between(*kind.digits)]
        if kind.name == "ip":
            checks.append(span["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        if kind.luhn:
            checks.append(_passes_luhn(span["value"]))
        return reduce(lambda a, b: a & b, checks)

    def described(span: Column) -> Column:
        value, end, before, after = (span[c] for c in ("value", "end", "before", "after"))
        tied = before.rlike(r"[\p{L}0-9_=/@]$") | after.rlike(r"^[\p{L}0-9_=/@]")
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(value)).cast("long").alias("start"),
            end.cast("long").alias("end"),
            _vote(value.rlike(kind.form), ~value.rlike(kind.form)).alias("form"),
            _vote(value.rlike(kind.known), F.lit(False)).alias("listed"),
            _vote(before.rlike(BEFORE_PERSONAL), before.rlike(BEFORE_OTHER)).alias("context"),
            _vote(~tied, tied).alias("apart"),
            F.least(F.floor(F.length(value) / 8), F.lit(5)).cast("int").alias("length"),
            F.floor(4 * F.length(_digits(value)) / F.length(value)).cast("int").alias("digits"),
            value.rlike("[A-Z]").cast("int").alias("capitals"),
        )

    def with_gaps(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.split(text, kind.pattern, -1)).otherwise(F.array(F.lit("")))
        return F.transform(F.array(F.struct(found.alias("found"), gaps.alias("gaps"))), placed)[0]

    # One-element arrays keep what they hold from being computed again at every use, and
    # a text without a match is read only once.
    spans = F.transform(F.array(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))), with_gaps)[0]
    return F.transform(F.filter(spans, valid), described)


def proposed_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``spans`` of all proposals, in the order of the kinds."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.concat(*(_proposals(text, kind) for kind in KINDS)).alias("spans"))


def estimate_likelihoods(patterns: list[Row], tolerance: float = 1e-6) -> dict[tuple, float]:
    """Expectation maximisation over counted vote patterns (kind, votes, n).

    Returns how likely each pattern marks personal data. Votes are taken as independent
    given the truth. The start is the majority of the votes.
    """
    keys = [(row["kind"], *(row[v] for v in VOTERS)) for row in patterns]
    counts = [row["n"] for row in patterns]
    belief = [1 / (1 + math.exp(-sum(key[1:]))) for key in keys]
    while True:
        share, votes = {}, {}
        for key, n, p in zip(keys, counts, belief):
            for truth, weight in ((1, n * p), (0, n * (1 - p))):
                share[key[0], truth] = share.get((key[0], truth), 1.0) + weight
                for voter, vote in zip(VOTERS, key[1:]):
                    votes[voter, truth, vote] = votes.get((voter, truth, vote), 1.0) + weight
        totals = {(v, t): sum(votes.get((v, t, x), 1.0) for x in (-1, 0, 1)) for v in VOTERS for t in (0, 1)}
        after = []
        for key in keys:
            yes, no = (
                math.log(share[key[0], t]) + sum(math.log(votes.get((v, t, x), 1.0) / totals[v, t]) for v, x in zip(VOTERS, key[1:]))
                for t in (1, 0)
            )
            after.append(1 / (1 + math.exp(min(700.0, no - yes))))
        change = max((abs(a - b) for a, b in zip(after, belief)), default=0.0)
        belief = after
        if change < tolerance:
            return dict(zip(keys, belief))


def train_classifier(spans: DataFrame) -> list[float] | None:
    """Weights of ``FEATURES`` and, last, the intercept; nothing if there are no spans."""
    patterns = spans.groupBy("kind", *VOTERS).agg(F.count("*").alias("n")).collect()
    if not patterns:
        return None
    likely = estimate_likelihoods(patterns)
    soft = spans.sparkSession.createDataFrame([(*key, p) for key, p in likely.items()], ["kind", *VOTERS, "likely"])
    plain = ["length", "digits", "capitals"]
    counted = spans.groupBy("kind", *VOTERS, *plain).agg(F.count("*").alias("n")).join(F.broadcast(soft), ["kind", *VOTERS])
    table = counted.select(
        *plain, *VOTERS, *((F.col("kind") == kind.name).cast("int").alias(f"is_{kind.name}") for kind in KINDS),
        F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("likely")).alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("likely"))).alias("weight")),
        )).alias("case"),
    ).select("*", "case.*").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table))
    return [*model.coefficients.toArray().tolist(), model.intercept]


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``spans`` (kind, start, end, ...) of personal data."""
    found = saved(proposed_spans(docs), "personal-data")
    weights = train_classifier(found.select(F.explode("spans").alias("span")).select("span.*"))
    always = [kind.name for kind in KINDS if kind.always]

    def personal(span: Column) -> Column:
        values = [span[f] if not f.startswith("is_") else (span["kind"] == f[3:]).cast("int") for f in FEATURES]
        score = reduce(lambda a, b: a + b, (v * w for v, w in zip(values, weights or [0.0] * len(values))))
        return span["kind"].isin(always) | (score + (weights or [0.0])[-1] > 0)

    return found.select("doc_id", F.filter("spans", personal).alias("spans"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each always reported kind it holds, a digest of
    these, and all spans as ``kind:start:end``."""
    always = [kind.name for kind in KINDS if kind.always]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, always),
        sha256_of(span_list(F.filter("spans", lambda s: s["kind"].isin(always)))).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
