"""Find license names, license texts and copyright notices in documents.

An ordered table of rules says which phrases stand for which license. Every rule has a
keyword that its phrase cannot lack; a text is tested only against the rules whose keyword
it holds, so most texts are only split into words. A rule finds the places of its phrase
as ranges of words.

Phrases overlap: "GNU Lesser General Public License version 3" also holds the name of
another license. So rules have a priority (0 is the highest), and a place inside another
place goes unless its own priority is higher. Of equal places the one of the higher
priority stays, then the first label. Places of the rules in ``ALWAYS`` stay in any case.

Letters A to Z count in either case. Words are runs of letters and digits, all characters
beyond ASCII included. Null and empty texts have no words and no places; every row is
judged by itself, so repeated rows and null ids change nothing.

Everything runs as DataFrame expressions in one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table, running

#: What is not part of a word.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

EXACT, NAMED, FAMILY, PHRASE = range(4)
#: How sure a place of each priority is.
CONFIDENCE = (1.0, 0.9, 0.7, 0.5)


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a Java expression over lower-case words with one space between them;
    it must hold the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int


#: Reported wherever they stand.
ALWAYS = (
    Rule("cc-by", "cc", "cc by", PHRASE),
    Rule("gpl", "public", "general public license", PHRASE),
    Rule("reserved", "reserved", "all rights reserved", PHRASE),
)

#: Sentences that only one license, or one family, has.
STATEMENTS = (
    Rule("agpl", "affero", "under the terms of the gnu affero general public license", EXACT),
    Rule("apache-2.0", "governing", "see the license for the specific language governing permissions and limitations under the license", EXACT),
    Rule("apache-2.0", "apache", "licensed under the apache license version 2 0(?: the license)?", EXACT),
    Rule("artistic", "artistic", "distributed under the (?:terms of the )?artistic licen[cs]e", EXACT),
    Rule("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted", EXACT),
    Rule("bsd-3-clause", "endorse", "neither the names? of .{1,200}? may be used to endorse or promote products", EXACT),
    Rule("bsl-1.0", "boost", "distributed under the boost software license version 1 0", EXACT),
    Rule("cc0-1.0", "waived", "has waived all copyright and related or neighbou?ring rights", EXACT),
    Rule("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license", EXACT),
    Rule("isc", "distribute", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", EXACT),
    Rule("lgpl", "lesser", "under the terms of the gnu lesser general public license", EXACT),
    Rule("mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software", EXACT),
    Rule("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy", EXACT),
    Rule("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v(?:ersion)? ?2 0", EXACT),
    Rule("ofl-1.1", "font", "licensed under the sil open font license version 1 1", EXACT),
    Rule("proprietary", "confidential", "proprietary and confidential", EXACT),
    Rule("proprietary", "unauthorized", "unauthorized (?:copying|reproduction|use|distribution) of this (?:file|software|document|work)", EXACT),
    Rule("public-domain", "domain", "(?:released|placed|dedicated) (?:in)?to the public domain", EXACT),
    Rule("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain", EXACT),
    Rule("wtfpl", "fuck", "do what the fuck you want to public license", EXACT),
    Rule("zlib", "altered", "altered source versions must be plainly marked as such", EXACT),
)

#: License families: label, full name, code in identifiers, versions.
FAMILIES = (
    ("afl", "academic free", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("agpl", "affero general public", "agpl", "1.0 3.0"),
    ("apache", "apache", "apache", "1.0 1.1 2.0"),
    ("apsl", "apple public source", "apsl", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", "artistic", "1.0 2.0"),
    ("bsd", "bsd", "bsd", ""),
    ("bsl", "boost software", "bsl", "1.0"),
    ("busl", "business source", "busl", "1.1"),
    ("cc-by", "creative commons attribution", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "creative commons attribution non ?commercial", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "creative commons attribution non ?commercial share ?alike", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "creative commons attribution share ?alike", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("cc0", "creative commons zero", "cc0", "1.0"),
    ("cddl", "common development and distribution", "cddl", "1.0 1.1"),
    ("cecill", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    ("cpl", "common public", "cpl", "1.0"),
    ("ecl", "educational community", "ecl", "1.0 2.0"),
    ("elastic", "elastic", "elastic", "2.0"),
    ("epl", "eclipse public", "epl", "1.0 2.0"),
    ("eupl", "european union public", "eupl", "1.0 1.1 1.2"),
    ("gfdl", "gnu free documentation", "gfdl", "1.1 1.2 1.3"),
    ("gpl", "gnu general public", "gpl", "1.0 2.0 3.0"),
    ("isc", "isc", "isc", ""),
    ("lgpl", "gnu (?:lesser|library) general public", "lgpl", "2.0 2.1 3.0"),
    ("lppl", "latex project public", "lppl", "1.0 1.1 1.2 1.3"),
    ("mit", "mit", "mit", ""),
    ("mpl", "mozilla public", "mpl", "1.0 1.1 2.0"),
    ("ms-pl", "microsoft public", "ms pl", ""),
    ("ms-rl", "microsoft reciprocal", "ms rl", ""),
    ("ncsa", "university of illinois ncsa open source", "ncsa", ""),
    ("npl", "netscape public", "npl", "1.0 1.1"),
    ("odbl", "open (?:data commons open )?database", "odbl", "1.0"),
    ("ofl", "(?:sil )?open font", "ofl", "1.0 1.1"),
    ("osl", "open software", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("php", "php", "php", "3.0 3.01"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("python", "python software foundation", "psf", "2.0"),
    ("qpl", "q public", "qpl", "1.0"),
    ("sspl", "server side public", "sspl", "1.0"),
    ("unlicense", "the unlicense", "unlicense", ""),
    ("upl", "universal permissive", "upl", "1.0"),
    ("w3c", "w3c software notice and", "w3c", ""),
    ("wtfpl", "do what the f.{1,4} you want to public", "wtfpl", "2.0"),
    ("zlib", "zlib", "zlib", ""),
    ("zpl", "zope public", "zpl", "1.1 2.0 2.1"),
)

_LICENSE = "licen[cs]e"


def family_rules(label: str, name: str, code: str, versions: str) -> list[Rule]:
    """The ways to name a license: in full or by its code, with each version or without,
    and as the code with the version attached (``gplv3``)."""
    key = max((word for word in name.split() if word.isalnum()), key=len)
    # A code of one word may be an ordinary word too, so alone it needs "license" beside it.
    alone = code if " " in code else f"(?:{code} {_LICENSE}|{_LICENSE} {code}|licensed under(?: the)? {code})"
    rules = [Rule(label, key, f"{name}(?: international| unported)? (?:public )?{_LICENSE}", FAMILY)]
    if code not in {rule.pattern for rule in ALWAYS}:
        rules.append(Rule(label, code.split()[0], alone, FAMILY))
    for version in versions.split():
        major, minor = version.split(".")
        number = rf"{major}(?: {minor})?(?! [0-9])" if minor == "0" else f"{major} {minor}"
        number = rf"(?:v|version |ver |v )?{number}(?: only| or later| or newer| or any later version)?"
        full = f"{label}-{version}"
        rules.append(Rule(full, key, f"{name}(?: {_LICENSE})? {number}(?: international| unported| generic)?(?: {_LICENSE})?", NAMED))
        rules.append(Rule(full, code.split()[0], f"{code} {number}", NAMED))
        if minor == "0":
            rules.append(Rule(full, f"{code.split()[0]}v{major}", f"{code.split()[0]}v{major}(?: only| or later)?", NAMED))
    return rules


DEFAULT_RULES = (*STATEMENTS, *(rule for family in FAMILIES for rule in family_rules(*family)))


def words_of(text: Column) -> Column:
    """The lower-case words of a text with one space before, between and after them."""
    # The Kelvin sign is the only other character with an ASCII letter as its lower case.
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ÿ")))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BETWEEN_WORDS, " ")), F.lit(" "))


def _rule_table(rules: tuple[Rule, ...], always: bool) -> list[Column]:
    return [
        F.struct(
            F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
            F.lit(r.priority).alias("priority"), F.lit(always).alias("always"),
        )
        for r in rules
    ]


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's phrase stands. The first and last words of every match are marked,
    then the marked words are counted off."""
    marked = F.split(F.regexp_replace(words, rule["pattern"], F.lit("\u0001$0\u0002")), " ")

    def places(marked: Column) -> Column:
        starts = F.array_compact(F.transform(marked, lambda word, i: F.when(word.startswith("\u0001"), i - 1)))
        ends = F.array_compact(F.transform(marked, lambda word, i: F.when(word.endswith("\u0002"), i)))
        return F.zip_with(starts, ends, lambda start, end: F.struct(
            start.alias("start"), (-end).alias("minus_end"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["always"].alias("always"),
        ))

    return F.transform(F.array(marked), places)[0]


def _outermost(places: Column) -> Column:
    """The places that no other one suppresses; ``places`` in order of start, longest first."""
    reach = F.array(*(
        running(F.transform(places, lambda p: F.when(p["priority"] <= level, -p["minus_end"])), F.greatest) for level in range(len(CONFIDENCE))
    ))

    def kept(reach: Column) -> Column:
        return F.filter(places, lambda p, i: p["always"] | (i == 0) | (F.coalesce(F.get(F.get(reach, p["priority"]), i - 1), F.lit(-1)) < -p["minus_end"]))

    return F.transform(F.array(reach), kept)[0]


def license_places(words: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """All places that count in ``words`` (of ``words_of``), as an array of ``start``,
    ``minus_end`` (the negative of the end, which is exclusive), ``priority``, ``label``
    and ``always``, in order of start."""
    table = F.array(*_rule_table(ALWAYS, True), *_rule_table(rules, False))
    keywords = F.array(*(F.lit(k) for k in sorted({r.keyword for r in (*ALWAYS, *rules)})))

    def found(present: Column) -> Column:
        tested = F.filter(table, lambda rule: F.array_contains(present, rule["keyword"]) & F.regexp_like(words, rule["pattern"]))
        places = F.sort_array(F.flatten(F.transform(tested, lambda rule: _places(words, rule))))
        return F.transform(F.array(places), _outermost)[0]

    return F.transform(F.array(F.array_intersect(F.split(words, " "), keywords)), found)[0]


def scanned(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``doc_id``, ``n_words`` and the array ``places`` of every document."""

    def facts(words: Column) -> Column:
        spaces = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))
        n_words = F.when(words == "  ", 0).otherwise(spaces - 1).cast("long")
        return F.struct(n_words.alias("n_words"), license_places(words, rules).alias("places"))

    return docs.select("doc_id", F.transform(F.array(words_of(F.col("text"))), facts)[0].alias("found")).select("doc_id", "found.*")


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words; how often, first and last the phrases of ``ALWAYS`` stand
    in it; their labels; the labels of all rules; how sure the surest place is; and all
    places as ``label:start:end`` in words."""
    base = F.filter("places", lambda p: p["always"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    sure = F.transform("places", lambda p: F.get(F.array(*map(F.lit, CONFIDENCE)), p["priority"]))
    spans = F.transform("places", lambda p: F.concat_ws(":", p["label"], p["start"].cast("string"), (-p["minus_end"]).cast("string")))
    return scanned(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda p: p["start"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda p: p["start"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )
