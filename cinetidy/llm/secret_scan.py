"""Find secrets (passwords, keys, tokens) in documents and blank them out.

Every rule is a regular expression. Texts are handled in segments (one Arrow batch of
documents each): a segment gets an inverted index from character trigrams to its
documents, restricted to the trigrams the rules ask for; each rule's Boolean trigram
query picks candidates from the posting lists; and only candidates are scanned with the
expression. A rule without mandatory trigrams, such as long hexadecimal runs, scans
every text. Segments are independent, so there is no shuffle and no hot posting list,
and memory is bounded by the size of a batch.

Null text counts as empty. Positions are code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table, sha256_of, span_list
from cinetidy.llm.trigram_query import candidates, trigram_query, trigrams_of


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` matched leftmost and without overlap; matches whose ``group`` is
    shorter than ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Assignments to secret-sounding names, cloud access keys and long hexadecimal values.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}", min_length=16),
)

#: Between the marks of a key: a line break, written out or escaped, or any white space.
_BREAK = r"(?:\s|\\+[nrt])*+"
#: Base64 has runs of letters and digits, where prose has words.
_KEY_LIKE = r"(?=[A-Za-z0-9+/]{16})(?=[A-Za-z+/]{0,63}[0-9])"
_BASE64 = r"(?=[A-Za-z]*+[0-9+/=])[A-Za-z0-9+/=]++"

#: A private key reaches to its END line, whatever stands between: headers of encrypted
#: keys, escaped line breaks, quotes of source code. Only five dashes cannot, so each text is
#: read once. A key cut off before that line reaches as far as headers and base64 go. A
#: BEGIN mark that no key follows is only talked about and stands alone.
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----"
    rf"(?:(?=(?:[^-]|-(?!----))*?{_KEY_LIKE})(?:[^-]|-(?!----))*+-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Za-z][A-Za-z-]*+:[^\r\n\\]*+)*+{_BREAK}{_KEY_LIKE}{_BASE64}(?:{_BREAK}{_BASE64})*+"
    rf"(?:{_BREAK}-----END [A-Z ]{{0,20}}PRIVATE KEY-----)?)?"
)

#: Credentials with a fixed public format.
FORMAT_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("git_token", r"\b(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("git_token", r"\bgithub_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("payment_key", r"\b[sr]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("map_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]*+:[^\s/:@]{4,}+@"),
    SecretRule(
        "secret_key",
        r"""(?i:secret[_-]?(?:access[_-]?)?key)["']?\x20*(?:=>|[:=])\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        min_length=12,
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def find_spans(texts: Sequence[str | None], rules: Sequence[SecretRule]) -> list[list[tuple[str, int, int]]]:
    """Spans of every text of one segment, ordered by start, then by rule."""
    queries = [trigram_query(rule.pattern) for rule in rules]
    lowered = [(text or "").lower() for text in texts]
    postings = {
        trigram: {i for i, text in enumerate(lowered) if trigram in text}
        for trigram in set().union(*map(trigrams_of, queries))
    }
    everything = set(range(len(lowered)))
    found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        scan = re.compile(rule.pattern, re.ASCII)
        for i in candidates(query, postings, everything):
            for match in scan.finditer(texts[i] or ""):
                if match.end(rule.group) - match.start(rule.group) >= rule.min_length:
                    found[i].append((match.start(), order, rule.kind, match.end()))
    return [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]


def blank_out(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """``text`` with each run of overlapping spans replaced by ``[secret]``."""
    out, done = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            out += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_spans(text: Column, rules: Sequence[SecretRule] = DEFAULT_RULES) -> Column:
    """Spans of secrets in a text column, as an array of (kind, start, end)."""

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in find_spans(list(texts), rules)],
            dtype=object,
        )

    return spans(text)


def without_secrets(text: Column, rules: Sequence[SecretRule] = DEFAULT_RULES) -> Column:
    """A text column with its secrets blanked out; null stays null."""

    @F.pandas_udf("string")
    def blanked(texts: pd.Series) -> pd.Series:
        rows = list(texts)
        return pd.Series(
            [t if not s else blank_out(t, s) for t, s in zip(rows, find_spans(rows, rules), strict=True)],
            dtype=object,
        )

    return blanked(text)


def scan_documents(docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
    """``doc_id`` and the secret spans of every document."""
    return docs.select("doc_id", secret_spans(F.col("text"), rules).alias("spans"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each base kind it holds, a digest of the base
    spans, and all spans as ``kind:start:end``."""
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count, base),
        sha256_of(span_list(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
