"""Sample documents so that sources, languages and topics reach target shares of tokens.

Targets name some categories of each kind and the share of tokens each should have; all
other categories, nulls included, share the remainder as ``other``. Where the targets of a
kind leave no remainder, they only divide what the named categories hold, and ``other``
keeps what it has: no document is lost for want of a label. The targets of some kinds are
upper limits: a category below its limit is left as it is. Documents are summed
into cells, one per combination of named categories, so there are never more cells than
the targets allow, however large the corpus or however many sources it has.

A scarce category cannot reach its target without most other documents being thrown away.
So the sample keeps at least the share ``least_kept`` of the tokens that the limits allow:
scarce categories then stay below their targets, and the others divide what they leave. The
plan names the targets that are missed.

Iterative proportional fitting scales the cells' tokens along each kind in turn until
all three sets of shares hold. A cell's wanted tokens divided by its present tokens,
scaled so that the largest is one, is the probability with which its documents are kept.
This is the largest sample that meets the targets without repeating a document.

Whether a document is kept depends on a hash of its id and text, so a rerun keeps the
same ones and identical rows share their fate. Targets for categories without any tokens
are left out and the others scaled up. Null and empty texts count one token.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import free_name, read_table, saved

OTHER = "other"
KINDS = ("source", "lang", "topic")

#: Words that give a document its topic.
TOPIC_WORDS = {
    "insults": ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"),
    "licensing": ("copyright", "licence", "license", "licensed", "patent", "trademark", "warranty"),
}


@dataclass(frozen=True)
class MixTargets:
    """Shares of tokens by category; what is missing to one belongs to all others. If
    nothing is missing, the others keep their present share. For the kinds in ``limits``
    the shares are upper limits. Sources that ``source`` doesn't name are limited to
    ``largest_source``, or to twice an even share where there are few sources."""

    source: dict[str, float]
    lang: dict[str, float]
    topic: dict[str, float]
    limits: tuple[str, ...] = ()
    largest_source: float | None = None
    least_kept: float = 0.0


#: No source over a fifth, English at 60 percent, hardly any insults.
DEFAULT_TARGETS = MixTargets(
    source={},
    lang={"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
    topic={"insults": 0.01},
    limits=("source", "topic"),
    largest_source=0.2,
    least_kept=0.8,
)


def topic_of(text: Column, topic_words: dict[str, tuple[str, ...]] = TOPIC_WORDS) -> Column:
    """The topic whose words a text mentions most often (ties to the first), or ``other``."""
    every_word = "|".join(word for words in topic_words.values() for word in words)
    mentions = F.regexp_extract_all(F.lower(text), F.lit(rf"\b({every_word})\b"), 1)

    def hits_of(found: Column, words: tuple[str, ...]) -> Column:
        return F.size(F.filter(found, lambda word: word.isin(*words)))

    def topic(found: Column) -> Column:
        hits = [hits_of(found, words) for words in topic_words.values()]
        most = F.greatest(*hits) if len(hits) > 1 else hits[0]
        named = reduce(
            lambda case, pair: case.when(pair[1] == most, pair[0]), zip(topic_words, hits), F.when(most == 0, OTHER)
        )
        return F.coalesce(named, F.lit(OTHER))

    # The mentions are few, and a one-element transform keeps them from being found anew
    # for every count.
    return F.coalesce(F.transform(F.array(mentions), topic)[0], F.lit(OTHER))


def tokens_of(text: Column) -> Column:
    """Estimated tokens of a text: one for every four characters, and its end token."""
    return F.coalesce(F.floor(F.length(text) / 4), F.lit(0)) + 1


def shares_with_other(present: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Shares of the named categories and, last, of all others, from the targets ``own``
    and the tokens that each category has at present."""
    if own.sum() < 1 - 1e-9:
        return np.array([*own, 1 - own.sum()])
    own = np.where(present[:-1] > 0, own, 0)
    other = present[-1] / max(present.sum(), 1e-300) if own.any() else 1.0
    return np.array([*(own * (1 - other) / max(own.sum(), 1e-300)), other])


def shares_within_limits(present: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares as in ``present``, but with every category above its share in ``most`` brought
    down to it. ``most`` may leave out the last category, which then has no limit."""
    most, held = np.array([*most, 1.0])[: len(present)], np.zeros(len(present), bool)
    while True:
        free = np.where(held, 0, present)
        shares = np.where(held, most, free * (1 - most[held].sum()) / max(free.sum(), 1e-300))
        above = ~held & (shares > most)
        if not above.any():
            return shares
        held |= above


def shares_within_supply(present: np.ndarray, own: np.ndarray, has: np.ndarray) -> np.ndarray:
    """As ``shares_with_other``, but no category gets more than it ``has``. What a named one
    lacks goes to the other named ones first, and then to all others."""
    shares = shares_with_other(present, own)
    named = max(1 - shares[-1], 1e-300)
    within = shares_within_limits(np.array([*shares[:-1], 0.0]) / named, has[:-1] / named)[:-1] * named
    return np.array([*within, 1 - within.sum()])


def rake(tokens: np.ndarray, shares: Sequence[np.ndarray | Callable[[np.ndarray], np.ndarray]], tolerance: float = 1e-9) -> np.ndarray:
    """Scale ``tokens`` until its sums along every axis have the given shares.

    Shares may also be a function of the sums that the axis has when only the other axes
    are scaled. Where empty cells make the targets contradict each other the shares cannot
    all hold; fitting then stops once a round changes nothing more or after 10,000 rounds.
    """
    factors = [np.ones(n) for n in tokens.shape]
    wanted = tokens / max(tokens.sum(), 1)
    for _ in range(10_000):
        before = wanted
        for axis, share in enumerate(shares):
            rest = tuple(i for i in range(tokens.ndim) if i != axis)
            factors[axis] = np.ones(tokens.shape[axis])
            present = (tokens * reduce(np.multiply.outer, factors)).sum(axis=rest)
            share = np.where(present > 0, share(present) if callable(share) else share, 0)
            factors[axis] = np.divide(share / max(share.sum(), 1e-300), present, out=np.zeros_like(present), where=present > 0)
        wanted = tokens * reduce(np.multiply.outer, factors)
        if np.abs(wanted - before).max() < tolerance:
            break
    return wanted


def _kept(tokens: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The share of every cell to keep, the largest being one."""
    ratio = np.divide(wanted, tokens, out=np.zeros_like(wanted), where=tokens > 0)
    return ratio / max(ratio.max(), 1e-300)


def fitted(tokens: np.ndarray, targets: MixTargets, tolerance: float = 1e-6) -> np.ndarray:
    """The share of every cell of ``tokens`` to keep, so that the targets hold as far as
    ``least_kept`` allows. Axes are the ``KINDS``, the last category of each is ``other``."""
    own = {kind: np.array(list(getattr(targets, kind).values()), float) for kind in KINDS}
    limits = {kind: partial(shares_within_limits, most=own[kind]) for kind in targets.limits}
    free = _kept(tokens, rake(tokens, [limits.get(kind, lambda present: present) for kind in KINDS]))
    allowed = tokens * free

    def with_at_least(total: float) -> np.ndarray:
        """Fit with no share above what its category has in a sample of ``total`` tokens."""
        shares = []
        for axis, kind in enumerate(KINDS):
            has = allowed.sum(axis=tuple(i for i in range(len(KINDS)) if i != axis)) / max(total, 1e-300)
            shares.append(limits.get(kind) or partial(shares_within_supply, own=own[kind], has=has))
        return _kept(tokens, rake(tokens, shares))

    least = targets.least_kept * allowed.sum()
    kept = with_at_least(least)
    if (kept * tokens).sum() >= least * (1 - tolerance):
        return kept
    # Where scarce categories overlap, the sample must be made larger to keep enough.
    low, high, kept = least, allowed.sum(), free
    while high - low > 1e-3 * high:
        middle = (low + high) / 2
        tried = with_at_least(middle)
        low, high, kept = (low, middle, tried) if (tried * tokens).sum() >= least else (middle, high, kept)
    return kept


def missed_targets(tokens: np.ndarray, kept: np.ndarray, targets: MixTargets) -> list[str]:
    """``kind name: share of target`` for every target that is missed by over a hundredth of
    itself. Upper limits are missed from above only."""
    sample, missed = tokens * kept, []
    for axis, kind in enumerate(KINDS):
        shares = sample.sum(axis=tuple(i for i in range(len(KINDS)) if i != axis)) / max(sample.sum(), 1e-300)
        for (name, target), share in zip(getattr(targets, kind).items(), shares):
            if share > 1.01 * target or share < 0.99 * target and kind not in targets.limits:
                missed.append(f"{kind} {name}: {share:.3g} of {target:.3g}")
    return missed


def _with_source_limits(counted: DataFrame, targets: MixTargets) -> MixTargets:
    """``targets`` with a limit for every source that may come above ``largest_source``.
    That can only be a source with a quarter of it now, so there are few."""
    if targets.largest_source is None:
        return targets
    sources = counted.where("source is not null").groupBy("source").agg(F.sum("n_tokens").alias("n_tokens"))
    total, n_sources = sources.agg(F.sum("n_tokens"), F.count("*")).first()
    most = max(targets.largest_source, 2 / max(n_sources, 1))
    large = sources.where(F.col("n_tokens") >= most / 4 * (total or 0)).orderBy("source").collect()
    return replace(targets, source={row["source"]: most for row in large} | targets.source)


def sampling_plan(docs: DataFrame, targets: MixTargets = DEFAULT_TARGETS) -> DataFrame:
    """``docs`` plus one struct column, the last: ``topic``, ``n_tokens``,
    ``probability``, the decision ``selected``, and ``missed_targets`` of the whole plan."""
    name = free_name(docs, "mix")

    def category(kind: str, value: Column) -> Column:
        known = list(getattr(targets, kind))
        return F.when(value.isin(known), value).otherwise(OTHER) if known else F.lit(OTHER)

    topic = topic_of(F.col("text"))
    facts = docs.withColumn(
        name,
        F.struct(
            topic.alias("topic"),
            tokens_of(F.col("text")).alias("n_tokens"),
            F.col("source").cast("string").alias("source"),
            category("lang", F.col("lang").cast("string")).alias("lang"),
        ),
    )
    counted = saved(
        facts.select(f"{name}.source", f"{name}.lang", category("topic", F.col(f"{name}.topic")).alias("topic"), f"{name}.n_tokens")
        .groupBy(*KINDS)
        .agg(F.sum("n_tokens").alias("n_tokens")),
        "mix",
    )
    targets = _with_source_limits(counted, targets)
    named = {kind: [*getattr(targets, kind), OTHER] for kind in KINDS}
    cells = counted.groupBy(category("source", F.col("source")).alias("source"), "lang", "topic").agg(F.sum("n_tokens").alias("n_tokens"))
    tokens = np.zeros([len(named[kind]) for kind in KINDS])
    for row in cells.collect():
        tokens[tuple(named[kind].index(row[kind]) for kind in KINDS)] = row["n_tokens"]
    probabilities = fitted(tokens, targets)

    keep = F.create_map(
        *(F.lit(x) for at, p in np.ndenumerate(probabilities) for x in ("\t".join(named[k][i] for k, i in zip(KINDS, at)), float(p)))
    )
    mix = F.col(name)
    cell = F.concat_ws("\t", category("source", mix["source"]), mix["lang"], category("topic", mix["topic"]))
    draw = F.xxhash64("doc_id", "text").bitwiseAND((1 << 53) - 1) / float(1 << 53)
    probability = keep[cell]
    return facts.withColumn(
        name,
        F.struct(
            mix["topic"].alias("topic"), mix["n_tokens"].alias("n_tokens"), probability.alias("probability"), (draw < probability).alias("selected"),
            F.lit("; ".join(missed_targets(tokens, probabilities, targets))).alias("missed_targets"),
        ),
    )


def mixed(docs: DataFrame, targets: MixTargets = DEFAULT_TARGETS) -> DataFrame:
    """The selected documents, with the columns of ``docs``."""
    plan = sampling_plan(docs, targets)
    return plan.where(F.col(plan.columns[-1])["selected"]).drop(plan.columns[-1])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its topic, tokens, probability of being kept and the decision."""
    plan = sampling_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "source", "lang", f"{plan.columns[-1]}.*")
