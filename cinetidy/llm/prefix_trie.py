"""Find what conversations have in common at their start, as a trie of their turns.

Every distinct sequence of first turns is a node: the empty start is the root, and a
conversation passes one node for each of its turns. Shared nodes show which turns a model
server has to compute only once.

The trie is built compacted: chains without a branch or an end form one edge. Nodes are
stored as rows, and each can be found by its handle, a digest of the start of its sequence
whose length is the 2-fattest number of its edge (the one with the most trailing zero
bits). So the last known node on the way of a conversation of n turns is found by a binary
search of log2(n) joins, whatever the depth of the trie (a z-fast trie).

Conversations are inserted in batches. All that are not in the trie yet are located in it;
where several go on with the same new turn, one of them, picked at random by a digest, is
inserted whole and the others are located again. About log2(conversations) batches do at
most. Then the sums over all that lies below a node are formed by doubling steps, and the
edges are expanded into their nodes.

Turns are compared by 128-bit digests of role and text, so texts are read once and never
shuffled. Rows of a conversation are ordered by turn number (null first), role and a digest
of the text. Null roles and texts count as empty. Rows without a conversation id take no
part. The digests of one conversation fit into a task; equal conversations are merged
before anything else, however many they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetidy.llm.shared import running, saved

_EDGE = ("top", "depth", "steps", "words", "words_above", "id", "parent")
#: Ids are joined to texts in ranges of this length.
_IDS_TOGETHER = 1 << 16


def _root_id() -> Column:
    """The id of the root, which no digest equals."""
    return F.lit(b"")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation ``path``, a digest of its first 1, 2, ... turns, and the number of
    ``words`` in every turn. ``conversations`` may name (``conv_id``) ones without turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), digest.alias("digest"), words.alias("words")).alias("one")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct().withColumn("one", F.lit(None).cast(rows.schema["one"].dataType)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                so_far, path = hashlib.md5(), []
                for own in digests:
                    so_far.update(own)
                    path.append(so_far.digest())
                paths.append(path)
            columns = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("words")]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "words"])

    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("ones"))
    return ordered.select("conv_id", F.col("ones.digest").alias("digests"), F.col("ones.words").alias("words")).mapInArrow(
        run, "conv_id long, path array<binary>, words array<long>"
    )


def _end_of(path: Column) -> Column:
    return F.when(F.size(path) > 0, F.element_at(path, -1)).otherwise(_root_id())


def fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    differing = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, differing), differing)


def _total(words: Column) -> Column:
    return F.aggregate(words, F.lit(0).cast("long"), lambda a, b: a + b)


def _search(pending: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """Move ``at`` of every sequence to its deepest node in the trie, by binary search
    over the handles."""
    start = F.get("steps", fattest(F.col("top"), F.col("depth")) - F.col("top") - 1)
    handles = trie.select(start.alias("handle"), F.col("depth").alias("node_depth"), F.col("id").alias("node"))
    found = pending.withColumn("most", F.size("path"))
    for _ in range(longest.bit_length()):
        goes_on = F.col("at") < F.col("most")
        probe = fattest(F.col("at"), F.col("most"))
        # What has ended its search looks for its own end, so that no key gets all of them.
        found = found.withColumn("probe", F.when(goes_on, probe)).withColumn("key", F.when(goes_on, F.get("path", F.col("probe") - 1)).otherwise(F.col("end")))
        joined = found.join(handles, F.col("key") == F.col("handle"), "left")
        passed = goes_on & F.coalesce(F.get("path", F.col("node_depth") - 1) == F.col("node"), F.lit(False))
        found = joined.select(
            "end", "path", "words",
            F.when(passed, F.col("node_depth")).otherwise(F.col("at")).alias("at"),
            F.when(goes_on & ~passed, F.col("probe") - 1).otherwise(F.col("most")).alias("most"),
        )
    return found.drop("most")


def _locate(pending: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """Set ``at`` to the number of turns that the trie has of every sequence; ``edge`` is
    the edge to cut there, if that isn't at a node."""
    edges = trie.select(F.get("steps", F.lit(0)).alias("first_step"), "steps", F.col("id").alias("edge"))
    own = _search(pending, trie, longest)
    next_step = F.coalesce(F.get("path", F.col("at")), F.col("end"))
    joined = own.withColumn("next", next_step).join(edges, (F.col("next") == F.col("first_step")) & (F.col("at") < F.size("path")), "left")
    ahead = F.slice("path", F.col("at") + 1, F.greatest(F.size("steps"), F.lit(0)))
    shared = F.size(F.filter(F.zip_with("steps", ahead, lambda a, b: a == b), lambda same: same))
    common = F.when(F.col("edge").isNull(), 0).otherwise(shared)
    return joined.select("end", "path", "words", (F.col("at") + common).alias("at"), F.when(common < F.size("steps"), F.col("edge")).alias("edge"))


def _cut(trie: DataFrame, located: DataFrame) -> DataFrame:
    """The trie with every edge divided where sequences leave it or end."""
    cuts = located.where("edge is not null").groupBy("edge").agg(F.collect_set("at").alias("cuts"))
    joined = trie.join(cuts, trie["id"] == cuts["edge"], "left")
    bounds = F.sort_array(F.concat(F.array("top", "depth"), F.coalesce("cuts", F.array().cast("array<int>"))))
    pieces = joined.withColumn("bounds", bounds).select(
        *(F.col(c).alias(f"old_{c}") for c in _EDGE), F.explode(F.arrays_zip(F.slice("bounds", F.lit(1), F.size("bounds") - 1).alias("top"), F.slice("bounds", F.lit(2), F.size("bounds")).alias("depth"))).alias("piece")
    )
    top, depth = F.col("piece.top"), F.col("piece.depth")
    before = top - F.col("old_top")
    return pieces.select(
        top.alias("top"), depth.alias("depth"),
        F.slice("old_steps", before + 1, depth - top).alias("steps"),
        F.slice("old_words", before + 1, depth - top).alias("words"),
        (F.col("old_words_above") + _total(F.slice("old_words", F.lit(1), before))).alias("words_above"),
        F.get("old_steps", depth - F.col("old_top") - 1).alias("id"),
        F.when(before == 0, F.col("old_parent")).otherwise(F.get("old_steps", before - 1)).alias("parent"),
    )


def _new_edges(located: DataFrame) -> DataFrame:
    """One whole sequence for every new turn that follows on a node."""
    picked = located.where(F.col("at") < F.size("path")).groupBy(F.get("path", F.col("at")).alias("next")).agg(
        F.min_by(F.struct("at", "path", "words"), F.xxhash64("end")).alias("new")
    ).select("new.*")
    rest = F.size("path") - F.col("at")
    return picked.select(
        F.col("at").alias("top"), F.size("path").alias("depth"),
        F.slice("path", F.col("at") + 1, rest).alias("steps"), F.slice("words", F.col("at") + 1, rest).alias("words"),
        _total(F.slice("words", F.lit(1), F.col("at"))).alias("words_above"),
        F.element_at("path", -1).alias("id"), F.coalesce(F.get("path", F.col("at") - 1), _root_id()).alias("parent"),
    )


def insert(sequences: DataFrame, trie: DataFrame | None = None) -> DataFrame:
    """The edges of the trie with all ``sequences`` (distinct, with ``end``, ``path`` and
    ``words``) added. ``top`` and ``depth`` are the turns before an edge and up to its end,
    ``steps`` the digests between, the last of which is the ``id`` of the node there."""
    longest = sequences.agg(F.max(F.size("path"))).first()[0] or 0
    pending = sequences.select("end", "path", "words", F.lit(0).alias("at"))
    while not pending.isEmpty():
        if trie is None:
            located, trie = pending, saved(_new_edges(pending), "trie")
        else:
            located = saved(_locate(pending, trie, longest), "trie-search")
            trie = saved(_cut(trie, located).unionByName(_new_edges(located)), "trie")
        pending = located.where(F.col("at") < F.size("path")).select("end", "path", "words", "at")
    return trie


def _with_sums(nodes: DataFrame) -> DataFrame:
    """Replace ``n_convs``, ``first``, ``n_leaves``, ``spoken`` and ``edge_words`` by what
    they add up to (``first``: the smallest) over a node and all below it.

    In each step every node passes what it holds to the ancestor it points at, and then
    points twice as far, so n levels take log2(n) steps."""
    sums = ("n_convs", "n_leaves", "spoken", "edge_words")
    held = saved(nodes.withColumn("up", F.col("parent")), "trie-sums")
    while not held.where("up is not null").isEmpty():
        given = held.where("up is not null").groupBy(F.col("up").alias("to")).agg(*(F.sum(c).alias(f"more_{c}") for c in sums), F.min("first").alias("more_first"))
        further = held.select(F.col("id").alias("from"), F.col("up").alias("next_up"))
        ends = F.col("up").isNull() | (F.col("up") == _root_id())
        joined = held.join(given, held["id"] == given["to"], "left").withColumn("key", F.when(ends, F.col("id")).otherwise(F.col("up")))
        held = saved(
            joined.join(further, F.col("key") == F.col("from"), "left").select(
                *(c for c in nodes.columns if c not in (*sums, "first")),
                *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums),
                F.least("first", "more_first").alias("first"),
                F.when(~ends, F.col("next_up")).alias("up"),
            ),
            "trie-sums",
        )
    return held.drop("up")


def _members_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id`` that end at each node, ascending. Ids are
    joined in ranges first, and the ranges pass by one after the other."""
    ranges = members.groupBy("end", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["end", "ends_sha256"])

        end, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("end").to_pylist(), batch.column("ids").to_pylist()):
                if own == end:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((end, digest.hexdigest()))
                    end, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield batch_of(done)
        if digest:
            yield batch_of([(end, digest.hexdigest())])

    return ranges.repartition("end").sortWithinPartitions("end", "part").mapInArrow(run, "end binary, ends_sha256 string")


def shared_starts(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id``, the smallest conversation that starts with it;
    ``depth``; ``parent_conv_id``, that of the node before; ``n_convs`` that start with it;
    ``n_children``; ``n_leaves``, the nodes below (or itself) where nothing follows;
    ``saved_tokens``, the words below and in it that other conversations repeat; and
    ``ends_sha256``, a digest of the conversations that end there.

    Without conversations there are no nodes."""
    members = saved(sequences(turns, conversations), "conversations").withColumn("end", _end_of(F.col("path")))
    distinct = saved(
        members.groupBy("end").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.first(F.struct("path", "words")).alias("any"))
        .select("end", "n_convs", "first", "any.*"),
        "sequences",
    )
    trie = insert(distinct.where(F.size("path") > 0))
    root = distinct.limit(1).select(
        F.lit(-1).alias("top"), F.lit(0).alias("depth"), F.array(_root_id()).alias("steps"), F.array(F.lit(0).cast("long")).alias("words"),
        F.lit(0).cast("long").alias("words_above"), _root_id().alias("id"), F.lit(None).cast("binary").alias("parent"),
    )
    nodes = root.unionByName(trie) if trie else root
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    ends = distinct.select("end", "n_convs", "first")
    words_here = F.col("words_above") + _total(F.col("words"))
    summed = _with_sums(
        nodes.join(children, nodes["id"] == children["of"], "left").join(ends, nodes["id"] == ends["end"], "left").select(
            "top", "depth", "words", "id", "parent",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("n_convs", F.lit(0)).alias("n_convs"), "first",
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            (F.coalesce("n_convs", F.lit(0)) * words_here).alias("spoken"), _total(F.col("words")).alias("edge_words"), words_here.alias("words_here"),
        )
    )
    # Words of all conversations below the node, less one time each: what is left is repeated.
    below = F.col("spoken") - F.col("n_convs") * F.col("words_here") - (F.col("edge_words") - _total(F.col("words")))
    to_the_end = F.reverse(running(F.reverse("words"), lambda a, b: a + b))
    parents = summed.select(F.col("id").alias("above"), F.col("first").alias("parent_first"))
    digests = _members_digests(members.select("end", "conv_id"))
    rows = (
        summed.withColumn("below", below).withColumn("to_the_end", to_the_end)
        .join(parents, F.col("parent") == F.col("above"), "left").join(digests, F.col("id") == F.col("end"), "left")
        .select("*", F.posexplode("to_the_end").alias("i", "words_on"))
    )
    depth, last = F.col("top") + 1 + F.col("i"), F.col("top") + 1 + F.col("i") == F.col("depth")
    nothing = hashlib.sha256(b"").hexdigest()
    return rows.select(
        F.col("first").alias("conv_id"),
        depth.cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("parent_first")).otherwise(F.col("first")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("below") + (F.col("n_convs") - 1) * F.col("words_on")).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(nothing))).otherwise(nothing).alias("ends_sha256"),
    )
