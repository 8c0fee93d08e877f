"""A trie of conversations that begin alike, with totals over every subtree.

A node stands for the first turns of all conversations that share them, so it is the
text that a cache or a training batch needs only once. Totals over subtrees come from a
centroid decomposition, which takes as many steps for a single endless conversation as
for a bushy trie:

* In a connected part of the trie the centroid is the deepest node with more than half
  of the part's turns below it. What lies in its subtree is summed, and the sum added to
  every node on the path from the centroid to the part's top.
* Without the centroid the part falls into pieces with at most half of the turns each,
  which are treated in the same way. Any two nodes, one below the other, are parted once,
  so everything is added exactly once.

Large parts are split with joins. As soon as a piece fits into a task, it is finished there.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpline.llm.hot_keys import join_weighted
from chirpline.session import ship_package

PART_TURNS = 20_000  # turns that the pieces finished in one task may stand for
TOTALS = ("n_leaves", "saved_tokens")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, role, text``: the turns of each conversation, counted from 1.

    Turns are in order of ``turn``, null first; equal ones by role and text. Null roles
    and texts become empty. One conversation may hold any share of all rows: turns are
    range-sorted, so it spreads over tasks.
    """
    return _numbered(conversations, "role", "text").select("conv_id", "depth", "role", "text").checkpoint()


def _numbered(conversations: DataFrame, *columns) -> DataFrame:
    """``columns`` of the turns in order, with their ``depth`` and their place ``at`` among all rows."""
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    order = ["conv_id", "turn", "role", "text"]
    placed = (conversations.select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", *columns, F.monotonically_increasing_id().alias("at")).checkpoint())
    return _running(placed.withColumn("turns", F.lit(1).cast("long")), F.sum, {"depth": "turns"}, lambda a, b: a + b)


def _running(rows: DataFrame, fold, columns: dict[str, str], both) -> DataFrame:
    """Fold columns along each conversation, in ``at`` order, without gathering it in one task.

    The upper bits of ``at`` name the stretch of rows that were sorted together.
    """
    stretch = ["conv_id", "stretch"]
    rows = rows.withColumn("stretch", F.shiftright("at", 33))
    inside = Window.partitionBy(*stretch).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy(*stretch).agg(*[fold(c).alias(f"_{name}") for name, c in columns.items()])
    starts = whole.select(*stretch, *[F.coalesce(fold(f"_{name}").over(before), F.lit(0)).alias(f"_{name}")
                                      for name in columns])
    found = rows.withColumns({name: fold(c).over(inside) for name, c in columns.items()}).join(starts, stretch)
    return found.withColumns({name: both(F.col(name), F.col(f"_{name}")) for name in columns}).drop(
        "stretch", *[f"_{name}" for name in columns])


def _prefixes(conversations: DataFrame, members: DataFrame | None) -> DataFrame:
    """Every prefix of every conversation, from the empty one on, by two hashes of its turns.

    The hashes of turns, each with its depth, combine by XOR, which can be done in parts.
    """
    mark = lambda salt, *columns: F.xxhash64(F.lit(salt), *columns)
    turns = _numbered(conversations, F.length("text").cast("long").alias("n_chars"),
                      mark(1, "role", "text").alias("said_1"), mark(2, "role", "text").alias("said_2"))
    turns = turns.select("conv_id", "depth", "at", "n_chars", mark(1, "depth", "said_1").alias("one"),
                         mark(2, "depth", "said_2").alias("two")).checkpoint()
    hashed = _running(turns, F.bit_xor, {"first": "one", "second": "two"}, lambda a, b: a.bitwiseXOR(b))
    known = conversations.select(F.col("conv_id").cast("long"))
    if members is not None:
        known = known.unionByName(members.select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    roots = known.where("conv_id is not null").distinct().select(
        "conv_id", *[zero.alias(c) for c in ("depth", "first", "second", "before_1", "before_2", "n_chars")])
    rows = hashed.where("conv_id is not null").select(
        "conv_id", "depth", "first", "second", F.col("first").bitwiseXOR(F.col("one")).alias("before_1"),
        F.col("second").bitwiseXOR(F.col("two")).alias("before_2"), "n_chars").unionByName(roots)
    length = turns.groupBy("conv_id").agg(F.max("depth").alias("length"))
    return rows.join(length, "conv_id", "left").withColumn("length", F.coalesce("length", zero))


def _digests(batches):
    """SHA-256 of the ids of each node, which arrive sorted; only one node is open at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        columns = [batch.column(i).to_numpy() for i in range(2)]
        cuts = np.flatnonzero(np.concatenate([[True], (columns[0][1:] != columns[0][:-1])
                                              | (columns[1][1:] != columns[1][:-1])])) if batch.num_rows else []
        ids = pc.cast(batch.column(2), pa.string())
        for a, b in zip(cuts, [*cuts[1:], batch.num_rows]):
            found = (int(columns[0][a]), int(columns[1][a]))
            if found != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = found, sha256()
            else:
                digest.update(b",")
            digest.update(",".join(ids[a:b].to_pylist()).encode())
        if len(done) >= 10_000:
            yield _digest_batch(done)
            done = []
    if node is not None:
        yield _digest_batch([*done, (*node, digest.hexdigest())])


def _digest_batch(rows) -> pa.RecordBatch:
    conv, depth, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), pa.array(digest)],
                                      names=["conv_id", "depth", "ends_sha256"])


def roll_up(parent: list[int], turns: list[int], own: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sums of ``own`` over the subtree of each node of a forest, by centroids.

    ``parent`` has a node's parent, -1 for a top; ``turns`` what its subtree stands for.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    turns, totals = list(turns), [(0, 0)] * len(parent)
    cut, open_ = [False] * len(parent), [node for node, above in enumerate(parent) if above < 0]
    while open_:
        top = open_.pop()
        centroid, heavy = top, top
        while heavy is not None:
            centroid = heavy
            heavy = next((c for c in children[centroid] if not cut[c] and 2 * turns[c] > turns[top]), None)
        below, leaves, saved = [centroid], 0, 0
        for node in below:  # grows while it is read
            leaves, saved = leaves + own[node][0], saved + own[node][1]
            below += [c for c in children[node] if not cut[c]]
        node, gone = centroid, turns[centroid]
        while True:
            totals[node] = totals[node][0] + leaves, totals[node][1] + saved
            turns[node] -= gone
            if node == top:
                break
            node = parent[node]
        cut[centroid] = True
        open_ += [c for c in children[centroid] if not cut[c]]
        if centroid != top:
            open_.append(top)
    return totals


_NODE = "conv_id long, depth long, n_leaves long, saved_tokens long"


def _finish(table: pa.Table) -> pa.Table:
    """Finish all parts in ``table``, adding to what their nodes have so far."""
    column = lambda name: table.column(name).to_pylist()
    names = list(zip(column("conv_id"), column("depth")))
    place = {name: i for i, name in enumerate(names)}
    tops = zip(column("top_conv"), column("top_depth"))
    parent = [-1 if name == top else place[above, name[1] - 1]
              for name, top, above in zip(names, tops, column("parent"))]
    added = roll_up(parent, column("turns"), list(zip(column("leaf"), column("saved"))))
    sums = [pa.array([a[i] + b for a, b in zip(added, column(name))], pa.int64()) for i, name in enumerate(TOTALS)]
    return pa.table([table.column("conv_id"), table.column("depth"), *sums], names=["conv_id", "depth", *TOTALS])


def _split(open_: DataFrame, paths: DataFrame, large: DataFrame) -> DataFrame:
    """Take the centroid out of each ``large`` part of ``open_``.

    ``paths`` names the node at each depth of a conversation and its parent. There are
    fewer large parts than turns by a factor of PART_TURNS, so they are broadcast.
    """
    part = ["top_conv", "top_depth"]
    centroids = (open_.join(F.broadcast(large), part).where(2 * F.col("turns") > F.col("total"))
                 .groupBy(*part).agg(F.max(F.struct("depth", "conv_id", "turns")).alias("c"))
                 .select(*part, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"),
                         F.col("c.turns").alias("c_turns")).checkpoint())
    few = F.broadcast(centroids)
    # Conversations that go on below a centroid, each with the child that it goes through.
    below = (paths.join(few, (paths["depth"] == F.col("c_depth") + 1) & (paths["parent"] == F.col("c_conv")))
             .select("conv_id", *part, F.col("node").alias("child")))
    above = (paths.join(few, (paths["conv_id"] == F.col("c_conv")) & paths["depth"].between(
        F.col("top_depth"), F.col("c_depth"))).select(F.col("node").alias("conv_id"), "depth", F.lit(True).alias("on_path")))
    marked = (open_.join(few, part, "left").join(below, ["conv_id", *part], "left")
              .join(above, ["conv_id", "depth"], "left")
              .withColumn("is_c", F.coalesce((F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth")),
                                             F.lit(False)))
              .withColumn("child", F.when(F.col("depth") > F.col("c_depth"), F.col("child"))).checkpoint())
    sums = marked.where("is_c or child is not null").groupBy(*part).agg(
        F.sum("leaf").alias("c_leaves"), F.sum("saved").alias("c_saved"))
    add = lambda name, more: (F.col(name) + F.when(F.col("on_path"), F.col(more)).otherwise(0)).alias(name)
    return marked.join(F.broadcast(sums), part, "left").select(
        "conv_id", "depth", "parent", "leaf", "saved", add("n_leaves", "c_leaves"), add("saved_tokens", "c_saved"),
        (F.col("turns") - F.when(F.col("on_path"), F.col("c_turns")).otherwise(0)).alias("turns"),
        F.coalesce("child", "top_conv").alias("top_conv"),
        F.when(F.col("child").isNotNull(), F.col("c_depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        F.col("is_c").alias("done")).checkpoint()


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``conv_id, depth, n_leaves, saved_tokens``: sums of ``leaf`` and ``saved`` over subtrees."""
    root = nodes.where("depth = 0").first()
    at_root = {"top_conv": root and root["conv_id"], "top_depth": 0, **dict.fromkeys(TOTALS, 0)}
    open_ = nodes.select("conv_id", "depth", "parent", "leaf", "saved", "turns", *[
        F.lit(value).cast("long").alias(name) for name, value in at_root.items()])
    finished = []
    while True:
        large = open_.where((F.col("conv_id") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth"))
                            & (F.col("turns") > PART_TURNS)).select("top_conv", "top_depth", F.col("turns").alias("total"))
        if large.isEmpty():
            break
        split = _split(open_, paths, large)
        finished.append(split.where("done").select("conv_id", "depth", *TOTALS))
        open_ = split.where("not done").drop("done")
    # Whole parts go to a task together, as many as one large part might have been.
    groups = open_.agg(F.count("*")).first()[0] // PART_TURNS + 1
    group = F.pmod(F.xxhash64("top_conv", "top_depth"), F.lit(max(groups, 8)))
    out = open_.withColumn("group", group).groupBy("group").applyInArrow(_finish, _NODE)
    for part in finished:
        out = out.unionByName(part)
    return out


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of ``conversations`` (``conv_id, turn, role, text``).

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns; the
    empty beginning is the root. ``parent_conv_id`` names its parent, ``n_convs`` counts
    the conversations that begin so, ``n_children`` the ways in which they go on.
    ``n_leaves`` are the nodes of the subtree that nothing follows, and ``saved_tokens``
    the characters of the subtree that needn't be repeated: of each node's last text, one
    copy for every further member. ``ends_sha256`` is the digest of the ids, in order and
    joined by commas, of the conversations that end here.

    See :func:`numbered_turns` for the order of turns and for nulls. ``members`` may name
    further conversations, without any turns. Rows without a conversation id are left
    out; repeated rows are turns of their own; other columns are not read. An empty table
    gives an empty result.
    """
    ship_package(conversations.sparkSession)
    rows = _prefixes(conversations, members).checkpoint()
    key = ["depth", "first", "second"]
    groups = rows.groupBy(*key).agg(
        F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("before_1").alias("before_1"),
        F.first("before_2").alias("before_2"), F.first("n_chars").alias("n_chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("turns")).checkpoint()
    total = rows.count()
    above = groups.select((F.col("depth") + 1).alias("depth"), F.col("first").alias("before_1"),
                          F.col("second").alias("before_2"), F.col("node").alias("parent"),
                          F.col("n_convs").alias("weight"))
    others = ["first", "second", "node", "n_chars", "turns", F.col("n_convs").alias("members")]
    named = join_weighted(groups.select("depth", "before_1", "before_2", *others), above, ["depth", "before_1", "before_2"],
                     total).select(*key, "node", "n_chars", "turns", "members", "parent").unionByName(
        groups.where("depth = 0").select(*key, *others[2:], F.lit(None).cast("long").alias("parent"))).checkpoint()
    children = named.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = named.join(children, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", "parent", F.col("members").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("members") - 1) * F.col("n_chars")).alias("saved"), "turns").checkpoint()
    placed = join_weighted(rows.select("conv_id", *key, "length"),
                      named.select(*key, "node", "parent", F.col("members").alias("weight")), key, total).checkpoint()
    # Only conversations that name a node are ever looked up.
    paths = placed.select("conv_id", "depth", "node", "parent").join(
        nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    totals = subtree_totals(nodes, paths)
    digests = (placed.where("depth = length").select("node", "depth", "conv_id")
               .repartition("node", "depth").sortWithinPartitions("node", "depth", "conv_id")
               .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string"))
    return (nodes.join(totals, ["conv_id", "depth"]).join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
