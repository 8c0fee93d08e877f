"""Exact join of near copies by the Jaccard similarity of their word shingles.

One minus the Jaccard similarity is a metric, so documents can be joined like
points in a space:

1. Equal sets of shingles become one point.
2. Each shingle that several sets share counts how many do. A set that links to
   another one shares most of its shingles; all other sets drop out here.
3. A set and its partner have one of their rarest shingles in common. Each of these
   elects the most central of its sets as a pivot, and a set belongs to the region of
   every pivot so elected: its own and, near a border, those of its neighbours. So
   any two sets that link meet in a region.
4. Within a region, all distances to the pivot are computed. What is near the pivot is
   linked through it. What is far, together with those that the triangle inequality
   allows to be near something far, forms a smaller region with a new pivot, and so on.

Only sets in regions are ever compared. The distances of a large region are computed in
many tasks and to several pivots at once, so a group of copies may hold any share of all
documents; once a region is small, one task finishes it. A region that its pivots can't
halve is cut into blocks that meet pairwise.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chirpline.llm.components import connected_components
from chirpline.llm.hot_keys import join_weighted
from chirpline.llm.words import hash_words, mixed
from chirpline.session import ship_package
from chirpline.sources.tables import read_table

WORDS, PERCENT = 5, 75
RANGE_SHINGLES = 2_000_000  # shingles that meet in one task
REGION_SETS, PIVOTS = 500, 16  # sets that one task joins or measures at once; pivots of a larger region
BLOCK_SHINGLES = 2_000_000  # shingles of the sets in one block of a region
TEXTS_AT_ONCE = 1024
# A shingle on this share of the texts at hand is common; it skips the counting.
COMMON_SHARE, COMMON_TEXTS, COMMON_LISTED = 1 / 64, 16, 100_000
_COMMON_RANK = 255


def shingle_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """The sorted, distinct hashes of the shingles of each text.

    A shingle is ``size`` words in a row, with A-Z in lower case. A text with
    fewer words has one shingle, all of them; without words it has none.
    """
    words = hash_words(texts, lower=True)
    steps = np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    rows = np.zeros(len(words.hashes), np.uint64)
    for step, place in zip(steps, range(size)):
        rows += mixed(padded[place:place + len(rows)] + step)
    rows, out = mixed(rows), []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= size:
            out.append(np.unique(rows[start:end - size + 1]))
        elif end > start:
            few = mixed(words.hashes[start:end] + steps[:end - start]).sum(dtype=np.uint64)
            out.append(mixed(np.array([few + np.uint64(end - start)], np.uint64)))
        else:
            out.append(rows[:0])
    return out


def set_key(shingles: np.ndarray) -> int:
    """A 63-bit hash of a set; equal keys are taken for equal sets."""
    total = mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(np.array([total], np.uint64))[0] >> np.uint64(1))


def _text_slices(batches, column: int):
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield part, shingle_sets(part.column(column))


def _members(batches):
    """``doc_id, n_shingles, key`` per text, and on one row per slice its common shingles."""
    for part, sets in _text_slices(batches, 1):
        different = list({set_key(s): s for s in sets}.values())
        values, counts = np.unique(np.concatenate([*different, np.zeros(0, np.uint64)]), return_counts=True)
        common = values[counts >= max(COMMON_TEXTS, COMMON_SHARE * len(different))].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([common.tolist()] + [None] * (len(sets) - 1), pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "key", "common"])


def _ranges(bits: int, common: np.ndarray):
    """Deal the shingles of all texts to ranges of their hash.

    Each row holds, for one range and slice of texts, the sets' keys, how many shingles
    each has there, and 32 further bits of every shingle. Common shingles go by their
    set instead, to ranges below zero, as their place in ``common``.
    """
    def deal(batches):
        seen: set[int] = set()
        for _, sets in _text_slices(batches, 0):
            new = {k: s for k, s in ((set_key(s), s) for s in sets if len(s)) if k not in seen}
            seen.update(new)
            if not new:
                continue
            keys, lengths = np.array(list(new), np.int64), [len(s) for s in new.values()]
            shingles, owner = np.concatenate(list(new.values())), np.repeat(np.arange(len(keys)), lengths)
            part = (shingles >> np.uint64(64 - bits)).astype(np.int32)
            rest = (shingles >> np.uint64(32 - bits)).astype(np.uint32)
            if len(common):
                place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                known = common[place] == shingles
                part[known] = -1 - (keys[owner[known]] % (1 << bits))
                rest[known] = place[known]
            order = np.argsort(part, kind="stable")
            part, owner, rest = part[order], owner[order], rest[order]
            runs = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
            counts = np.diff(np.append(runs, len(part))).astype(np.int32)
            cuts = np.flatnonzero(np.concatenate([[True], part[runs][1:] != part[runs][:-1]]))
            rows = []
            for a, b in zip(cuts, np.append(cuts[1:], len(runs))):
                first, last = runs[a], runs[b] if b < len(runs) else len(part)
                rows.append((int(part[first]), keys[owner[runs[a:b]]].tobytes(), counts[a:b].tobytes(),
                             rest[first:last].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                names=["part", "keys", "counts", "rest"])
    return deal


def _shared(bits: int):
    """Of each set, the shingles in one range that other sets have too, with their rank.

    The rank grows with the number of sets and is the same wherever a shingle occurs.
    """
    def find(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts, rest = (np.concatenate([np.frombuffer(v.as_py(), t) for v in table.column(c)])
                              for c, t in (("keys", np.int64), ("counts", np.int32), ("rest", np.uint32)))
        known, place = np.unique(keys, return_inverse=True)
        # Sorted by shingle, then set; a set that several tasks sent counts once.
        pairs = np.unique(rest.astype(np.uint64) << np.uint64(32) | np.repeat(place, counts).astype(np.uint64))
        rest, owner = pairs >> np.uint64(32), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        if part < 0:
            ranks, part = np.full(len(rest), _COMMON_RANK, np.uint8), 1 << bits
        else:
            first = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
            sets = np.diff(np.append(first, len(rest)))
            ranks = np.repeat(np.minimum(8 * np.log2(sets), _COMMON_RANK - 1).astype(np.uint8), sets)
            several = np.repeat(sets, sets) > 1
            rest, owner, ranks = rest[several], owner[several], ranks[several]
        order = np.argsort(owner, kind="stable")
        rest, owner, ranks = (rest[order] | np.uint64(part << 32)), owner[order], ranks[order]
        cuts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]])) if len(owner) else owner
        ends = np.append(cuts[1:], len(owner)) if len(owner) else owner
        return pa.table({"key": pa.array(known[owner[cuts]], pa.int64()),
                         "shared": pa.array([rest[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                         "ranks": pa.array([ranks[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})
    return find


def _windows(batches):
    """The rarest shingles of each set, one of which it has in common with any partner.

    A partner lacks at most a quarter of the set's shingles. So of its first quarter
    plus one, by rank, at least one is shared; those that no other set has come first.
    """
    for batch in batches:
        keys, names = [], []
        for key, n, shared, ranks in zip(*(batch.column(i).to_pylist() for i in range(4))):
            shared, ranks = (np.frombuffer(b"".join(x), t) for x, t in ((shared, np.uint64), (ranks, np.uint8)))
            window = n * (100 - PERCENT) // 100 + 1 - (n - len(shared))
            names.append(shared[np.lexsort((shared, ranks))[:window]].astype(np.int64))
            keys.append(key)
        sizes = [len(x) for x in names]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(keys, np.int64), sizes)),
             pa.array(np.concatenate([*names, np.zeros(0, np.int64)]))], names=["key", "shingle"])


def join_region(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links between places in ``sets`` that connect exactly what is similar enough.

    ``sizes`` are those of the whole sets; ``sets`` may leave out what no other
    set has. Members of one component need no further link and get none.
    """
    lengths = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    label, links = np.arange(len(sets)), []
    inside = np.arange(len(sets))
    far = inside
    while len(inside) > 1 and len(np.unique(label[inside])) > 1:
        # The most central set: the one with the fewest shingles of its own.
        pivot = far[np.argmax(lengths[far] / sizes[far])]
        others = inside[inside != pivot]
        marked = np.zeros(len(names), np.int64)
        marked[flat[starts[pivot]:starts[pivot + 1]]] = 1
        take = lengths[others]
        first = np.concatenate([[0], np.cumsum(take)])[:-1]
        where = np.arange(take.sum()) + np.repeat(starts[others] - first, take)
        both = np.add.reduceat(marked[flat[where]], first)
        union = sizes[pivot] + sizes[others] - both
        near = 100 * both >= PERCENT * union
        for other in others[near]:
            if label[other] != label[pivot]:
                links.append((int(pivot), int(other)))
                label[label == label[other]] = label[pivot]
        if near.all():
            break
        # Whatever is near something far lies, by the triangle inequality, no more than
        # the radius closer to the pivot than that.
        distance = 1 - both / union
        edge = distance[~near].min() - (1 - PERCENT / 100) - 1e-9
        far, inside = others[~near], others[~near | (distance >= edge)]
    return links


def _join(table: pa.Table) -> pa.Table:
    keys = table.column("key").to_numpy()
    sets = [np.frombuffer(b"".join(s), np.uint64) for s in table.column("shared").to_pylist()]
    links = join_region(sets, table.column("n").to_numpy()) if len(sets) > 1 else []
    a, b = (pa.array([keys[link[i]] for link in links], pa.int64()) for i in (0, 1))
    return pa.table({"a": a, "b": b})


def _measure(members: pa.Table, pivots: pa.Table) -> pa.Table:
    """The pivots of a region that each set is similar to, and its distance to the first pivot."""
    near, distance = [], np.zeros(members.num_rows)
    if members.num_rows:
        pivots, sizes = pivots.sort_by("rank"), members.column("n").to_numpy()
        heads = [(key, n, np.sort(np.frombuffer(b"".join(parts), np.uint64))) for key, n, parts in
                 zip(*(pivots.column(c).to_pylist() for c in ("pivot", "n", "shared")))]
        for i, parts in enumerate(members.column("shared")):
            own = np.frombuffer(b"".join(parts.as_py()), np.uint64)
            near.append([])
            for place, (key, n, pivot) in enumerate(heads):
                both = int((pivot[np.minimum(np.searchsorted(pivot, own), len(pivot) - 1)] == own).sum())
                union = n + int(sizes[i]) - both
                if 100 * both >= PERCENT * union:
                    near[i].append(key)
                if not place:
                    distance[i] = 1 - both / union
    return pa.table([*(members.column(c) for c in ("region", "key", "joined", "central")), pa.array(distance),
                     pa.array(near, pa.list_(pa.int64()))], names=["region", "key", "joined", "central", "distance", "near"])


def _main_group(lists: pa.Table) -> pa.Table:
    """Which pivots of a region are in one component, by the sets between them.

    That is the component of the sets joined before, or at first the largest one.
    """
    label, sets, before = {}, {}, None
    for near, joined, count in zip(*(lists.column(c).to_pylist() for c in ("near", "joined", "sets"))):
        group = [None, *near] if joined else near  # None stands for all that was joined before
        for pivot in group:
            label.setdefault(pivot, pivot)
        for pivot in group[1:]:
            old, new = label[pivot], label[group[0]]
            label.update({p: new for p, own in label.items() if own == old})
        if group:
            sets[group[0]] = sets.get(group[0], 0) + count
    totals = {}
    for pivot, count in sets.items():
        totals[label[pivot]] = totals.get(label[pivot], 0) + count
    main = label[None] if None in label else max(totals, key=totals.get)
    pivots = [p for p in label if p is not None]
    return pa.table({"region": lists.column("region")[:1], "pivots": pa.array([pivots], pa.list_(pa.int64())),
                     "main": pa.array([[p for p in pivots if label[p] == main]], pa.list_(pa.int64()))})


def shrink_regions(regions: DataFrame, points: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Replace large regions by what their pivots leave of them, and return the links found.

    ``regions`` has ``key, region``. The distances to the most central sets of a region are
    computed in as many tasks as it needs. Sets that this joins to one component need no
    links among each other; the others are loose. That goes on while it at least halves the
    loose sets of a region.
    """
    open_ = regions.join(points.select("key", (F.col("n_shared") / F.col("n")).alias("central")), "key").withColumn(
        "joined", F.lit(False)).checkpoint()
    done, links, sets = [], [], F.col("sets")
    while True:
        sizes = open_.groupBy("region").agg(F.count("*").alias("sets"), F.count("*").alias("weight"),
                                            F.sum((~F.col("joined")).cast("long")).alias("loose")).checkpoint()
        if sizes.where(sets > REGION_SETS).isEmpty():
            done.append(open_.select("key", "region"))
            break
        total = open_.count()
        sized = join_weighted(open_, sizes, ["region"], total)
        done.append(sized.where(sets <= REGION_SETS).select("key", "region"))
        large, tasks = sized.where(sets > REGION_SETS), F.ceil(sets / REGION_SETS).cast("int")
        members = large.withColumn("task", F.pmod(F.xxhash64("key"), tasks).cast("int")).join(
            points.select("key", "n", "shared"), "key")
        central = Window.partitionBy("region").orderBy(F.desc("central"), "key")
        pivots = (large.where("not joined").withColumn("rank", F.row_number().over(central)).where(F.col("rank") <= PIVOTS)
                  .withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1)))
                  .join(points.select("key", "n", "shared"), "key").withColumnRenamed("key", "pivot")
                  # New names for Spark, which has the same columns on the other side.
                  .select(*[F.col(c).alias(c) for c in ("region", "task", "rank", "pivot", "n", "shared")]))
        measured = (members.groupBy("region", "task").cogroup(pivots.groupBy("region", "task")).applyInArrow(
            _measure, "region long, key long, joined boolean, central double, distance double, near array<long>")
            .checkpoint())
        links.append(measured.select(F.explode("near").alias("a"), F.col("key").alias("b")).where("a <> b"))
        groups = (measured.groupBy("region", "near", "joined").agg(F.count("*").alias("sets")).groupBy("region")
                  .applyInArrow(_main_group, "region long, pivots array<long>, main array<long>"))
        judged = (join_weighted(measured, groups.join(sizes.select("region", "weight"), "region"), ["region"], total)
                  .where(~F.array_contains("pivots", F.col("key")))  # these have met all others
                  .withColumn("joined", F.col("joined") | F.arrays_overlap("near", "main")).checkpoint())
        # Whatever is near something loose is, by the triangle inequality, no more than the
        # radius closer to the pivot than that.
        left = judged.where("not joined").groupBy("region").agg(
            (F.min("distance") - (1 - PERCENT / 100) - 1e-9).alias("edge"), F.count("*").alias("still")).join(
            sizes, "region").select("region", "weight", "edge", (2 * F.col("still") <= F.col("loose")).alias("halved"))
        rest = join_weighted(judged, left, ["region"], total).where(
            ~F.col("joined") | (F.col("distance") >= F.col("edge"))).checkpoint()
        done.append(rest.where("not halved").select("key", "region"))
        open_ = rest.where("halved").select("key", "region", "central", "joined")
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out, links


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents link when their sets of 5-word shingles have a Jaccard similarity of
    0.75 or more; ``component_id`` is the smallest id that links lead to, the own one
    included. ``n_shingles`` is the size of the set.

    Null texts and texts without words have no shingles and link with nothing. Repeated
    rows each give a row. Null ids stay null and name no component, unless all of a
    component's are. Other columns are not read. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    members = texts.mapInArrow(
        _members, "doc_id long, n_shingles long, key long, common array<long>").checkpoint()
    classes = members.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    bits = max(6, (total // RANGE_SHINGLES).bit_length())

    # Shingles that are common in many slices of texts go to all tasks as a short list, the
    # commonest first. Any others are counted like the rest, so the list decides about speed only.
    slices = F.greatest(F.lit(2), F.lit(members.where("common is not null").count() * COMMON_SHARE))
    common = (members.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
              .where(F.col("count") >= slices).orderBy(F.desc("count"), "shingle").limit(COMMON_LISTED).collect())
    common = np.sort(np.array([r["shingle"] for r in common], np.int64).view(np.uint64))

    shared = (texts.select("text").mapInArrow(_ranges(bits, common), "part int, keys binary, counts binary, rest binary")
              .groupBy("part").applyInArrow(_shared(bits), "key long, shared binary, ranks binary"))
    points = (shared.groupBy("key").agg(F.collect_list("shared").alias("shared"), F.collect_list("ranks").alias("ranks"))
              .withColumn("n_shared", F.aggregate("ranks", F.lit(0), lambda n, r: n + F.octet_length(r)))
              .join(classes, "key").where(F.col("n_shared") * 100 >= F.col("n") * PERCENT)
              .select("key", "n", "shared", "ranks", "n_shared").checkpoint())

    windows = points.select("key", "n", "shared", "ranks").mapInArrow(_windows, "key long, shingle long").join(
        points.select("key", (F.col("n_shared") / F.col("n")).alias("central")), "key")
    pivots = (windows.groupBy("shingle").agg(F.max(F.struct("central", "key"))["key"].alias("pivot"),
                                             F.count("*").alias("sets")).where("sets > 1"))
    elected = windows.join(pivots, "shingle").select("key", F.col("pivot").alias("region")).distinct()
    left, found = shrink_regions(elected, points)
    regions = left.join(points.select("key", "n", "shared", "n_shared"), "key")
    blocks = regions.groupBy("region").agg(F.ceil(F.greatest(
        F.sum("n_shared") / BLOCK_SHINGLES, F.count("*") / REGION_SETS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    cells = (regions.join(blocks, "region").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "key", "n", "shared"))
    links = cells.groupBy("region", "low", "high").applyInArrow(_join, "a long, b long")
    for part in found:
        links = links.unionByName(part)

    named = connected_components(links)
    groups = named.join(classes, named["node"] == classes["key"]).groupBy("component").agg(F.min("id").alias("lowest"))
    lowest = named.join(groups, "component").select(F.col("node").alias("key"), "lowest")
    # Written out, so that Spark shuffles both sides of the join below and can split a text
    # with very many copies over several tasks.
    components = classes.join(lowest, "key", "left").select(
        "key", F.coalesce("lowest", "id").alias("lowest")).checkpoint()
    return members.select("doc_id", "n_shingles", "key").join(components, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near copies: of each component the document with the smallest id stays.

    A null id comes after all others. Of rows with equal id and text, one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64(F.col(id_col), F.col(text_col)))
    ids = keyed.select(F.col("_row").alias("row"), F.col(id_col).alias("id")).distinct()
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    stays = (near_copies(keyed, "_row", text_col).select(F.col("doc_id").alias("row"), "component_id").distinct()
             .join(ids, "row").groupBy("component_id").agg(F.min(order)["row"].alias("_row")))
    return keyed.join(stays, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, data_dir, "documents"))
