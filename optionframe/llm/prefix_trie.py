"""The trie of shared conversation openings, measured by the Euler-tour technique.

Conversations that begin with the same turns share the nodes of those turns, so a
model that caches prefixes reads them once.  What a subtree holds is found without
walking down the trie: every node becomes an arc that enters it and an arc that
leaves it, each arc points to the next one of the tour, and ranking this list gives
every arc the sums over all arcs from it to the end.  The difference between a node's two
arcs is its subtree.

The list is ranked in two steps.  One arc in 16 is a ruler; every arc skips ahead, twice as
far in each pass, until it points to a ruler, and then the rulers alone skip to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optionframe.llm.hot_groups import join_groups
from optionframe.llm.mixing import words_in
from optionframe.llm.stored import stored
from optionframe.operators.numbering import number_rows

RULERS = 16
#: Turns of one conversation that a task folds into prefixes at once.
STRETCH = 1024


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening (a sequence of first turns) of the conversations.

    Reads `conv_id` (long), `turn`, `role` and `text`; other columns are ignored.  Turns
    are ordered by `turn`, null first; turns of equal number follow each other in an order that depends on
    their content alone, and repeated rows are turns of their own.  A null role or text
    counts as empty; rows without a conv_id are left out.  `conversations` (conv_id) names
    conversations that count even if they have no turns.

    Returns conv_id (the smallest conversation that begins so), depth (number of turns; 0 for
    the root), parent_conv_id (that of the opening one turn shorter), n_convs
    (conversations that begin so), n_children, n_leaves (openings in the subtree that nothing
    continues, itself included), saved_tokens (words of the subtree that needn't be read again: for each
    opening the words of its last turn times one less than n_convs) and ends_sha256 (digest of the ascending,
    comma-joined ids of the conversations that end here).  No conversations give no rows.
    """
    prefixes = _prefixes(turns.where("conv_id is not null")).checkpoint()
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    ids = ids.distinct().checkpoint()
    nodes = _nodes(prefixes, ids)
    tree = join_groups(nodes.where("depth > 0").select("id", F.col("from_a").alias("a"), F.col("from_b").alias("b")),
                       nodes.select("a", "b", F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs"),
                       ["a", "b"], "n_convs").select("id", "parent", "parent_conv_id").checkpoint()
    placed = number_rows(tree.select("id", "parent"), ["parent"], ["id"], "place").checkpoint()
    children = placed.groupBy("parent").agg(F.count("*").alias("n_children"), F.max_by("id", "place").alias("first_child"))
    nodes = (nodes.join(tree, "id", "left").join(children.withColumnRenamed("parent", "id"), "id", "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).checkpoint())

    sums = _tour_sums(_tour(nodes, placed))
    leaving = F.col("arc") % 2 == 1
    inside = lambda c: F.sum(F.when(leaving, -F.col(c)).otherwise(F.col(c))).alias(c)
    subtrees = sums.groupBy(F.floor(F.col("arc") / 2).alias("id")).agg(inside("n_leaves"), inside("saved_tokens"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(subtrees, "id").join(_ends(prefixes, ids), ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the 128-bit name (a, b) of the opening that it ends, and that of the one before.

    A turn is hashed with its position, so the exclusive or over the first turns names their sequence.
    Long conversations are folded stretch by stretch.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
                        F.xxhash64(F.lit(1), text, role).alias("y"), words_in(text).alias("words"))
    placed = (number_rows(slim, ["conv_id"], ["turn", "x", "y"], "depth", start=1)
              .select("conv_id", "depth", "words", F.xxhash64("depth", "x").alias("x"), F.xxhash64("depth", "y").alias("y"),
                      F.floor(F.col("depth") / STRETCH).alias("stretch")).checkpoint())
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("conv_id", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = (totals.select("conv_id", "stretch", F.bit_xor("x").over(earlier).alias("before_a"),
                            F.bit_xor("y").over(earlier).alias("before_b")).where("stretch > 0 and before_a is not null"))
    folded = placed.select("*", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    whole = lambda name: F.col(name).bitwiseXOR(F.coalesce(f"before_{name}", F.lit(0)))
    return (folded.join(before, ["conv_id", "stretch"], "left")
            .select("conv_id", "depth", "words", "x", "y", whole("a").alias("a"), whole("b").alias("b"))
            .select("conv_id", "depth", "words", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("from_a"),
                    F.col("b").bitwiseXOR(F.col("y")).alias("from_b")))


def _nodes(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per opening, the root (a = b = 0) included, numbered by `id`."""
    none = F.lit(None).cast("long")
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), "conv_id", F.lit(0).cast("long").alias("depth"),
                    "n_convs", F.lit(0).cast("long").alias("words"), none.alias("from_a"), none.alias("from_b")))
    openings = prefixes.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("words").alias("words"), F.min("from_a").alias("from_a"), F.min("from_b").alias("from_b"))
    return root.union(openings).withColumn("id", F.monotonically_increasing_id()).checkpoint()


def _tour(nodes: DataFrame, placed: DataFrame) -> DataFrame:
    """The arcs of the tour: arc 2 * id enters a node and 2 * id + 1 leaves it; `next` is null at the end.

    A node's children are toured from the last `place` to the first.  Entering arcs
    carry what the node itself adds to its subtree.
    """
    before = placed.select("parent", (F.col("place") + 1).alias("place"), F.col("id").alias("sibling"))
    siblings = placed.join(before, ["parent", "place"], "left").select("id", "sibling")
    enter, leave = lambda c: 2 * F.col(c), lambda c: 2 * F.col(c) + 1
    arc = lambda name, after, leaves, saved: F.struct(
        name.alias("arc"), after.alias("next"), leaves.cast("long").alias("n_leaves"), saved.cast("long").alias("saved_tokens"))
    return (nodes.join(siblings, "id", "left")
            .select(F.inline(F.array(
                arc(enter("id"), F.coalesce(enter("first_child"), leave("id")), F.col("n_children") == 0,
                    (F.col("n_convs") - 1) * F.col("words")),
                arc(leave("id"), F.coalesce(enter("sibling"), leave("parent")), F.lit(0), F.lit(0)))))
            .checkpoint())


def _tour_sums(arcs: DataFrame) -> DataFrame:
    """For every arc the sums of n_leaves and saved_tokens from it to the end of the tour."""
    ruler = lambda c: F.pmod(F.xxhash64(c), F.lit(RULERS)) == 0
    near = _skip_ahead(arcs, ruler)
    far = _skip_ahead(near.where(ruler("arc")), lambda c: F.lit(False))
    return _add_ahead(near, far, F.col("next"))


def _skip_ahead(arcs: DataFrame, stop) -> DataFrame:
    """Let `next` of every arc skip to the first stop or past the end, adding up what lies between."""
    moving = F.col("next").isNotNull() & ~stop("next")
    while not arcs.where(moving).isEmpty():
        # Arcs that have arrived get keys of their own, which meet nothing.
        arcs = stored(_add_ahead(arcs, arcs, F.when(moving, F.col("next")).otherwise(-1 - F.col("arc"))), "tour")
    return arcs


def _add_ahead(arcs: DataFrame, others: DataFrame, key: Column) -> DataFrame:
    ahead = others.select(F.col("arc").alias("key"), F.col("next").alias("after"),
                          F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
    more = lambda c: F.coalesce(c, F.lit(0))
    return (arcs.withColumn("key", key).join(ahead, "key", "left")
            .select("arc", F.when(F.col("more_leaves").isNull(), F.col("next")).otherwise(F.col("after")).alias("next"),
                    (F.col("n_leaves") + more("more_leaves")).alias("n_leaves"),
                    (F.col("saved_tokens") + more("more_saved")).alias("saved_tokens")))


def _ends(prefixes: DataFrame, ids: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each opening.

    A digest reads its ids in order, so those of one opening pass through one task, as a stream.
    """
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    root = F.lit(0).cast("long")
    ends = ids.join(last, "conv_id", "left").select(F.coalesce("end.a", root).alias("a"), F.coalesce("end.b", root).alias("b"), "conv_id")
    return (ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_digest_runs, "a long, b long, ends_sha256 string"))


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, conversation in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == node:
                digest.update(b",%d" % conversation)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(b"%d" % conversation)
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)
