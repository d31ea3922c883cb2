"""Reply trees: depth and root of every comment.

A comment's parent is the stored comment whose id equals its ``parent_id``
(one trailing double quote dropped; ``'null'``, ``''`` and NULL mean none).
Comments without a stored parent are top-level roots at depth 0.

Depths are resolved by pointer doubling: every unresolved comment keeps a
pointer to an ancestor and the number of steps to it, and each round
replaces the pointer by that ancestor's pointer, so a chain of length L is
resolved in about log2(L) rounds, each one distributed join.  A comment
still unresolved after its pointer has covered more steps than there are
comments lies on or leads into a cycle and gets NULL depth and root.  Each
round's state is written to the shared checkpoint folder, which keeps
the plan short and makes a lost executor cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.functions.cleaning import parent_ref
from threadline.operators.ranking import running_total
from threadline.session import written


def parent_links(comments: DataFrame) -> DataFrame:
    """``(id, parent)`` where ``parent`` is a stored comment id or NULL."""
    refs = comments.select("id", parent_ref(F.col("parent_id")).alias("ref"))
    ids = comments.select(F.col("id").alias("pid")).where(F.col("pid").isNotNull()).distinct()
    return refs.join(ids, refs["ref"] == ids["pid"], "left") \
        .select("id", F.col("pid").alias("parent"))


def discussion_links(comments: DataFrame) -> DataFrame:
    """As ``parent_links``, but a parent must belong to the same, known post."""
    refs = comments.select("id", "submission_id", parent_ref(F.col("parent_id")).alias("ref"))
    ids = comments.select(F.col("id").alias("pid"), F.col("submission_id").alias("post"))
    return refs.join(ids, (refs["ref"] == ids["pid"]) & (refs["submission_id"] == ids["post"]), "left") \
        .select("id", F.col("pid").alias("parent"))


def thread_depths(comments: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``(id, root_id, depth)`` for every comment; NULL on or into a cycle.

    ``links`` holds each comment's parent, by default that of ``parent_links``.

    Only the comments still unresolved are rewritten each round: every
    round writes the rows it stepped, and resolved rows stay where they
    were written, so the total written is the comment count plus the sum of
    the unresolved counts, not the comment count times the rounds.  A round
    that resolves nothing is the last: a comment deeper than all resolved ones
    would have an ancestor that this round resolves, so the rest are cyclic.
    """
    links = parent_links(comments) if links is None else links
    first = written(links.select(
        "id",
        F.when(F.col("parent").isNull(), F.col("id")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).alias("depth"),
        F.col("parent").alias("anc"),
        F.lit(1).cast("bigint").alias("dist"),
    ), "thread-links")
    resolved = [first.where(F.col("root").isNotNull())]
    pending = first.where(F.col("root").isNull())
    while not pending.isEmpty():
        known = resolved[0]
        for part in resolved[1:]:
            known = known.unionByName(part)
        lookup = known.unionByName(pending).select(
            F.col("id").alias("l_id"), F.col("root").alias("l_root"),
            F.col("depth").alias("l_depth"), F.col("anc").alias("l_anc"),
            F.col("dist").alias("l_dist"))
        stepped = written(pending.join(lookup, pending["anc"] == lookup["l_id"]).select(
            "id",
            F.col("l_root").alias("root"),
            F.when(F.col("l_root").isNotNull(),
                   (F.col("dist") + F.col("l_depth")).cast("int")).alias("depth"),
            F.when(F.col("l_root").isNull(), F.col("l_anc")).alias("anc"),
            F.when(F.col("l_root").isNull(), F.col("dist") + F.col("l_dist")).alias("dist"),
        ), "thread-step")
        resolved.append(stepped.where(F.col("root").isNotNull()))
        pending = stepped.where(F.col("root").isNull())
        if resolved[-1].isEmpty():
            break
    out = pending
    for part in resolved:
        out = out.unionByName(part)
    return out.select("id", F.col("root").alias("root_id"), F.col("depth").cast("int"))


def _tree_sizes(tree: DataFrame, rounds: int) -> DataFrame:
    """``(id, size)``: comments in the tree below each one, itself included.

    After round k a comment counts those less than 2^k levels below it, and
    adds what the comments exactly 2^k levels below it have counted.
    """
    now = tree.select("id", F.col("parent").alias("up"), F.lit(1).cast("bigint").alias("size"))
    for _ in range(rounds):
        below = now.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("b_id")).agg(F.sum("size").alias("more"))
        above = now.select(F.col("id").alias("a_id"), F.col("up").alias("a_up"))
        joined = now.join(below, now["id"] == below["b_id"], "left").join(above, F.col("up") == F.col("a_id"), "left")
        now = written(joined.select("id", F.col("a_up").alias("up"),
                                    (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")), "tree-sizes")
    return now.select("id", "size")


def _path_sums(tree: DataFrame, value: str, rounds: int) -> DataFrame:
    """``(id, total)``: the values of each comment and all above it, summed."""
    now = tree.select("id", F.col("parent").alias("up"), F.col(value).alias("total"))
    for _ in range(rounds):
        above = now.select(F.col("id").alias("a_id"), F.col("up").alias("a_up"), F.col("total").alias("a_total"))
        now = written(now.join(above, now["up"] == above["a_id"], "left")
                      .select("id", F.col("a_up").alias("up"),
                              (F.col("total") + F.coalesce("a_total", F.lit(0))).alias("total")), "path-sums")
    return now.select("id", "total")


def reading_order(comments: DataFrame) -> DataFrame:
    """``(submission_id, position, id, depth)`` of every comment, as a reader
    meets them: replies below their parent, siblings by score.

    A comment stands behind its parent by one place and by the sizes of the
    trees of all siblings before it.  So its position is a sum along its path
    to the top.  Sizes and sums take a number of joins that grows with the
    logarithm of the deepest reply; siblings are ranked by a running total over
    one sort of all comments.  No task holds a whole discussion.

    Comments without a score come first.  Those on or leading into a cycle of
    replies have neither position nor depth and take no place.
    """
    links = written(discussion_links(comments), "discussion-links")
    depths = thread_depths(comments, links).select("id", "depth")
    placed = written(comments.select("id", "submission_id", "score").join(links, "id").join(depths, "id"), "placed")
    tree = placed.where(F.col("depth").isNotNull())
    rounds = int(tree.agg(F.max("depth")).first()[0] or 0).bit_length()

    siblings = ["submission_id", "parent"]
    order = [*map(F.col, siblings), F.col("score").desc_nulls_first(), F.col("id")]
    sized = written(running_total(tree.join(_tree_sizes(tree, rounds), "id"), "size", "before", order), "sized")
    first = written(sized.groupBy(*(F.col(c).alias(f"f_{c}") for c in siblings)).agg(F.min("before").alias("start")),
                    "first-siblings")
    same = [F.col(c).eqNullSafe(F.col(f"f_{c}")) for c in siblings]
    offsets = written(sized.join(first, same).withColumn("offset", F.col("before") - F.col("start")), "offsets")
    return placed.join(_path_sums(offsets, "offset", rounds), "id", "left").select(
        "submission_id", (F.col("total") + F.col("depth") + 1).alias("position"), "id", "depth")
