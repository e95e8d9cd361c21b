"""Training conversations from reply trees: every root-to-leaf path, formatted with reversible markup and a loss mask.

Messages answer other messages.  Paths are found by self-joins that double
their reach: after the first join a message knows its grandparent, after the
next the ancestor four steps up, so a thread of a thousand replies takes ten
joins.  The paths of a tree are ranked by their messages' mean score, and each
becomes one text in which only the assistant's words count for the loss.

Markup: ``<turn ROLE>TEXT</turn>`` and a line feed per message.  Inside roles
and texts ``\\``, ``<`` and ``>`` are written ``\\b``, ``\\l`` and ``\\g``, so no text
can imitate markup and reading back restores it exactly.

Defined results for odd input: null text, role or score counts as empty or 0;
a message whose parent is missing starts a tree; messages without a tree form one of their own; messages that answer each
other in a circle have no root and are left out; rows that repeat a turn follow
one another; an empty table gives no conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocatlas.llm.work import settle

ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))
OPEN, SHUT = "<turn ", "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def threads_as_trees(turns: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the one before."""
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select(F.col("conv_id").alias("tree"), place.alias("node"), "role", "text").select(
        "tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: ``tree``, ``leaf``, ``node`` and ``back``, its steps above the leaf.

    ``messages`` has ``tree``, ``node`` (unique in its tree) and ``parent``.
    """
    nodes = messages.select("tree", "node", "parent")
    known = nodes.select("tree", F.col("node").alias("parent"))
    jumps = settle(nodes.join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "jumps")
    roots = nodes.join(jumps, ["tree", "node"], "left_anti").select("tree", F.col("node"))
    answered = jumps.select("tree", F.col("up").alias("node"))
    paths = settle(nodes.join(answered, ["tree", "node"], "left_anti")
                   .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("back")), "paths")
    longest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest and not jumps.isEmpty():
        above = paths.join(jumps, ["tree", "node"]).select(
            "tree", "leaf", F.col("up").alias("node"), (F.col("back") + reach).alias("back"))
        paths = settle(paths.union(above), "paths")
        further = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("top"))
        jumps = settle(jumps.join(further, ["tree", "up"]).select("tree", "node", F.col("top").alias("up")), "jumps")
        reach *= 2
    rooted = paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf")
    return paths.join(rooted, ["tree", "leaf"], "left_semi")


def format_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One conversation per root-to-leaf path, or per each of the ``best`` ranked ones of a tree.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.  Columns: ``tree``,
    ``leaf``, ``rank``, ``formatted`` and ``loss``, the spans (``first``, ``last``, end exclusive, in
    code points of ``formatted``) that training predicts.
    """
    # Wrapped, a null tree equals itself in joins.
    messages = settle(messages.withColumn("tree", F.struct("tree")), "messages")
    role, text = (escape(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    head = F.concat(F.lit(OPEN), role, F.lit(">"))
    written = messages.select(
        "tree", "node", F.coalesce("score", F.lit(0.0)).alias("score"), F.concat(head, text, F.lit(SHUT)).alias("turn"),
        F.length(head).alias("head"), F.length(text).alias("size"), (F.col("role") == TRAINED_ROLE).alias("trained"))
    path = Window.partitionBy("tree", "leaf").orderBy(F.desc("back"))
    before = F.sum(F.length("turn")).over(path) - F.length("turn")
    turn = F.struct((-F.col("back")).alias("place"), "turn", "trained", (before + F.col("head")).alias("first"),
                    (before + F.col("head") + F.col("size")).alias("last"))
    formatted = (
        reply_paths(messages).join(written, ["tree", "node"]).select("tree", "leaf", "score", turn.alias("turn"))
        .groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list("turn")).alias("turns")))
    ranked = formatted.withColumn(
        "rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")))
    if best is not None:
        ranked = ranked.filter(F.col("rank") <= best)
    return ranked.select(
        F.col("tree.tree").alias("tree"), "leaf", "rank", F.array_join(F.col("turns")["turn"], "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["trained"]),
                    lambda t: F.struct(t["first"].alias("first"), t["last"].alias("last"))).alias("loss"))


def read_turns(formatted: str | Column = "formatted") -> Column:
    """The messages of a formatted conversation: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, SHUT), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(F.substring(piece, len(OPEN) + 1, 1 << 30), ">", 1)).alias("role"),
        unescape(F.split(piece, ">", 2)[1]).alias("text")))


def read_loss(formatted: str = "formatted", loss: str = "loss") -> Column:
    """The text under the loss mask."""
    return F.array_join(F.transform(loss, lambda span: unescape(
        F.substring(F.col(formatted), span["first"].cast("int") + 1, (span["last"] - span["first"]).cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe each by what is read back from its text."""
    read = format_paths(threads_as_trees(turns)).select(
        F.col("tree").alias("conv_id"), "formatted", read_turns().alias("turns"), read_loss().alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
