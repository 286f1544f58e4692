"""Rebuilds conversations from messages that quote what they answer, as e-mails do.

Quoted lines are told by their ``>`` marks. A hash of the quoted passage finds the message
it was taken from; following these links gives each message its conversation and its place
in the order of replies, and the text is kept without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.expressions import let
from quarry.session import stored

MARKS = r"^(?:[ \t]*>)+"
# Lines that announce a quote, in English, German, French and Spanish.
ANNOUNCEMENT = r"^(?:On|Am|Le|El) .{1,200}(?:wrote|schrieb[^:]*|a écrit|escribió) ?:[ \t\r]*$"
BLOCK = 1 << 16  # ids of one text that are searched together


def _lines(text: Column) -> Column:
    """(level, line) of each line: how many marks it starts with, and what follows them."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))


def _text(lines: Column, level: int) -> Column:
    """The lines of one level, less those that announce a quote."""
    kept = F.filter(lines, lambda x: (x["level"] == level) & ~x["line"].rlike(ANNOUNCEMENT))
    return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")


def _key(text: Column) -> Column:
    """A 128-bit hash of a passage, blind to case and white space; null for a blank one."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.unhex(F.md5(plain)))


def _keys(lines: Column) -> Column:
    """A message's own text, and hashes of it and of its first two quote levels, alone and together."""
    own, first, second = (_text(lines, level) for level in range(3))
    return let(F.struct(own.alias("own"), first.alias("first"), second.alias("second")), lambda t: F.struct(
        F.trim(t["own"]).alias("own"), _key(t["own"]).alias("is"), _key(t["first"]).alias("answers"),
        _key(F.concat_ws("\n\n", t["own"], t["first"])).alias("is_reply"),
        F.when(_key(t["second"]).isNotNull(), _key(F.concat_ws("\n\n", t["first"], t["second"]))).alias("answers_reply")))


def _latest_before(messages: DataFrame, made: str, quoted: str) -> DataFrame:
    """(id, found): for each message the latest earlier one whose ``made`` key is its ``quoted`` key.

    A passage that very many messages share is searched in blocks of ids, and only the
    last message of each block is carried over to the next ones.
    """
    def side(key: str, original: bool) -> DataFrame:
        return messages.where(F.col(key).isNotNull()).select(
            F.col(key).alias("key"), "id", F.lit(original).alias("original"))
    both = side(made, True).union(side(quoted, False)).withColumn("block", F.floor(F.col("id") / BLOCK))
    original = F.when(F.col("original"), F.col("id"))
    within = Window.partitionBy("key", "block").orderBy("id", "original").rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max(original).over(within)).where("not original")
    earlier = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = both.groupBy("key", "block").agg(F.max(original).alias("last")).select(
        "key", "block", F.max("last").over(earlier).alias("far"))
    return near.join(blocks, ["key", "block"]).select("id", F.coalesce("near", "far").alias("found"))


def _with_roots(links: DataFrame) -> DataFrame:
    """(id, parent, root, depth), doubling the steps taken towards the first message in every round.

    Only messages that have not reached it yet take part in the next round.
    """
    state = stored(links.select("id", "parent", F.coalesce("parent", "id").alias("root"),
                                F.col("parent").isNotNull().cast("int").alias("depth"),
                                F.col("parent").isNull().alias("done")), "replies")
    finished, moving = state.where("done"), state.where("not done")
    while not moving.isEmpty():
        up = finished.union(moving).select(F.col("id").alias("root"), F.col("root").alias("higher"),
                                           F.col("depth").alias("more"), F.col("done").alias("there"))
        state = stored(moving.join(up, "root").select(
            "id", "parent", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("there").alias("done")), "replies")
        finished, moving = finished.union(state.where("done")), state.where("not done")
    return finished.drop("done")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text",
                  other: tuple[str, ...] = ()) -> DataFrame:
    """One row per message, ordered by conversation, depth and id: conversation_id, depth, its id, parent_id,
    the ``other`` columns and its text without quotes.

    Ids are integers that rise with time. A message answers the latest earlier one whose
    own text and first quote are its first two quote levels, or else whose own text is its
    first level; ``conversation_id`` is the first message's id. Messages without a quote, or
    with one that matches nothing, start a conversation. Blank and null texts have an empty
    text and are never quoted. A message without an id has no conversation_id. Rows that
    repeat an id share its place.
    """
    rows = stored(messages.select(
        F.col(id_col).cast("long").alias("id"), *[F.struct(*other).alias("other")] * bool(other),
        let(_lines(F.col(text_col)), _keys).alias("keys")), "messages")
    rows = rows.select("id", *["other"] * bool(other), "keys.*")
    known = rows.where("id is not null")
    parents = (_latest_before(known, "is_reply", "answers_reply").withColumnRenamed("found", "exact")
               .groupBy("id").agg(F.max("exact").alias("exact"))
               .join(_latest_before(known, "is", "answers").groupBy("id").agg(F.max("found").alias("found")), "id", "full"))
    links = (known.select("id").distinct().join(parents, "id", "left")
             .select("id", F.coalesce("exact", "found").alias("parent")))
    placed = _with_roots(links)
    return (rows.join(placed, "id", "left")
            .select(F.col("root").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.col("id").alias(id_col), F.col("parent").alias("parent_id"), *(["other.*"] if other else []),
                    F.col("own").alias(text_col))
            .orderBy("conversation_id", "depth", id_col))
