"""Conversations from messages that quote what they answer.

Quoted lines begin with one ``>`` per level. A reply's first level repeats the message
it answers, the second what that one had quoted, and so on. Normalised passages are
hashed and joined to the messages they come from, which gives every reply its
original and every message its conversation, told once and without quotes. A reply that
quotes only parts of a message finds it by the lines and sentences they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwx.llm.similarity import stored

#: Quote levels that are compared, and how many message ids one task may order at once for a common passage.
LEVELS = 3
ID_RANGE = 1 << 20

_MARKS = r"^(?:[ \t]*>)*"


def _marked(line: Column) -> Column:
    """A line's quote level, and the line without the marks."""
    depth = F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    quoted = F.struct(depth.alias("depth"), F.regexp_replace(line, _MARKS + " ?", "").alias("bare"))
    return F.when(F.ltrim(line, F.lit(" \t")).startswith(">"), quoted).otherwise(F.struct(F.lit(0).alias("depth"), line.alias("bare")))


def _passage(lines: Column, level: int) -> Column:
    """The text at one quote level."""
    return F.array_join(F.filter(lines, lambda line: line["depth"] == level)["bare"], "\n")


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _pieces(lines: Column, level: int) -> Column:
    """Hashes of the lines and of the sentences at one quote level; other levels end a sentence as empty lines do.

    Lines find parts of lists and verse, sentences find parts that were wrapped anew.
    """
    own = F.transform(lines, lambda line: F.when(line["depth"] == level, line["bare"]).otherwise(""))
    sentences = F.split(F.array_join(own, "\n"), r"\n[ \t]*\n\s*|(?<=[.!?])\s+")
    some = F.filter(F.transform(F.concat(own, sentences), _normal), lambda piece: piece != "")
    return F.array_distinct(F.transform(some, lambda piece: F.xxhash64(piece)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """message_id, text (what the message itself says), passages (its normalised levels from 0 on), and the pieces said and quoted."""
    lines = messages.select(
        F.col("message_id").cast("long").alias("message_id"),
        F.transform(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"\r?\n"), _marked).alias("lines"),
    )
    levels = [_passage(F.col("lines"), k) for k in range(LEVELS + 1)]
    return lines.select("message_id", F.trim(F.regexp_replace(levels[0], r"^\s+|\s+$", "")).alias("text"), F.array(*map(_normal, levels)).alias("passages"), _pieces(F.col("lines"), 0).alias("said"), _pieces(F.col("lines"), 1).alias("quoted"))


def _latest_before(rows: DataFrame) -> DataFrame:
    """Add reply_to, the latest original with the same key before it, to the rows that are not ``original``.

    Ids are ordered within ranges, and each range learns the latest original of those
    before it, so a passage that a great many messages share is spread over tasks.
    """
    rows = rows.withColumn("range", F.floor(F.col("message_id") / ID_RANGE))
    source = F.when(F.col("original"), F.col("message_id"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("key", "range").agg(F.max(source).alias("latest"))
    before = ranges.select("key", "range", F.max("latest").over(earlier).alias("carried"))
    inside = Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.max(source).over(inside)).where("not original").join(before, ["key", "range"])
    return near.withColumn("reply_to", F.coalesce("near", "carried")).where("reply_to is not null")


def _originals(parsed: DataFrame) -> DataFrame:
    """message_id and reply_to of the messages whose quoted passage another message has said before.

    The whole quoted context decides first, the last passage alone second; of several
    originals the latest one before the reply counts.
    """
    said, quoted = F.slice("passages", 1, LEVELS), F.slice("passages", 2, LEVELS)
    key = lambda kind, of: F.xxhash64(F.lit(kind), F.array_join(of, "\u0000"))
    event = lambda kind, of, original: F.struct(F.lit(kind).alias("kind"), key(kind, of).alias("key"), F.lit(original).alias("original"), (F.get(of, F.lit(0)) != "").alias("some"))
    events = F.array(
        event("context", said, True), event("passage", F.slice("passages", 1, 1), True),
        event("context", quoted, False), event("passage", F.slice("passages", 2, 1), False),
    )
    rows = parsed.where("message_id is not null").select("message_id", F.explode(events).alias("e"))
    found = _latest_before(rows.where("e.some").select("message_id", "e.*"))
    return found.groupBy("message_id").agg(F.min_by("reply_to", "kind").alias("reply_to"))


def _partial_originals(parsed: DataFrame, whole: DataFrame) -> DataFrame:
    """message_id and reply_to of the messages that quote parts of another one, as far as ``whole`` doesn't link them.

    Each quoted piece proposes the latest earlier message that says it. The proposed
    message that says most of the quoted pieces counts, and of several the latest.
    """
    known = parsed.where("message_id is not null")
    quoted = known.join(whole, "message_id", "left_anti").select("message_id", F.explode("quoted").alias("key")).distinct()
    quoted = stored(quoted, "quoted-pieces")
    said = known.select("message_id", F.explode("said").alias("key")).join(quoted.select("key").distinct(), "key", "left_semi")
    said = stored(said.select("message_id", "key").distinct(), "said-pieces")
    rows = quoted.withColumn("original", F.lit(False)).union(said.withColumn("original", F.lit(True)))
    proposed = _latest_before(rows).select("message_id", "reply_to").distinct()
    shared = proposed.join(quoted, "message_id").join(said.withColumnRenamed("message_id", "reply_to"), ["reply_to", "key"])
    counted = shared.groupBy("message_id", "reply_to").agg(F.count("*").alias("n"))
    return counted.groupBy("message_id").agg(F.max_by("reply_to", F.struct("n", "reply_to")).alias("reply_to"))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Put messages into conversations by what they quote.

    Returns one row per message: message_id, reply_to (null for one that answers
    nothing known), conversation_id (its first message), depth (replies since then) and
    text without quoted lines. Ordered by depth and message_id, a conversation reads in
    reply order. A message answers earlier ids only; it may
    quote the whole of one or some of its lines or sentences. Null, empty and fully quoted texts
    give an empty text, which nothing can answer by a quote; a null id stays outside all
    conversations; rows that repeat an id have the same place. Other columns are left out.
    """
    parsed = stored(parse_quotes(messages), "quotes")
    whole = stored(_originals(parsed), "whole-quotes")
    links = stored(whole.union(_partial_originals(parsed, whole)), "quote-links")
    # follow the links in jumps that double until every message knows its first one
    reach = links.select("message_id", F.col("reply_to").alias("top"), F.lit(1).alias("depth"))
    while True:
        on = reach.select(F.col("message_id").alias("top"), F.col("top").alias("above"), F.col("depth").alias("more"))
        joined = reach.join(on, "top", "left")
        reach = stored(
            joined.select("message_id", F.coalesce("above", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("above").isNotNull().alias("moved")),
            "quote-tops",
        )
        moved = reach.where("moved").limit(1).count()
        reach = reach.drop("moved")
        if not moved:
            break
    placed = parsed.join(links, "message_id", "left").join(reach, "message_id", "left")
    return placed.select(
        "message_id", "reply_to", F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "text"
    )
