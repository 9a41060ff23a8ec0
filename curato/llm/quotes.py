"""Rebuild conversations from messages that quote what they answer.

Lines of a quoted message start with ">", one for each level of quoting.  What a
reply quotes, without one level of marks, is text of the message it answers; so
every quoted passage is normalised, hashed and looked up among the passages of
all messages.  Where several messages hold a passage, what they quote themselves
tells them apart.  Built from Spark's own functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from curato.llm.common import stored

#: A part that stands in several different texts names one of them without further context if it has this many characters
#: for each text beyond the first; greetings and the like don't.  A part of one text always names it.
MIN_PART = 16

_MARKS = r"^((?:[ \t]*>)*)[ \t]?(.*)$"
_ATTRIBUTION = r"^\s*(On .{1,200} wrote|.{1,100} writes):\s*$"


def _keys(kind: str, texts: Column) -> Column:
    """Structs (kind, key, length) for the texts that hold more than line breaks and form feeds."""
    return F.transform(F.array_distinct(F.array_remove(F.transform(texts, lambda x: F.translate(x, "\n\f", "")), "")), lambda x: F.struct(
        F.lit(kind).alias("kind"), F.md5(F.concat(F.lit(kind), x)).alias("key"), F.length(x).alias("length"),
    ))


def _parts(text: Column) -> Column:
    """Keys of the text's paragraphs and lines."""
    return _keys("part", F.concat(F.split(text, r"\n\n+|\f"), F.split(text, r"[\n\f]")))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Rows (message_id, body, own, said, context, quoted, quoted_context) for messages (message_id, text).

    `body` is the text without quotes and attribution lines, `own` its key.  The
    others are arrays of keys: of what the message says, of what it quotes at the
    first level as the context of that, and the same two one level further down,
    which are those of the message it answers.  Line breaks, spaces, quote marks
    and capitals don't count.
    """
    line = F.filter(F.transform(
        F.split("text", r"\r?\n"),
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 1), r"[^>]", "")).alias("level"), F.regexp_extract(x, _MARKS, 2).alias("text"),
            F.regexp_replace(F.lower(x), r"[\s>]+", "").alias("plain"),
        ),
    ), lambda x: ~x["text"].rlike(_ATTRIBUTION))

    def at(level: int) -> Column:
        """The lines of one level; a form feed stands for each line of another."""
        return F.array_join(F.transform("lines", lambda x: F.when((x["level"] == level) | (x["plain"] == ""), x["plain"]).otherwise("\f")), "\n")

    def whole(least: int) -> Column:
        return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] >= least), lambda x: x["plain"]), "")

    # Written out once: otherwise every key would parse the lines anew.
    levels = stored(messages.select("message_id", line.alias("lines")).select(
        "message_id", F.regexp_replace(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n"), r"^\s+|\s+$", "").alias("body"),
        whole(0).alias("all0"), whole(1).alias("all1"), *[at(k).alias(f"level{k}") for k in range(3)],
    ), "levels")
    own = lambda k: F.array(f"level{k}")
    return levels.select(
        "message_id", "body", F.md5(F.translate("level0", "\n\f", "")).alias("own"),
        F.concat(_keys("all", F.array("all0")), _keys("own", own(0)), _parts(F.col("level0"))).alias("said"),
        F.concat(_keys("own", own(1)), _parts(F.col("level1"))).alias("context"),
        F.concat(_keys("all", F.array("all1")), _keys("own", F.concat(own(1), F.split("level1", r"\f"))), _parts(F.col("level1"))).alias("quoted"),
        F.concat(_keys("own", own(2)), _parts(F.col("level2"))).alias("quoted_context"),
    )


def _holders(keys: DataFrame, label: str) -> DataFrame:
    """For each key the first message with it (`by`), how many messages have it and how many different texts these are."""
    texts = keys.groupBy("key", "own").agg(F.min("message_id").alias("by"), F.count("*").alias("messages"))
    return stored(texts.groupBy("key").agg(F.min("by").alias("by"), F.sum("messages").alias("messages"), F.count("*").alias("texts")), label)


def link_replies(parsed: DataFrame) -> DataFrame:
    """Rows (message_id, parent_id) for parsed messages that quote an earlier one.

    A message that is quoted with all its own quotes comes first, then the one
    that most of the quoted text points to; text that stands in many different
    messages counts less.  A passage that several messages hold is looked up
    together with what they quote, too.  Of those that still can't be told apart
    the one with the smallest id counts, so a passage that many messages share
    costs one row.
    """
    said = stored(parsed.select("message_id", "own", F.inline("said")).select("message_id", "own", "key"), "said")
    quoted = stored(parsed.select("message_id", F.inline("quoted")), "quoted")
    holders = _holders(said, "holders")
    met = stored(quoted.join(holders, "key"), "met")

    shared = met.where("messages > 1").select("message_id", "kind", "key", "length")
    context = parsed.select("message_id", F.explode("context.key").alias("near"))
    near = parsed.select("message_id", F.inline("quoted_context")).select("message_id", F.col("key").alias("near"), F.col("length").alias("near_length"))
    pair = F.md5(F.concat("key", "near")).alias("key")
    several = said.join(shared.select("key").distinct(), "key", "left_semi")
    pairs = _holders(several.join(context, "message_id").select("message_id", "own", pair), "pairs")
    told = stored(shared.join(near, "message_id").select("message_id", "kind", "length", "near_length", pair), "told").join(pairs, "key")

    votes = met.where((F.col("kind") != "part") | (F.col("length") >= MIN_PART * (F.col("texts") - 1))).withColumn("near_length", F.lit(0)).unionByName(told, allowMissingColumns=True)
    # Whole numbers, so that the order of adding up can't change the choice.
    weight = F.floor(1000 * F.col("length") * (1 + F.col("near_length") / (F.col("near_length") + 100)) / F.col("texts"))
    return (
        votes.where(F.col("by") < F.col("message_id")).groupBy("message_id", "by")
        .agg(F.max(F.col("kind") == "all").alias("all"), F.sum(weight).alias("weight"))
        .groupBy("message_id").agg(F.min(F.struct(~F.col("all"), -F.col("weight"), F.col("by").alias("by")))["by"].alias("parent_id"))
    )


def conversations(messages: DataFrame) -> DataFrame:
    """Messages (message_id, text) in their conversations: rows (conversation_id, level, message_id, parent_id, text).

    Ids grow with time: a reply has a larger one than what it answers.  The
    conversation is named by its first message, `level` counts the replies from
    there, and ordering by conversation, level and message gives each conversation
    in reply order.  `text` has no quotes.  A message without quotes, or with
    quotes from no known message, starts a conversation; so does a NULL or empty
    one.  Rows that share an id are one message, the one with the smallest text;
    rows with a NULL id each start a conversation of their own.
    """
    known = messages.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    parsed = stored(parse_quotes(known.unionByName(messages.where("message_id is null").select("message_id", "text"))), "parsed")
    links = stored(link_replies(parsed.where("message_id is not null")), "links")
    above = stored(
        parsed.where("message_id is not null").select("message_id").join(links, "message_id", "left")
        .select("message_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("level"),
                F.col("parent_id").isNotNull().alias("open")), "above",
    )
    while not above.where("open").isEmpty():
        # Every open message takes over what the message it points to has found, so paths double in length.
        higher = above.where("level > 0").select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("level").alias("more"))
        above = stored(
            above.where("open").join(higher, "top", "left")
            .select("message_id", F.coalesce("higher", "top").alias("top"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"), F.col("more").isNotNull().alias("open"))
            .unionByName(above.where("not open")), "above",
        )
    return (
        parsed.join(above, "message_id", "left").join(links, "message_id", "left")
        .select(F.col("top").alias("conversation_id"), F.coalesce("level", F.lit(0)).alias("level"), "message_id", "parent_id", F.col("body").alias("text"))
    )
