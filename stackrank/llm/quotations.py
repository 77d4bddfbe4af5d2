"""Conversations without quotations: quoted passages are linked to the messages that they come from.

Replies often repeat what they answer, in lines that begin with ">", one for each level. The passages of every message are
parsed by level. A reply may quote a whole message or parts of it, so the words of each level are hashed as a whole and by
paragraph, line and sentence. What a level quotes comes from the message that says most of it itself. All steps are Spark
column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.llm.components import materialise

_MARKS = r"^\s*((?:>\s?)+)"
#: Lines that introduce a quotation, such as "On Monday, Ann wrote:".
_INTRODUCTION = r"(?m)^[^\n>]{0,200}\b(?:wrote|schrieb|a écrit|escribió)\s*:[ \t]*$\n?"

_PARAGRAPH_END = r"\n\s*\n"
_SENTENCE_END = r"(?<=[.!?…][\"'”»)]?)\s+|(?<=[。！？])"
#: What separates the parts that may be quoted by themselves. Sentences may run over line ends, or end with a line without a full stop.
_SEPARATORS = (_PARAGRAPH_END, r"\n", f"{_PARAGRAPH_END}|{_SENTENCE_END}", rf"\n|{_SENTENCE_END}")

#: Turns that are searched together for the latest one with a text.
TURNS = 256


def _level(line: Column) -> Column:
    return F.char_length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", ""))


def _normal(text: Column) -> Column:
    """Lower case, with single spaces and no others."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_quotations(text: Column) -> Column:
    """Passages of a text as structs (level, text): runs of lines with equally many quote marks, 0 for own words."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, _MARKS, "").alias("text")))
    start = F.array().cast("array<struct<level:int,text:string>>")
    # The run that is being read is kept apart, so that each line is joined to a short text.
    state = F.struct(start.alias("done"), F.lit(-1).alias("level"), F.array().cast("array<string>").alias("run"))
    close = lambda s: F.when(s.level >= 0, F.concat(s.done, F.array(F.struct(s.level.alias("level"), F.array_join(s.run, "\n").alias("text"))))).otherwise(s.done)

    def read(s: Column, line: Column) -> Column:
        goes_on = s.level == line.level
        return F.struct(
            F.when(goes_on, s.done).otherwise(close(s)).alias("done"),
            line.level.alias("level"),
            F.when(goes_on, F.concat(s.run, F.array(line.text))).otherwise(F.array(line.text)).alias("run"),
        )

    quoted = F.aggregate(lines, state, read, close)
    plain = F.array(F.struct(F.lit(0).alias("level"), text.alias("text")))
    return F.when(text.contains(">"), quoted).otherwise(plain)


def words_at(passages: Column, level: Column) -> Column:
    """The text of all passages of a level, without lines that only introduce a quotation."""
    own = F.array_join(F.transform(F.filter(passages, lambda p: p.level == level), lambda p: p.text), "\n")
    return F.trim(F.regexp_replace(own, F.when(F.size(passages) > 1, _INTRODUCTION).otherwise(r"\z"), ""))


def _parts(text: Column) -> Column:
    """Hash and size of the whole text and of each of its parts, as distinct structs."""
    parts = F.transform(F.concat(F.array(text), *[F.split(text, s) for s in _SEPARATORS]), _normal)
    return F.transform(F.filter(F.array_distinct(parts), lambda p: p != ""), lambda p: F.struct(F.xxhash64(p).alias("hash"), F.char_length(p).alias("size")))


def _with_sources(parts: DataFrame) -> DataFrame:
    """The quoted ones of `parts`, with the latest earlier turn that says the same itself as `source`, null if none does.

    Turns are searched in blocks, then blocks by their last such turn, so that a text that a very long conversation keeps
    repeating isn't searched by one task. No pairs of equal texts are made.
    """
    block = ["conv_id", "hash", "block"]
    parts = parts.withColumn("block", F.floor(F.col("turn") / TURNS)).withColumn("said", F.when(F.col("level") == 0, F.col("turn")))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    near = parts.withColumn("near", F.max("said").over(earlier(block, "turn"))).filter("level > 0")
    blocks = parts.groupBy(*block).agg(F.max("said").alias("said")).select(*block, F.max("said").over(earlier(block[:2], "block")).alias("far"))
    return near.join(blocks.filter("far is not null"), block, "left").withColumn("source", F.coalesce("near", "far"))


def _link_levels(parsed: DataFrame) -> DataFrame:
    """(conv_id, turn, row, quotes) of all rows that quote earlier messages: a struct (level, turn) for each level."""
    levels = F.array_distinct(F.transform("passages", lambda p: p.level))
    texts = parsed.select("conv_id", "turn", "row", F.explode(F.transform(levels, lambda n: F.struct(n.alias("level"), words_at(F.col("passages"), n).alias("text")))).alias("at"))
    parts = texts.select("conv_id", "turn", "row", "at.level", F.explode(_parts(F.col("at.text"))).alias("part")).select("conv_id", "turn", "row", "level", "part.*")
    parts = materialise(parts.filter("conv_id is not null and turn is not null"))  # read twice; texts are parsed once
    found = _with_sources(parts).filter("source is not null")
    sources = found.groupBy("conv_id", "turn", "row", "level", "source").agg(F.sum("size").alias("size"))
    best = sources.groupBy("conv_id", "turn", "row", "level").agg(F.max(F.struct("size", "source")).alias("best"))
    return best.groupBy("conv_id", "turn", "row").agg(F.sort_array(F.collect_list(F.struct("level", F.col("best.source").alias("turn")))).alias("quotes"))


def _with_threads(quotes: DataFrame) -> DataFrame:
    """The rows of `quotes` with the turn that each one answers, and the first turn of its `thread`: the end of the chain of answers.

    Chains are followed by doubling the step, so their number of joins grows with the logarithm of the longest one.
    """
    quotes = materialise(quotes.withColumn("reply_to", F.get("quotes", F.lit(0))["turn"]))
    chains, longer = quotes.groupBy("conv_id", "turn").agg(F.min("reply_to").alias("thread")), True
    while longer:
        further = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"))
        steps = materialise(chains.join(further, ["conv_id", "thread"], "left"))
        longer = not steps.filter("further is not null").isEmpty()
        chains = steps.select("conv_id", "turn", F.coalesce("further", "thread").alias("thread"))
    above = chains.select("conv_id", F.col("turn").alias("reply_to"), "thread")
    return quotes.join(above, ["conv_id", "reply_to"], "left").withColumn("thread", F.coalesce("thread", "reply_to"))


def link_replies(messages: DataFrame) -> DataFrame:
    """Every row of `messages` (conv_id, turn, role, text) without its quotations, and the turn that it answers.

    Columns: conv_id, turn, role, text, reply_to (null if it quotes nothing that was said before), quotes (the turn that each
    quoted level comes from), quote_levels, chat (the message in chat markup) and thread (the turn that its chain of answers
    begins with; its own turn if it answers none). A level comes from the earlier message
    that says most of it, counted in characters of equal parts, and from the latest one of equals. A message answers
    the one that its outermost level with a known source comes from. In the order of (conv_id, thread, turn) each message
    follows the one it answers, and threads don't mix. Null texts count as empty; rows without a conversation or turn stay, but link to nothing. Of rows
    that repeat a turn, each is linked by itself.
    """
    whole = F.coalesce("text", F.lit(""))
    parsed = messages.select("conv_id", "turn", "role", F.xxhash64(whole).alias("row"), parse_quotations(whole).alias("passages"))
    rows = parsed.withColumn("text", words_at(F.col("passages"), F.lit(0))).join(_with_threads(_link_levels(parsed)), ["conv_id", "turn", "row"], "left")
    levels = F.array_max(F.transform("passages", lambda p: p.level))
    role = F.coalesce("role", F.lit("user"))
    return rows.select(
        "conv_id", "turn", "role", "text", "reply_to", "quotes", levels.alias("quote_levels"),
        F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), "text", F.lit("<|im_end|>\n")).alias("chat"),
        F.coalesce("thread", "turn").alias("thread"),
    )


def build_conversations(messages: DataFrame) -> DataFrame:
    """`link_replies` in the order of conversations and replies; a conversation may be longer than one task can hold."""
    return link_replies(messages).orderBy("conv_id", "thread", "turn")
