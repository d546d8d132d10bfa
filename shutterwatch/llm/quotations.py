"""Turn messages that quote one another into conversations in reply order, with built-in functions only.

Lines that begin with ``>`` marks are quotes, one level per mark. The lines and sentences of every passage are
normalised and hashed, so a quote is recognised even if it is wrapped anew or changed in case and punctuation. Quoted
hashes are joined to the message of the conversation that first wrote them. A quote that holds no whole line or sentence
is then looked up by its word shingles. No step gathers a conversation in one task: messages are numbered range by range
and ordered by :mod:`shutterwatch.llm.reply_trees`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    nullifzero,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from shutterwatch.llm.joins import broadcast_if_small, join_summary
from shutterwatch.llm.reply_trees import MESSAGE_KEYS, reply_order
from shutterwatch.operators.joins import lookup_join
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.checkpoints import materialize

_QUOTE_MARKS = r"^ {0,3}>[> \t]*"
_BEFORE_CODE_FENCE = r"\n(?= {0,3}```)"
# How mail programs end the line that introduces a quote, in English, German, French and Spanish.
_ATTRIBUTION = r"(?iu)(\bwrote|\bschrieb\b.{0,120}|\ba écrit|\bescribió)\s?:\s*$"
_SENTENCE_END = r"[.!?。]+(\s+|$)"
_SHINGLE_WORDS = 4
_IS_UNLINKED = "lowest_level IS NOT NULL AND NOT quote_level <=> lowest_level"


def _with_thread_keys(messages: DataFrame) -> DataFrame:
    """Add ``thread``, a key for the conversation even if its id is null, and ``place``, which orders its messages."""
    digest = xxhash64(col("role").isNull(), "role", col("text").isNull(), "text")
    place = struct(
        col("turn").isNull().alias("is_undated"), "turn", digest.alias("digest")
    )
    return messages.select(
        struct("conv_id").alias("thread"), place.alias("place"), "role", "text"
    )


def _with_lines(messages: DataFrame) -> DataFrame:
    """Add ``lines``: the quote ``level`` and ``text`` of every line but those that introduce a quote."""

    def parse(line: Column, is_code: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_MARKS, 0), lit(">"))
        quote = struct(
            level.alias("level"), regexp_replace(line, _QUOTE_MARKS, "").alias("text")
        )
        own = struct(lit(0).alias("level"), line.alias("text"))
        return when(line.rlike(_QUOTE_MARKS) & ~is_code, quote).otherwise(own)

    def is_content(line: Column, at: Column) -> Column:
        following = get("parsed", at + 1)
        following = when(
            trim(following["text"]) == "", get("parsed", at + 2)
        ).otherwise(following)
        return ~(
            (zeroifnull(following["level"]) > line["level"])
            & line["text"].rlike(_ATTRIBUTION)
        )

    def parse_block(block: Column, at: Column) -> Column:
        return transform(F.split(block, "\n"), lambda line: parse(line, at % 2 == 1))

    # With an empty first line, every second block is code, even if the text begins with a fence.
    text = concat(lit("\n"), regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n"))
    parsed = flatten(transform(F.split(text, _BEFORE_CODE_FENCE), parse_block))
    return messages.withColumn("parsed", parsed).withColumn(
        "lines", F.filter("parsed", is_content)
    )


def _normalize_text(text: Column) -> Column:
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", " "))


def _hash_excerpts(level: Column, pieces: Column) -> Column:
    """The level, hash and length of each different piece of plain text."""
    return transform(
        array_remove(array_distinct(pieces), ""),
        lambda piece: struct(
            level.alias("level"),
            xxhash64(piece).alias("hash"),
            length(piece).alias("length"),
        ),
    )


def _shingle_excerpts(level: Column, text: Column) -> Column:
    def shingles(words: Column) -> Column:
        last = size(words) - _SHINGLE_WORDS + 1
        starts = when(last > 0, sequence(lit(1), last))
        return transform(
            starts, lambda start: array_join(F.slice(words, start, _SHINGLE_WORDS), " ")
        )

    return _hash_excerpts(
        level, transform(array(F.split(_normalize_text(text), " ")), shingles)[0]
    ).alias("excerpts")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each ``row`` with its own ``content``, its ``quote`` of the ``lowest_level`` and its lines and sentences."""

    def lines_of(level: Column | int) -> Column:
        return F.filter("lines", lambda line: line["level"] == level)["text"]

    def of_level(level: Column) -> Column:
        pieces = concat(
            lines_of(level), F.split(array_join(lines_of(level), " "), _SENTENCE_END)
        )
        return _hash_excerpts(level, transform(pieces, _normalize_text))

    columns = {
        "row": monotonically_increasing_id(),
        "content": btrim(array_join(lines_of(0), "\n"), lit("\n")),
        "quote": array_join(lines_of(col("lowest_level")), "\n"),
        "excerpts": flatten(transform(array_distinct("lines.level"), of_level)),
    }
    split = _with_lines(messages).withColumn(
        "lowest_level", array_min(array_remove("lines.level", 0))
    )
    return materialize(
        split.withColumns(columns).select(
            "thread", "place", "role", "lowest_level", *columns
        )
    )


def _match_quoted_messages(numbered: DataFrame) -> DataFrame:
    """For each message with a recognised quote: the ``quoted`` message and the ``quote_level`` that names it."""
    excerpts = numbered.select(*MESSAGE_KEYS, inline("excerpts"))
    originals = excerpts.groupBy("thread", "hash").agg(
        F.min(when(col("level") == 0, col("number"))).alias("quoted"),
        count_if(col("level") > 0).alias("count"),
    )
    originals = originals.where("quoted IS NOT NULL AND count > 0")
    matches = join_summary(
        excerpts.where("level > 0"), originals, ["thread", "hash"], ["number"]
    )
    votes = (
        matches.where("quoted < number")
        .groupBy(*MESSAGE_KEYS, "level", "quoted")
        .agg(F.sum("length").alias("length"))
    )
    best = max_by("quoted", struct(-col("level"), "length", "quoted"))
    return votes.groupBy(*MESSAGE_KEYS).agg(
        best.alias("quoted"), F.min("level").alias("quote_level")
    )


def _match_partial_quotes(links: DataFrame, numbered: DataFrame) -> DataFrame:
    """Look up the quotes that are still unlinked by their shingles. Only their own conversations are shingled."""
    unlinked = links.where(_IS_UNLINKED)
    if unlinked.isEmpty():
        return links
    quoting = numbered.join(
        broadcast_if_small(unlinked.select("row")), "row", "left_semi"
    )
    nearby = lookup_join(
        numbered, unlinked.select("thread").distinct(), ["thread"], "row", "inner"
    )
    quotes = quoting.select(
        *MESSAGE_KEYS, _shingle_excerpts(col("lowest_level"), col("quote"))
    )
    found = _match_quoted_messages(
        materialize(
            quotes.union(
                nearby.select(*MESSAGE_KEYS, _shingle_excerpts(lit(0), col("content")))
            )
        )
    )
    found = found.selectExpr(
        *MESSAGE_KEYS, "struct(quoted AS reply_to, quote_level) AS partial"
    )
    better = {
        name: coalesce(col("partial")[name], name)
        for name in ("reply_to", "quote_level")
    }
    return materialize(
        links.join(found, MESSAGE_KEYS, "left").withColumns(better).drop("partial")
    )


def link_messages(messages: DataFrame) -> DataFrame:
    """Find what each row of ``conv_id``, ``turn``, ``role`` and ``text`` replies to, and strip its quotes.

    Returns ``conv_id``, ``turn``, ``role``, the ``content`` without quotes and the lines that introduce them, the
    message's ``number`` in turn order from 1, the number that it is a ``reply_to``, the ``quote_level`` that showed
    this, and its ``position`` and ``depth`` from 0 in reply order: each message is followed by its replies.

    A message replies to the earlier one that it quotes at the lowest level; among several to the one quoted most,
    then to the latest. Without a recognised quote it replies to the one before it, and ``quote_level`` is null.
    Part of a sentence is recognised from four words on. If the quote of the lowest level is found in no earlier
    message, its text is kept as ``unlinked_quote``. A very long message is parsed in one pass per quote level.

    ``>`` marks within code fences are no quotes. Identical rows count once, null texts are empty, null turns come
    last, equal turns are ordered by a hash, and null ids form one conversation. Other columns are ignored, and an
    empty table gives an empty result.
    """
    parsed = _parse_messages(_with_thread_keys(messages))
    distinct = parsed.groupBy("thread", "place").agg(
        *(F.min(name).alias(name) for name in ("row", "lowest_level"))
    )
    numbers = running_totals(distinct, ["thread"], ["place"], {"number": lit(1)})
    numbers = materialize(numbers.select("row", "lowest_level", *MESSAGE_KEYS))
    numbered = parsed.join(broadcast_if_small(numbers.select("row", "number")), "row")
    links = numbers.join(_match_quoted_messages(numbered), MESSAGE_KEYS, "left")
    links = materialize(
        links.withColumn("reply_to", coalesce("quoted", nullifzero(col("number") - 1)))
    )
    links = _match_partial_quotes(links, numbered)
    ordered = broadcast_if_small(
        links.join(reply_order(links), MESSAGE_KEYS).drop(
            "thread", "quoted", "lowest_level"
        )
    )
    unlinked_quote = when(expr(_IS_UNLINKED), col("quote")).alias("unlinked_quote")
    placement = ["number", "reply_to", "quote_level", "position", "depth"]
    linked = parsed.join(ordered, "row")
    return linked.select(
        "thread.conv_id", "place.turn", "role", "content", *placement, unlinked_quote
    )


def build_conversations(messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """Per ``conv_id`` and ``part``: the ``messages`` of :func:`link_messages` in reply order, and their ``transcript``.

    A conversation of more than ``part_messages`` messages continues in further parts, counted from 0.
    """
    linked = link_messages(messages).withColumn(
        "part", floor(col("position") / part_messages)
    )
    message = struct("position", *linked.drop("conv_id", "part", "position").columns)
    parts = linked.groupBy("conv_id", "part").agg(
        sort_array(collect_list(message)).alias("messages")
    )
    lines = transform(
        "messages", lambda said: concat_ws(": ", said["role"], said["content"])
    )
    return parts.withColumn("transcript", array_join(lines, "\n\n"))
