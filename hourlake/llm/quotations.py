"""Conversion of message threads with quoted replies into chats, using only DataFrame functions.

Messages have a ``conv_id``, a ``turn`` that orders them, a ``role`` and a ``text``. A line that
starts with ``>`` is a quote, nested one level deeper for each extra ``>``. Quoted passages are
hashed and joined to the message where they first appeared to build a reply tree. The tree is then
split into *dialogues*: the linear reply chains that a chat model needs.

Quotes are reduced to hashes before any shuffle. Linking uses only those hashes, and each message's
unquoted text is joined back at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    floor,
    inline,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from hourlake.operators.columns import computed_once
from hourlake.operators.joins import join_aggregate
from hourlake.operators.sequences import Sequences, position, lag_value
from hourlake.session import stored

_QUOTE_MARKS = r"^[ \t]*>[ \t>]*"

# The line that introduces a quote, in English, German, French and Spanish.
_ATTRIBUTION = (
    r"(?m)^(?=.*+\R\s*+>).*(?:wrote|schrieb|a écrit|escribió).{0,200}:[ \t]*\R"
)

# Both lines and sentences count as passages, so trimmed or rewrapped quotes still match.
_SENTENCE_BREAK = r"[.!?]\s+|\n\s*\n"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}]+"

# Maximum number of messages per window partition, regardless of thread length.
BLOCK_MESSAGES = 256

_MESSAGE_KEY = ["thread", "position"]


def link_replies(messages: DataFrame) -> DataFrame:
    """Return the messages with quotes removed and ``position`` and ``reply_to`` added.

    Positions start at 1 and are ordered by ``turn``, nulls first, with ties broken by role and then
    by a hash of the text. A message replies to the earlier message in its conversation that it
    quotes at the shallowest depth; ties go to the most quoted, then the latest. In that case
    ``quoted`` is true. A message with no matched quote replies to the previous message.

    Duplicate rows count once, null text is treated as empty, and a null ``conv_id`` is treated as
    a regular conversation. Other columns are dropped.
    """
    parsed = stored(_parse_messages(messages))
    return _with_text(_build_reply_links(parsed), parsed).select(
        "thread.conv_id", "position", "turn", "role", "text", "reply_to", "quoted"
    )


def format_chats(messages: DataFrame, max_turns: int = 64) -> DataFrame:
    """Return one row per dialogue, or per ``part`` of ``max_turns`` messages for longer ones.

    ``reply_to`` is the position the part's first message replies to, ``turns`` lists its messages
    and ``text`` renders each as ``<|role|>``, a newline, its unquoted text and ``<|end|>``. A null
    role is rendered as ``unknown``. Every message from ``link_replies`` is in exactly one row.
    """
    part = floor(col("step") / max_turns).alias("part")
    rendered = concat(
        lit("<|"), coalesce("role", lit("unknown")), lit("|>\n"), "text", lit("<|end|>")
    ).alias("shown")
    sorted_turns = sort_array(
        collect_list(struct("step", "reply_to", "turn", rendered))
    )
    parsed = stored(_parse_messages(messages))
    return (
        _with_text(_with_dialogues(stored(_build_reply_links(parsed))), parsed)
        .groupBy(col("thread.conv_id").alias("conv_id"), "dialogue", part)
        .agg(sorted_turns.alias("all"), count_if("quoted").alias("n_quoted"))
        .select(
            "conv_id",
            "dialogue",
            "part",
            col("all")[0]["reply_to"].alias("reply_to"),
            col("all.turn").alias("turns"),
            "n_quoted",
            array_join("all.shown", "\n").alias("text"),
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each row's unquoted ``text``, hashed ``passages`` and deduplication ``digest``."""
    text = coalesce("text", lit(""))
    serialized = concat(to_json(struct("conv_id", "turn", "role")), text)
    rows = computed_once(
        messages.select("conv_id", "turn", "role", "text"), "lines", _lines(text)
    )
    return rows.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("thread"),
        "turn",
        "role",
        unhex(md5(serialized)).alias("digest"),
        btrim(array_join(_lines_at_quote_depth(lit(0)), "\n"), lit(" \t\n")).alias(
            "text"
        ),
        flatten(transform(array_distinct("lines.depth"), _passages)).alias("passages"),
    )


def _with_text(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    return rows.join(
        parsed.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )


def _build_reply_links(parsed: DataFrame) -> DataFrame:
    """Return one narrow row per distinct message with ``position``, ``reply_to`` and ``quoted``."""
    digest = col("digest")
    numbered = stored(
        Sequences.of(parsed.drop("text"), ["thread"], ["turn", "role", "digest"])
        .scan(before=lag_value(digest))
        .where(~digest.eqNullSafe(col("before")))
        .scan(position=position())
        .rows()
        .drop("before")
    )
    prev_position = nullif(col("position") - 1, lit(0))
    return numbered.join(_find_quote_sources(numbered), _MESSAGE_KEY, "left").select(
        *_MESSAGE_KEY,
        "turn",
        "role",
        "digest",
        coalesce("source", prev_position).alias("reply_to"),
        col("source").isNotNull().alias("quoted"),
    )


def _lines(text: Column) -> Column:
    """Split text into lines, each with its quote ``depth`` and ``content`` after the quote prefix."""

    def parse_line(line: Column) -> Column:
        prefix = regexp_extract(line, _QUOTE_MARKS, 0)
        depth = length(prefix) - length(replace(prefix, lit(">")))
        return struct(
            depth.alias("depth"), substr(line, length(prefix) + 1).alias("content")
        )

    return transform(
        split(regexp_replace(text, _ATTRIBUTION, ""), r"\r?\n"), parse_line
    )


def _lines_at_quote_depth(depth: Column) -> Column:
    return F.filter("lines", lambda line: line["depth"] == depth)["content"]


def _passages(depth: Column) -> Column:
    """Return the hash and normalized length of each line and sentence at the given quote depth."""
    lines = _lines_at_quote_depth(depth)
    passages = array_union(lines, split(array_join(lines, "\n"), _SENTENCE_BREAK))
    normalized = transform(
        passages, lambda passage: regexp_replace(lower(passage), _NON_ALPHANUMERIC, "")
    )
    return transform(
        array_remove(array_distinct(normalized), ""),
        lambda passage: struct(
            depth.alias("depth"),
            xxhash64(passage).alias("passage"),
            length(passage).alias("letters"),
        ),
    )


def _find_quote_sources(numbered: DataFrame) -> DataFrame:
    """Return the position of the quoted ``source`` for each message with a matched quote."""
    passages = numbered.select(*_MESSAGE_KEY, inline("passages"))
    first_occurrences = (
        passages.where(col("depth") == 0)
        .groupBy("thread", "passage")
        .agg(F.min("position").alias("source"))
    )
    return (
        join_aggregate(
            passages.where(col("depth") > 0),
            first_occurrences,
            ["thread", "passage"],
            "inner",
        )
        .where(col("source") < col("position"))
        .groupBy(*_MESSAGE_KEY, "depth", "source")
        .agg(F.sum("letters").alias("letters"))
        .groupBy(*_MESSAGE_KEY)
        .agg(
            F.max(struct(-col("depth"), "letters", "source"))["source"].alias("source")
        )
    )


def _with_dialogues(reply_links: DataFrame) -> DataFrame:
    """Add ``dialogue`` (its first position) and the ``step`` within it to materialized links.

    A message's first reply continues its dialogue, and each later reply starts a new one.
    """
    first_replies = reply_links.groupBy("thread", "reply_to").agg(
        F.min("position").alias("first_reply")
    )
    pos = col("position")
    is_first_reply = col("first_reply").eqNullSafe(pos)
    # Most messages reply to the previous one. A window resolves these runs without iterating.
    extends_run = (
        is_first_reply & (col("reply_to") == pos - 1) & (pos % BLOCK_MESSAGES != 0)
    )
    block_window = Window.partitionBy("thread", floor(pos / BLOCK_MESSAGES)).orderBy(
        pos
    )
    runs = stored(
        join_aggregate(reply_links, first_replies, ["thread", "reply_to"]).select(
            *reply_links.columns,
            F.max(when(~extends_run, pos)).over(block_window).alias("run"),
            when(is_first_reply & ~extends_run, col("reply_to")).alias("parent"),
        )
    )
    steps = (pos - col("run") + 1).alias("steps")
    parents = runs.select("thread", pos.alias("parent"), col("run").alias("top"), steps)
    run_edges = (
        runs.select("thread", "run", "parent")
        .join(parents, ["thread", "parent"])
        .drop("parent")
    )
    return runs.join(
        _resolve_dialogue_roots(run_edges), ["thread", "run"], "left"
    ).select(
        *reply_links.columns,
        coalesce("top", "run").alias("dialogue"),
        (coalesce("steps", lit(0)) + pos - col("run")).alias("step"),
    )


def _resolve_dialogue_roots(run_edges: DataFrame) -> DataFrame:
    """Find each run's dialogue root by pointer jumping, doubling the distance every iteration."""
    pending = stored(run_edges)
    resolved = pending.limit(0)
    while not pending.isEmpty():
        next_edges = pending.union(resolved).toDF(
            "thread", "top", "next_top", "next_steps"
        )
        joined = stored(pending.join(next_edges, ["thread", "top"], "left"))
        resolved = resolved.union(
            joined.where(col("next_top").isNull()).select(*run_edges.columns)
        )
        pending = joined.dropna(subset="next_top").select(
            "thread",
            "run",
            col("next_top").alias("top"),
            (col("steps") + col("next_steps")).alias("steps"),
        )
    return resolved
