"""Formatting of reply trees as training conversations, using only DataFrame functions.

Each turn is serialised as ``<turn>role<text>text</turn>`` followed by a newline. If a role or text
contains one of those three markers, it is escaped by adding a backslash after the ``<``, even if it
already has some. This keeps content from being parsed as a marker and leaves other text unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.llm.spans import SPANS_TYPE, let
from matchledger.operators.upsert import union_by_name
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"

_MARKER_REST = r"(?=\\*+(?:/?turn|text)>)"


def escape(text: Column) -> Column:
    """Escape any turn markers in ``text``."""
    return F.regexp_replace(text, f"<{_MARKER_REST}", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return F.regexp_replace(text, rf"<\\{_MARKER_REST}", "<")


def as_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to messages, each replying to the previous one.

    No rows are dropped. Null turns sort last, and ties are broken by role and text.
    """
    window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    message_id = F.row_number().over(window).alias("message_id")
    messages_df = turns_df.select("conv_id", "role", "text", message_id)
    return messages_df.withColumns(
        {"parent_id": F.col("message_id") - 1, "score": F.lit(0.0)}
    )


def format_reply_trees(
    messages_df: DataFrame, branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format each reply tree's top-ranked root-to-leaf paths as conversations.

    ``messages_df`` must have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``; other columns are ignored. Paths are ranked by highest mean message score, then
    greatest length, then lowest leaf id. The top ``branches`` paths per conversation are kept, or
    all of them if it is None.

    Returns ``conv_id``, ``leaf_id``, ``rank``, ``score``, ``formatted`` and ``loss_spans``, which
    holds the code point ranges in ``formatted`` of the texts written by ``trained_role``.

    A message with a null or missing parent is a root. Replies that lead back to a cycle have no
    root and are dropped. A null role or text becomes an empty string, null scores are excluded from
    the mean, and a null ``conv_id`` or ``message_id`` is a valid id. Rows with the same message id
    are deduplicated, keeping the minimum parent, role and text and the maximum score.
    """
    is_top_ranked = F.col("rank") <= branches if branches else F.lit(True)
    window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    with temporary_folder(messages_df.sparkSession, "replies") as scratch_dir:
        edges_df = materialize(_parent_edges(messages_df), scratch_dir)
        ancestors_df = _find_ancestors(edges_df, scratch_dir)
        paths_df = (
            ancestors_df.join(edges_df, "node")
            .groupBy("leaf")
            .agg(
                F.avg("score").alias("score"),
                F.count("*").alias("length"),
                F.bool_or(F.isnull("up")).alias("has_root"),
            )
            .filter("has_root")
            .withColumns(
                {"conv_id": F.col("leaf.conv_id"), "leaf_id": F.col("leaf.id")}
            )
            .withColumn("rank", F.row_number().over(window))
        )
        top_df = materialize(
            ancestors_df.join(
                paths_df.filter(is_top_ranked).select("leaf", "rank", "score"), "leaf"
            )
        )
    content = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    texts_df = messages_df.select(
        _node_key("message_id").alias("node"), content.alias("said")
    )
    return _format_paths(top_df.join(texts_df, "node").drop("node"), trained_role)


def read_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.substring_index(turn, TEXT_START, side) for side in (1, -1))
        text = F.left(text, F.length(text) - len(TURN_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, TURN_START), lambda _, i: i > 0), parse_turn
    )


def texts_under(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text in each span of a formatted conversation."""

    def extract_spans(letters: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"] + 1
            length = span["end"] - span["start"]
            span_chars = F.slice(letters, start.cast("int"), length.cast("int"))
            return unescape(F.array_join(span_chars, ""))

        return F.transform(spans, extract_span)

    return let(extract_spans, letters=F.split(formatted, ""))


def _node_key(id_col: str) -> Column:
    """Build a message's join key. Joins treat nulls inside a struct as equal."""
    return F.struct("conv_id", F.col(id_col).alias("id"))


def _parent_edges(messages_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``score`` and its parent (``up``), which is null for a root."""
    parent = F.min("parent_id").cast(messages_df.schema["message_id"].dataType)
    deduped_df = messages_df.groupBy("conv_id", "message_id").agg(
        parent.alias("parent_id"), F.max("score").cast("double").alias("score")
    )
    parents_df = deduped_df.select(_node_key("message_id").alias("up")).hint(
        "rebalance"
    )
    join_condition = F.isnotnull("parent_id") & (F.col("up") == _node_key("parent_id"))
    return deduped_df.join(parents_df, join_condition, "left").select(
        _node_key("message_id").alias("node"), "up", "score"
    )


def _find_ancestors(edges_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Pair each ``leaf`` with itself and every ancestor ``node``, along with their ``distance``.

    Uses pointer jumping: ``jumps_df`` maps a node to its ancestor ``stride`` levels up. Joining it
    to the ancestors found so far doubles the depth covered, and a self-join doubles the stride.
    """
    jumps_df = edges_df.filter(F.isnotnull("up")).select("node", "up")
    leaves_df = edges_df.join(
        jumps_df.select(F.col("up").alias("node")), "node", "anti"
    )
    ancestor_dfs = [
        materialize(
            leaves_df.selectExpr("node AS leaf", "node", "0 AS distance"), scratch_dir
        )
    ]
    sizes_df = edges_df.groupBy("node.conv_id").count()
    stride = 1
    max_size = sizes_df.agg(F.max("count")).first()[0] or 0
    while stride < max_size:
        jump_pairs_df = jumps_df.select(
            F.col("node").alias("leaf"), F.col("up").alias("node")
        )
        next_df = union_by_name(*ancestor_dfs, jump_pairs_df).join(jumps_df, "node")
        distance = (F.col("distance") + stride).alias("distance")
        next_df, num_new_ancestors = materialize_with_metric(
            next_df.select("leaf", F.col("up").alias("node"), distance),
            F.count("distance"),
            scratch_dir,
        )
        if not num_new_ancestors:
            break
        ancestor_dfs.append(next_df.filter(F.isnotnull("distance")))
        jumps_df = (
            next_df.filter(F.isnull("distance"))
            .select("leaf", "node")
            .toDF("node", "up")
        )
        stride *= 2
    return union_by_name(*ancestor_dfs)


def _format_paths(path_messages_df: DataFrame, trained_role: str) -> DataFrame:
    path_window = Window.partitionBy("leaf").orderBy(F.desc("distance"), "said")
    is_duplicate = F.lag("distance").over(path_window).eqNullSafe(F.col("distance"))
    role, text = F.col("said.role"), F.col("text")
    turn = F.concat(
        F.lit(TURN_START), escape(role), F.lit(TEXT_START), text, F.lit(TURN_END)
    )
    end = F.sum(F.length("turn")).over(path_window) - len(TURN_END)
    span = F.when(role == trained_role, F.struct(F.col("end") - F.length(text), "end"))
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", "turn", span.alias("span")))
    )
    turns_df = (
        path_messages_df.withColumn("is_repeat", is_duplicate)
        .filter(~F.col("is_repeat"))
        .withColumn("text", escape(F.col("said.text")))
        .withColumn("turn", turn)
        .withColumn("end", end)
        .groupBy("leaf", "rank", "score")
        .agg(sorted_turns.alias("turns"))
    )
    return turns_df.select(
        "leaf.conv_id",
        F.col("leaf.id").alias("leaf_id"),
        "rank",
        "score",
        F.array_join("turns.turn", "").alias("formatted"),
        F.array_compact("turns.span").cast(SPANS_TYPE).alias("loss_spans"),
    )
