"""Convert reply trees to formatted conversations with a loss mask, using built-in Spark functions.

A turn is formatted as ``<turn>role<text>message text</turn>``. If a role or text contains one of
these three control strings, with any number of backslashes after its ``<``, it is escaped by adding
one more. Removing one backslash restores the text exactly, and all other text is unchanged.

Paths are computed on *links*, where a 64-bit hash, ``content``, replaces a message's role and text.
This avoids shuffling the texts until the conversations are assembled.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    expr,
    first,
    length,
    lit,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from wakeledger.llm.tables import column, staged
from wakeledger.operators.ranking import top_k_per_group
from wakeledger.operators.scaling import join_lookup
from wakeledger.sources.scratch import materialize

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"

# A tree is formatted in a single task if its messages plus its path turns are within this limit.
MAX_TREE_ROWS_PER_TASK = 10_000

_CONTROL_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"
_NODE = ["tree_id", "node"]
_CONTENT = ["tree_id", "content"]


def escape(text: Column) -> Column:
    return regexp_replace(
        coalesce(text, lit("")), "<" + _CONTROL_SUFFIX_PATTERN, r"<\\$1"
    )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + _CONTROL_SUFFIX_PATTERN, "<$1")


def _content_hash() -> Column:
    return expr("xxhash64(nvl(role, ''), nvl(text, '')) AS content")


def reply_links(messages: DataFrame) -> DataFrame:
    """Build links from messages that reference their parent message.

    Expects ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score`` columns.
    """
    return messages.select(
        "tree_id", "message_id", "parent_id", "score", _content_hash()
    )


def turn_links(turns: DataFrame) -> DataFrame:
    """Link each turn to the previous one, given ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Turn numbers may have gaps. Null turns sort last and ties are broken by role and text, so every
    row becomes a message, including duplicates. Only the texts of tied rows are sorted.
    """
    keyed = turns.selectExpr(
        "conv_id", "turn", "role", "text", "xxhash64(conv_id, turn) AS place"
    )
    duplicate_keys = materialize(
        keyed.groupBy("place").count().filter("count > 1"), "tied"
    )
    projected = join_lookup(keyed, duplicate_keys, ["place"]).select(
        "conv_id",
        "turn",
        "role",
        _content_hash(),
        expr("if(count > 1, text, NULL) AS text"),
    )
    order = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    return projected.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        lit(0.0).alias("score"),
        "content",
    )


def _resolve_ancestors(links: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Compute each node's ``depth`` and ``total`` path score by pointer jumping.

    ``above`` starts as the parent and doubles its distance each iteration, becoming null past the
    root. Returns the nodes that reach a root, and the jump tables of ancestors 1, 2, 4, ... levels
    up.
    """
    state = materialize(links.selectExpr("*", "1L AS depth"), "ancestors")
    jump_tables = []
    n_pending = state.filter("above IS NOT NULL").count()
    prev_n_pending = None
    # Each iteration resolves some nodes as long as any pending node can reach a root. The rest are
    # in a cycle or descend from one.
    while n_pending and n_pending != prev_n_pending:
        pending = state.filter("above IS NOT NULL")
        jump_tables.append(pending.select(*_NODE, "above"))
        ancestors = state.selectExpr(
            "tree_id",
            "node AS above",
            "above AS beyond",
            "total AS rest",
            "depth AS height",
        )
        updated = join_lookup(
            pending, ancestors, ["tree_id", "above"], "inner"
        ).selectExpr(
            *_NODE,
            "beyond AS above",
            "total + rest AS total",
            "depth + height AS depth",
        )
        observation = Observation()
        state = state.filter("above IS NULL").unionByName(updated)
        state = materialize(
            state.observe(observation, count("above").alias("n_open")), "ancestors"
        )
        n_pending, prev_n_pending = observation.get["n_open"], n_pending
    return state.filter("above IS NULL"), jump_tables


@staged
def best_paths(links: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the steps of each tree's top ``branches`` root-to-leaf paths, or all paths if None.

    Takes the output of ``reply_links`` or ``turn_links``. Paths are ranked by mean score, then by
    length (longest first), then by leaf id. Returns ``tree_id``, ``branch`` (the 1-based rank),
    ``leaf_id``, ``path_score``, ``turn`` (0-based) and ``content``.

    A message whose parent is null or missing is a root. Messages with a null tree or message id, or
    whose ancestors form a cycle, are excluded. A null or NaN score counts as 0. Messages are
    deduplicated by id, keeping the highest score. Extra columns are ignored, and empty input
    produces empty output. Only ids and scores are joined, once for each doubling of the depth.
    """
    valid_links = links.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).selectExpr(
        "tree_id",
        "message_id AS node",
        "parent_id",
        "content",
        "nvl(nanvl(double(score), 0D), 0D) AS total",
    )
    dedup_order = [desc("total"), "parent_id", "content"]
    nodes = materialize(
        top_k_per_group(valid_links, _NODE, dedup_order, 1, "copy"), "messages"
    )
    parents = nodes.selectExpr("tree_id", "node AS parent_id", "node AS above")
    projected = nodes.select(*_NODE, "parent_id", "total")
    with_parents = join_lookup(projected, parents, ["tree_id", "parent_id"])
    resolved, jump_tables = _resolve_ancestors(
        with_parents.select(*_NODE, "above", "total")
    )

    internal_nodes = nodes.selectExpr("tree_id", "parent_id AS node").distinct()
    leaves = resolved.join(internal_nodes, _NODE, "left_anti").selectExpr(
        *_NODE, "node AS leaf_id", "total / depth AS path_score", "depth - 1 AS turn"
    )
    rank_order = [desc("path_score"), desc("turn"), "leaf_id"]
    steps = top_k_per_group(
        leaves, ["tree_id"], rank_order, branches or 2**31 - 1, "branch"
    )

    # Expand each path by adding every step's ancestor at each jump distance, longest jump first.
    path_cols = ["tree_id", "branch", "leaf_id", "path_score"]
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_expr = f"stack(2, node, turn, above, turn - {1 << level}) AS (node, turn)"
        steps = (
            steps.join(jump_table, _NODE, "left")
            .selectExpr(*path_cols, stack_expr)
            .filter("node IS NOT NULL")
        )
    return steps.join(nodes, _NODE).select(*path_cols, "turn", "content")


def _join_message_texts(
    steps: DataFrame, texts: DataFrame, tree_rows: int
) -> DataFrame:
    """Add the role and text (``said``) to each step and co-locate each path in one partition.

    A small tree's texts are shuffled once, to the same partition as its steps. A large tree's texts
    are first matched to its steps in a distributed join, and each path gets its own ``part``.
    """
    combined = steps.unionByName(texts, allowMissingColumns=True)
    tree_sizes = combined.groupBy("tree_id").count()
    large_trees = materialize(
        tree_sizes.filter(col("count") > tree_rows).select("tree_id"), "large"
    )
    small_tree_rows = join_lookup(
        combined, large_trees, ["tree_id"], "left_anti"
    ).withColumn("part", lit(0))
    steps, texts = (
        join_lookup(df, large_trees, ["tree_id"], "left_semi") for df in (steps, texts)
    )
    large_tree_rows = join_lookup(steps, texts.distinct(), _CONTENT).withColumn(
        "part", col("branch")
    )
    message = first("said", ignorenulls=True).over(
        Window.partitionBy("tree_id", "part", "content")
    )
    return (
        small_tree_rows.unionByName(large_tree_rows)
        .repartition("tree_id", "part")
        .withColumn("said", message)
        .filter("branch IS NOT NULL")
    )


def format_paths(
    steps: DataFrame,
    messages: DataFrame,
    target_role: str = "assistant",
    tree_col: str = "tree_id",
    tree_rows: int = MAX_TREE_ROWS_PER_TASK,
) -> DataFrame:
    """Build one conversation per path from ``best_paths``, with ``n_turns`` and ``formatted`` text.

    ``messages`` are the rows that the links were built from. ``loss_mask`` lists the ``start`` and
    exclusive ``end``, in code points, of each ``target_role`` text. A null role or text is treated
    as an empty string. ``tree_rows`` caps the size of a tree handled by a single task and does not
    affect the result.
    """
    texts = messages.select(
        column(tree_col).alias("tree_id"),
        _content_hash(),
        expr("struct(nvl(role, '') AS role, nvl(text, '') AS text) AS said"),
    ).filter("tree_id IS NOT NULL")
    path_keys = ["tree_id", "part", "branch"]
    metadata_cols = ["leaf_id", "path_score"]
    steps_with_text = _join_message_texts(steps, texts, tree_rows).select(
        *path_keys,
        *metadata_cols,
        "turn",
        "said.role",
        escape(col("said.text")).alias("body"),
    )
    block = concat(lit(OPEN), escape(col("role")), lit(BODY), "body", lit(CLOSE))
    end = F.sum(length("block")).over(
        Window.partitionBy(path_keys).orderBy("turn")
    ) - len(CLOSE)
    span = struct((col("end") - col("n_chars")).alias("start"), "end")
    turn = struct("turn", "block", when(col("role") == target_role, span).alias("span"))
    return (
        steps_with_text.withColumns({"block": block, "n_chars": length("body")})
        .withColumn("end", end)
        .groupBy(path_keys)
        .agg(
            *(F.max(name).alias(name) for name in metadata_cols),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .select(
            "tree_id",
            "branch",
            *metadata_cols,
            size("turns").alias("n_turns"),
            array_join("turns.block", "").alias("formatted"),
            array_compact("turns.span").alias("loss_mask"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(block: Column) -> Column:
        inner = substring_index(block, CLOSE, 1)
        role, text = (unescape(substring_index(inner, BODY, side)) for side in (1, -1))
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, OPEN), ""), parse_turn)


def extract_training_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the training texts selected by the loss mask.

    Slicing UTF-8 would scan from the start of the string for every span, so the conversation is
    encoded once as fixed-width UTF-32, where byte offsets can be computed directly.
    """

    def extract_spans(utf32: Column) -> Column:
        def decode_span(span: Column) -> Column:
            # Decode one extra leading character so the span's first is never mistaken for a BOM.
            span_bytes = substring(
                utf32, 4 * span.start + 1, 4 * (span.end - span.start + 1)
            )
            return unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

        return transform(loss_mask, decode_span)

    return transform(
        array(encode(concat(lit(" "), formatted), "UTF-32")), extract_spans
    )[0]
