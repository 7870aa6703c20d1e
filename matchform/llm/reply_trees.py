"""Select the highest-scoring conversation paths from reply trees.

The messages table has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and,
optionally, ``score``. Each leaf defines one root-to-leaf path. Pointer-doubling self-joins compute
each path's length and score, and the same joins in reverse expand the selected paths into messages.
A path of n messages therefore needs about 2 log2(n) id-only joins; text is joined only at the end.
Very long paths are split across rows, so no task has to hold an entire conversation.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    nanvl,
    nullifzero,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from matchform.llm.expressions import text_or_empty
from matchform.llm.prefix_sums import running_totals
from matchform.operators.per_key import top_n_per_key
from matchform.operators.salting import salted_join
from matchform.sources.scratch import stage, stage_result

TURNS_PER_PART = 1_024

_MESSAGE_KEY = ["conv_id", "message_id"]


def best_paths(
    messages: DataFrame, branches: int = 1, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the top paths per conversation: ``conv_id``, 1-based ``branch``, ``score``, ``turns``.

    ``turns`` holds role and text from root to leaf. Each path is split into ``parts_n`` rows of at
    most ``turns_per_part`` turns, with a 0-based ``part`` index. Paths are ranked by mean message
    score; ties are broken by the longer path, then by the smaller leaf id.

    A null role or text is treated as empty, and a missing, null or NaN score as 0. A message with a
    null or missing parent is a root. Messages without ``conv_id`` or ``message_id`` are dropped, as
    are messages in a cycle and their descendants. Duplicate ids keep the highest-scoring row, with
    ties broken by parent, role and text. Other columns are ignored. Empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds one turn at least")
    score = col("score").cast("double") if "score" in messages.columns else lit(0.0)
    cleaned_df = messages.dropna(subset=_MESSAGE_KEY).select(
        *_MESSAGE_KEY,
        col("parent_id").cast(messages.schema["message_id"].dataType),
        zeroifnull(nanvl(score, lit(0.0))).alias("own_score"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    dedup_order = [desc("own_score"), "parent_id"]
    nodes = top_n_per_key(cleaned_df.drop("role", "text"), _MESSAGE_KEY, dedup_order)
    path_nodes = stage_result(
        messages.sparkSession, lambda: _best_path_messages(nodes, branches)
    )

    turns_df = top_n_per_key(
        cleaned_df, _MESSAGE_KEY, [*dedup_order, "role", "text"]
    ).join(path_nodes, _MESSAGE_KEY)
    turn = struct("position", struct("role", "text").alias("turn"))
    part = floor((col("position") - 1) / turns_per_part).alias("part")
    num_parts = ceil(col("length") / turns_per_part).alias("parts_n")
    return turns_df.groupBy("conv_id", "branch", "score", part, num_parts).agg(
        sort_array(collect_list(turn))["turn"].alias("turns")
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Each row with a ``conv_id`` becomes a message. Null turns sort last, and ties are broken by role,
    then text. Ids come from running counts, which distributes a long conversation across many tasks.
    """
    turn_key = struct("conv_id", "turn", "role").alias("place")
    keyed_df = turns.dropna(subset="conv_id").select(turn_key, "text")
    counts_df = keyed_df.groupBy("place").count().select("place.*", "count")
    order_by = [asc_nulls_last("turn"), asc_nulls_last("role")]
    cumulative_df = running_totals(
        counts_df, ["conv_id"], order_by, reached=col("count")
    )
    offsets_df = cumulative_df.select(
        turn_key, (col("reached") - col("count")).alias("earlier_n")
    )
    row_number = F.row_number().over(
        Window.partitionBy("place").orderBy(text_or_empty())
    )
    message_id = (col("earlier_n") + row_number).alias("message_id")
    messages = keyed_df.join(offsets_df, "place").select(
        "place.conv_id", message_id, "place.role", "text"
    )
    return messages.withColumn("parent_id", nullifzero(col("message_id") - 1))


def _best_path_messages(nodes: DataFrame, branches: int) -> DataFrame:
    """Return the messages on the top paths, each with its 1-based ``position`` and the path's
    ``branch``, ``score`` and ``length``."""
    levels = _build_ancestor_tables(nodes)
    parents = (
        levels[0].select("conv_id", col("ancestor").alias("message_id")).distinct()
    )
    resolved_dfs = (
        df.filter(col("has_climbed") & col("ancestor").isNull()) for df in levels
    )
    leaves = reduce(DataFrame.unionByName, resolved_dfs).join(
        parents, _MESSAGE_KEY, "left_anti"
    )
    paths = leaves.select(
        *_MESSAGE_KEY,
        "length",
        col("length").alias("position"),
        (col("total") / col("length")).alias("score"),
    )
    order_by = [desc("score"), desc("position"), "message_id"]
    path_nodes = top_n_per_key(paths, ["conv_id"], order_by, branches, "branch")

    # Each distance from the leaf has a unique binary representation, so no message is duplicated.
    for level, level_df in reversed(list(enumerate(levels[:-1]))):
        current = struct("message_id", "position")
        position = col("position") - 2**level
        ancestor = struct(
            col("ancestor").alias("message_id"), position.alias("position")
        )
        expanded = when(position > 0, array(current, ancestor)).otherwise(
            array(current)
        )
        ancestors_df = level_df.filter(col("ancestor").isNotNull()).select(
            *_MESSAGE_KEY, "ancestor"
        )
        path_nodes = path_nodes.join(ancestors_df, _MESSAGE_KEY, "left")
        path_nodes = path_nodes.select(
            "conv_id", "branch", "score", "length", inline(expanded)
        )
    return path_nodes


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables. Table k has each message's ``ancestor`` 2**k steps up (null past
    the root) and the ``length`` and ``total`` score of the path below that ancestor. Fully resolved
    conversations are dropped from later tables, so a few deep ones do not keep the rest in the joins.
    """
    initial_df = nodes.select(
        *_MESSAGE_KEY,
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("length"),
        col("own_score").alias("total"),
        lit(True).alias("has_climbed"),
    )
    levels = [stage(initial_df)]
    prev_pending_count = None
    while True:
        level_df = levels[-1]
        pending_df = level_df.filter(col("ancestor").isNotNull())
        # Each iteration resolves at least one message to its root, unless all the rest lead to cycles.
        if (pending_count := pending_df.count()) in (0, prev_pending_count):
            return levels
        prev_pending_count = pending_count
        pending_conv_ids = pending_df.select("conv_id").distinct()
        level_df = salted_join(
            level_df, pending_conv_ids, ["conv_id"], ["message_id"], "left_semi"
        )
        ancestors_df = level_df.select(
            "conv_id",
            col("message_id").alias("ancestor"),
            struct("ancestor", "length", "total").alias("above"),
        )
        joined_df = salted_join(
            pending_df, ancestors_df, ["conv_id", "ancestor"], ["message_id"], "left"
        )
        doubled_df = joined_df.select(
            *_MESSAGE_KEY,
            "above.ancestor",
            (col("length") + zeroifnull("above.length")).alias("length"),
            (col("total") + zeroifnull("above.total")).alias("total"),
            "has_climbed",
        )
        resolved_df = level_df.filter(col("ancestor").isNull()).withColumn(
            "has_climbed", lit(False)
        )
        levels.append(stage(doubled_df.unionByName(resolved_df)))
