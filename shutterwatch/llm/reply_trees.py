"""Depth-first ordering of reply trees of any size and depth.

Short threads, which are the vast majority, need a single aggregation that sorts their root-to-message paths.
Longer threads are distributed across all tasks and ordered by list ranking their Euler tours (Tarjan and Vishkin,
1985). A tour enters a message, visits its replies and exits it. Each step points to its predecessor, and pointer
jumping computes prefix sums in a logarithmic number of joins. Each step has at most one successor, so the join keys
are not skewed.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shutterwatch.operators.joins import lookup_join
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.batches import compute_task_count
from shutterwatch.runtime.checkpoints import materialize

MESSAGE_KEYS = ["thread", "number"]

_MIN_ROWS_PER_TASK = 1 << 12
_MOST_PER_TASK = 1 << 21


def _build_euler_tour(edges: DataFrame) -> DataFrame:
    """Return each ``step`` and its predecessor, ``before``. Step ``n`` enters message ``n`` and ``-n`` exits it."""
    messages = edges.select(*MESSAGE_KEYS, "reply_to")
    ranked = materialize(
        running_totals(messages, ["thread"], ["reply_to", "number"], {"rank": lit(1)})
    )
    prev_siblings = ranked.selectExpr(
        "thread", "reply_to", "rank + 1 AS rank", "number AS elder_sibling"
    )
    last_replies = messages.groupBy("thread", col("reply_to").alias("number")).agg(
        F.max("number").alias("last_reply")
    )
    neighbours = ranked.join(
        prev_siblings, ["thread", "reply_to", "rank"], "left"
    ).join(last_replies, MESSAGE_KEYS, "left")
    return neighbours.selectExpr(
        "thread",
        """stack(2,
            number, coalesce(-elder_sibling, reply_to), 1L, 1L,
            -number, coalesce(-last_reply, number), 0L, -1L
        ) AS (step, before, entered, open)""",
    )


def _stored(steps: DataFrame, row_count: int) -> DataFrame:
    """Coalesce and materialize the steps.

    The session's partition count is tuned for texts. Steps are far smaller, and their number shrinks across iterations.
    """
    return materialize(
        steps.coalesce(
            compute_task_count(
                steps.sparkSession, row_count, _MIN_ROWS_PER_TASK, _MOST_PER_TASK
            )
        )
    )


def _order_by_euler_tour(edges: DataFrame) -> DataFrame:
    steps = _stored(_build_euler_tour(edges), 2 * edges.count())
    finished = []
    while (
        counts := steps.selectExpr(
            "count(*) AS steps", "count(before) AS jumping"
        ).first()
    ).jumping:
        successors = steps.selectExpr(
            "thread", "before AS step", "struct(step, entered, open) AS next"
        )
        pairs = _stored(
            steps.join(successors, ["thread", "step"], "left"), counts.steps
        )
        # A step with a complete prefix sum stays in the working set only while another step points to it.
        finished.append(pairs.where("before IS NULL AND next IS NULL").drop("next"))
        with_successor = pairs.where("next IS NOT NULL")
        jumped = with_successor.selectExpr(
            "thread",
            "next.step",
            "before",
            "entered + next.entered",
            "open + next.open",
        )
        steps = with_successor.where("before IS NULL").drop("next").union(jumped)
    entry_steps = reduce(lambda acc, df: acc.union(df), finished, steps).where(
        "step > 0"
    )
    return entry_steps.selectExpr(
        "thread", "step AS number", "entered - 1 AS position", "open - 1 AS depth"
    )


def _order_by_paths(edges: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_list(struct("number", "reply_to")))
    threads = edges.groupBy("thread").agg(sorted_messages.alias("messages"))
    paths = expr(
        """aggregate(messages, CAST(array() AS array<array<long>>), (paths, message) -> array_append(
        paths, array_append(coalesce(get(paths, int(message.reply_to - 1)), array()), message.number)))"""
    )
    ordered = threads.select(
        "thread", posexplode(sort_array(paths)).alias("at", "path")
    )
    order_exprs = ["bigint(at) AS position", "size(path) - 1L AS depth"]
    return ordered.selectExpr("thread", "element_at(path, -1) AS number", *order_exprs)


def reply_order(edges: DataFrame, short_thread_limit: int = 256) -> DataFrame:
    """Return the depth-first ``position`` and ``depth`` per ``thread`` and ``number``, with siblings in number order.

    Messages in a thread must be numbered consecutively from 1, and ``reply_to`` must refer to an earlier message for
    all but the first. Threads of at most ``short_thread_limit`` messages are aggregated within a single task; the
    limit does not affect the result.
    """
    edges = edges.select(*MESSAGE_KEYS, "reply_to")
    long_threads = edges.where(col("number") == short_thread_limit + 1).selectExpr(
        "thread", "true AS is_long"
    )
    if long_threads.isEmpty():
        return _order_by_paths(edges)
    flagged = lookup_join(edges, long_threads, ["thread"], "number")
    long_thread_edges = materialize(flagged.where("is_long"))
    return _order_by_paths(flagged.where("is_long IS NULL")).union(
        _order_by_euler_tour(long_thread_edges)
    )
