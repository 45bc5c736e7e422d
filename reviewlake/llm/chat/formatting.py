"""Repair the role sequences of logged conversations at minimum cost and render them as transcripts.

Conversations are split into size-bounded parts, though nearly all fit in one. The repair is still globally
optimal: each part of a long conversation is reduced to a cost matrix, a tree reduction over those matrices
resolves the states at the part boundaries, and each part is then solved between its two boundary states.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reviewlake.llm.chat.automaton import (
    ROLE_ALIASES,
    START,
    RepairCosts,
    min_plus_product,
    find_min_cost_path,
)
from reviewlake.llm.chat.rendering import ChatTemplate, render_turns
from reviewlake.llm.frames import column, text_or_empty
from reviewlake.operators.ordered import with_running_aggregates
from reviewlake.operators.skew import skew_join
from reviewlake.session import materialize

PART_CHARS = 2**20
FAN_IN = 1024

# Added to each turn's text length, so parts made of empty turns are also bounded.
_TURN_OVERHEAD_CHARS = 32

_MATRIX_TYPE = "array<array<double>>"
_RENDERED_SCHEMA = """struct<text: string, messages: array<struct<role: string, start: int, end: int>>,
    n_turns: long, n_merged: long, n_relabelled: long, n_inserted: long, repair_cost: double>"""


def format_chats(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    *,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Repair each conversation with minimum-cost merges, relabels and empty-message insertions, then render it.

    Returns one row per conversation and `part`, an increasing index that is 0 for roughly the first `part_chars`
    characters. Concatenating `text` in part order gives the full transcript. `messages` holds the (role, start, end)
    span of each message's content in `text`, in code points, so masks never rely on markers the content could spoof.
    `n_turns`, `n_merged`, `n_relabelled`, `n_inserted` and `repair_cost` are additive across parts.

    No text is lost: null text is treated as empty, and null or unknown roles are assigned. Rows are deduplicated
    on all four columns. Null turn numbers sort last, and ties are broken by role and text. Rows with a null
    conversation ID form a single conversation. Other columns are ignored.
    """
    if part_chars < 1 or fan_in < 2:
        raise ValueError(
            "A part needs at least one character, and the fan-in must be two or more."
        )
    parts = materialize(
        _parts(turns, conversation_col, turn_col, role_col, text_col, part_chars)
    )

    multipart_chats = materialize(
        parts.where("part > 0").groupBy("chat").agg(F.max("part").alias("last_part"))
    )
    cost_matrix_udf = _make_row_udf(
        lambda roles: min_plus_product([costs.turn(role) for role in roles]).tolist(),
        _MATRIX_TYPE,
    )
    nodes = skew_join(
        parts.select("chat", "part", "turns.role"), multipart_chats, "chat"
    )
    nodes = nodes.select(
        "chat", "part", "last_part", cost_matrix_udf("role").alias("matrix")
    )
    boundary_states = _resolve_boundary_states(
        nodes, multipart_chats.agg(F.max("last_part")).first()[0] or 0, costs, fan_in
    )

    def repair_and_render(
        part_turns: list[dict], start_state: int, end_state: int | None
    ) -> dict:
        states = find_min_cost_path(
            [costs.turn(turn["role"]) for turn in part_turns],
            start_state,
            end_state,
            costs.ending,
        )
        return render_turns(part_turns, states, end_state is None, costs, template)

    rendered = _make_row_udf(repair_and_render, _RENDERED_SCHEMA)(
        "turns", coalesce("first", lit(START)), "last"
    )
    transcripts = parts.join(boundary_states, ["chat", "part"], "left").withColumn(
        "rendered", rendered
    )
    return transcripts.select(
        col("chat.id").alias(conversation_col), "part", "rendered.*"
    )


def _parts(
    turns: DataFrame,
    conversation_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
    part_chars: int,
) -> DataFrame:
    normalized = turns.select(
        struct(column(conversation_col).alias("id")).alias("chat"),
        column(turn_col).isNull().alias("unnumbered"),
        column(turn_col).alias("turn"),
        lower(trim(make_valid_utf8(column(role_col)))).alias("role"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    ).replace(ROLE_ALIASES, subset="role")
    order_cols = ["unnumbered", "turn", "role", "text"]
    turn_size = length("text").cast("long") + _TURN_OVERHEAD_CHARS
    with_offsets = with_running_aggregates(
        normalized.distinct(),
        ["chat"],
        order_cols,
        {"before": (F.sum, turn_size)},
        origin=normalized,
    )
    part = expr(f"coalesce(before, 0) div {part_chars:d}").alias("part")
    return with_offsets.groupBy("chat", part).agg(
        sort_array(collect_list(struct(*order_cols))).alias("turns")
    )


def _resolve_boundary_states(
    nodes: DataFrame, max_part: int, costs: RepairCosts, fan_in: int
) -> DataFrame:
    """Compute each part's `first` and `last` state from (chat, part, last_part, matrix). The final `last` is null.

    Recursively combines up to `fan_in` adjacent parts into a parent part until each conversation has only one.
    """
    if max_part == 0:
        return nodes.select(
            "chat", "part", lit(START).alias("first"), lit(START).alias("last")
        ).limit(0)
    parent_keys = [
        expr(f"{name} div {fan_in:d}").alias(name) for name in ("part", "last_part")
    ]
    members = sort_array(collect_list(struct("part", "matrix"))).alias("members")
    groups = materialize(nodes.groupBy("chat", *parent_keys).agg(members))
    min_plus_udf = _make_row_udf(
        lambda matrices: min_plus_product(np.array(matrices)).tolist(), _MATRIX_TYPE
    )
    parent_states = _resolve_boundary_states(
        groups.withColumn("matrix", min_plus_udf("members.matrix")),
        max_part // fan_in,
        costs,
        fan_in,
    )

    def resolve_child_states(
        matrices: list, start_state: int, end_state: int | None
    ) -> list[int | None]:
        return [
            *find_min_cost_path(
                np.array(matrices), start_state, end_state, costs.ending
            )[:-1],
            end_state,
        ]

    states = _make_row_udf(resolve_child_states, "array<int>")(
        "members.matrix", coalesce("first", lit(START)), "last"
    )
    resolved = groups.join(parent_states, ["chat", "part"], "left").withColumn(
        "states", states
    )
    resolved = resolved.select(
        "chat", "states", posexplode("members.part").alias("at", "part")
    )
    return materialize(
        resolved.selectExpr(
            "chat", "part", "states[at] AS first", "states[at + 1] AS last"
        )
    )


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function as an Arrow UDF that converts each batch to Python values one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def map_rows(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(value.as_py() for value in row))
            for row in zip(*columns, strict=True)
        )
        return pa.array(results, arrow_type)

    return map_rows
