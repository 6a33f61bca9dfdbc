"""Chat formatting in budgeted windows, with DataFrame functions only.

A conversation becomes one or more training windows.  Running sums of turn
tokens cut it into spans of whole turns; every later window starts with the
system turn and the last few turns again, so that its answers have context.
What is repeated counts towards the budget too: later windows leave room for it.
Only the answers that are new in a window are under its loss mask, so each
answer is learnt once.

Template: ``<s>role``, a line break, the text, ``</s>``.  ``&`` and ``<``
inside roles and texts are written as ``&amp;`` and ``&lt;``, and line breaks in
roles as ``&#10;``, so no text can forge a mark and all text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def escape_role(role: Column) -> Column:
    """As ``escape``, and line breaks too: a line break ends the role."""
    return F.replace(escape(role), F.lit("\n"), F.lit("&#10;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&#10;"), F.lit("\n"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def format_windows(turns: DataFrame, budget: int = 1024, history: int = 2, learn_role: str = "assistant") -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    ``budget``: tokens (white-space separated words) of a window, repeated turns
    included; a turn is never cut, so a window may exceed it by its last turn.
    ``history``: turns repeated at the start of every later window, the latest
    first, as long as they fit into a quarter of the budget.  A system turn
    longer than half the budget is not repeated.

    Returns conv_id, window_no, formatted, new_from (characters of
    ``formatted`` that repeat earlier turns) and loss_spans (start and length
    of each answer to learn).  A null role or text counts as empty; turns with
    equal or missing numbers are ordered by role and text, missing numbers
    first; an empty table gives no window.  Other columns are ignored.
    """
    order = ("turn", "role", "text")
    in_conv = Window.partitionBy("conv_id").orderBy(*order)
    before = in_conv.rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = rows.withColumn("tokens", F.size(F.split(F.trim("text"), r"\s+"))).withColumn(
        "header", F.concat(F.lit(OPEN), escape_role(F.col("role")), F.lit("\n"))
    )
    rows = rows.withColumn("piece", F.concat("header", escape(F.col("text")), F.lit(CLOSE)))
    rows = rows.withColumn("at", F.row_number().over(in_conv))
    system = F.when((F.col("role") == "system") & (F.col("tokens") <= budget // 2), F.struct("at", "piece", "tokens"))
    rows = rows.select(
        "*",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("sum_before"),
        F.first(system, ignorenulls=True).over(before).alias("system"),
        *[F.lag(F.struct("at", "piece", "tokens"), k).over(in_conv).alias(f"back_{k}") for k in range(1, history + 1)],
    )
    # The first window repeats nothing.  Later ones have room for new turns beside what they may repeat.
    for_history = budget // 4 if history else 0
    room = budget - for_history - F.coalesce(F.col("system.tokens"), F.lit(0))
    over = F.col("sum_before") - budget
    rows = rows.withColumn("window_no", F.when(over < 0, F.lit(0).cast("long")).otherwise(F.floor(over / room) + 1))
    rows = rows.withColumn("window_before", F.lag("window_no").over(in_conv))
    repeated, used = F.lit(""), F.lit(0)
    for k in range(1, history + 1):
        back = F.col(f"back_{k}")
        again = back["at"].eqNullSafe(F.col("system.at"))  # the system turn comes first anyway
        used = used + F.when(again, 0).otherwise(F.coalesce(back["tokens"], F.lit(0)))
        repeated = F.concat(F.when(again | back.isNull() | (used > for_history), "").otherwise(back["piece"]), repeated)
    repeated = F.concat(F.coalesce(F.col("system.piece"), F.lit("")), repeated)
    first = F.col("window_before").isNotNull() & (F.col("window_before") != F.col("window_no"))
    rows = rows.withColumn("repeated", F.when(first, repeated).otherwise(F.lit("")))
    in_window = Window.partitionBy("conv_id", "window_no").orderBy("at")
    ahead = F.coalesce(F.sum(F.length("piece")).over(in_window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.select(
        "conv_id", "window_no", "at", "piece", "repeated",
        F.when(
            F.col("role") == learn_role,
            F.struct((ahead + F.length("header")).alias("start"), F.length(escape(F.col("text"))).alias("length")),
        ).alias("span"),
    )
    packed = rows.groupBy("conv_id", "window_no").agg(
        F.sort_array(F.collect_list(F.struct("at", "piece", "span"))).alias("turns"), F.max("repeated").alias("repeated")
    )
    new_from = F.length("repeated").cast("long")
    spans = F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull())
    return packed.select(
        "conv_id", "window_no",
        F.concat("repeated", F.array_join(F.transform("turns", lambda t: t["piece"]), "")).alias("formatted"),
        new_from.alias("new_from"),
        F.transform(
            spans,
            lambda s: F.struct((s["start"] + new_from).alias("start"), s["length"].cast("long").alias("length")),
        ).alias("loss_spans"),
    )


def _turn(marked: Column) -> Column:
    """Role and text of one turn, given without its closing mark."""
    line_end = F.position(F.lit("\n"), marked)
    return F.struct(
        unescape(F.substr(marked, F.lit(len(OPEN) + 1), line_end - len(OPEN) - 1)).alias("role"),
        unescape(F.substr(marked, line_end + 1)).alias("text"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """The turns of formatted windows, read back from their text alone.

    Returns per conversation: turns (role and text, unescaped, repeats left
    out), learnt (the texts under the loss mask, in order) and
    formatted_chars.
    """
    def part(text: Column, start: Column, length: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), length.cast("int"))

    new = part(F.col("formatted"), F.col("new_from"), F.length("formatted"))
    turns = F.transform(F.filter(F.split(new, CLOSE), lambda t: t != ""), _turn)
    learnt = F.transform("loss_spans", lambda s: unescape(part(F.col("formatted"), s["start"], s["length"])))
    read = windows.select("conv_id", "window_no", turns.alias("turns"), learnt.alias("learnt"),
                          F.length("formatted").alias("chars"))
    whole = read.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("window_no", "turns", "learnt"))).alias("w"),
        F.sum("chars").alias("formatted_chars"),
    )
    return whole.select(
        "conv_id", F.flatten(F.transform("w", lambda x: x["turns"])).alias("turns"),
        F.flatten(F.transform("w", lambda x: x["learnt"])).alias("learnt"), "formatted_chars",
    )
