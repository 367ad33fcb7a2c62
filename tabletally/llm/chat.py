"""Chat training text in windows of bounded length, with the parts to learn marked.

A conversation becomes one text per window.  Turns stand between control strings;
control strings inside a turn are changed so that they cannot be mistaken, and
:func:`read_turns` changes them back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
# A word or a sign.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
# Control strings and role of a turn.
TURN_TOKENS = 5


def escape(text: Column) -> Column:
    """``text`` without control strings: every ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_windows(
    turns: DataFrame, budget: int = 2048, history: int = 256, tokens: Column | None = None, target: str = "assistant"
) -> DataFrame:
    """``(conv_id, window, text, repeated, loss)``: each conversation as windows of whole turns.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``tokens`` measures a turn, by default in words and signs.  Running sums of it cut a
    conversation into spans.  Each window repeats a leading ``system`` turn and, after the
    first window, the last turns before its span as far as they fit in ``history`` tokens.
    These are its first ``repeated`` turns.  ``loss`` lists start and length, in
    characters, of the texts to learn: those of the role ``target``, each in one window only.

    A window stays within ``budget`` unless a single turn, with its system turn, does not
    fit.  Turns are never cut.  Null roles and texts are empty; null turn numbers come
    first, and equal ones are ordered by role and text.  No turns give no windows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), (F.regexp_count(text, F.lit(TOKEN)) if tokens is None else tokens).alias("tokens"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    rows = rows.withColumn("tokens", F.col("tokens") + TURN_TOKENS).withColumn("place", F.row_number().over(order))
    rows = rows.withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))

    # A span is at most three quarters of the room plus one turn of a quarter; longer turns stand alone.
    by_place = whole.orderBy("place")
    system_tokens = F.first(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(by_place)
    room = F.greatest(F.lit(budget - history) - system_tokens, F.lit(4))
    own = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    rows = rows.withColumn("room", room).withColumn("until", F.sum(own).over(by_place)).withColumn("since", F.col("until") - own)
    rows = rows.withColumn("long", own * 4 > F.col("room")).withColumn("stride", F.floor(F.col("since") * 4 / (F.col("room") * 3)))
    cut = F.col("long") | F.lag("long").over(by_place) | (F.col("stride") != F.lag("stride").over(by_place))
    opening = (F.col("place") == 1) | F.lag("system").over(by_place)
    rows = rows.withColumn("cut", F.when(opening, False).otherwise(cut))
    rows = rows.withColumn("span", F.sum(F.col("cut").cast("int")).over(by_place))

    last = F.max("span").over(whole)
    end = F.max("until").over(Window.partitionBy("conv_id", "span"))
    again = (F.col("span") < last) & (end - F.col("since") <= history)
    windows = (
        F.when(F.col("system"), F.sequence(F.lit(0), last))
        .when(again, F.array(F.col("span"), F.col("span") + 1))
        .otherwise(F.array("span"))
    )
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    placed = rows.select("conv_id", "place", "role", "span", head.alias("head"), escape(F.col("text")).alias("body"), windows.alias("windows"))
    placed = placed.select("*", F.explode("windows").alias("window")).drop("windows")
    piece = F.concat("head", "body", F.lit(END))
    before = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("piece", piece).withColumn("offset", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    fresh = F.col("window") == F.col("span")
    learned = F.struct((F.col("offset") + F.length("head")).alias("start"), F.length("body").alias("length"))
    return placed.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "piece"))), lambda x: x.piece), "").alias("text"),
        F.count_if(~fresh).alias("repeated"),
        F.sort_array(F.collect_list(F.when(fresh & (F.col("role") == target), learned))).alias("loss"),
    )


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns`` (role and text of the turns that are new in a window) and ``learned`` (texts under the loss mask)."""
    pieces = F.split("text", rf"\Q{END}\E")
    fresh = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn(piece: Column) -> Column:
        line = F.instr(piece, "\n")
        role = F.substring(piece, F.lit(len(START) + 1), line - 1 - len(START))
        text = F.substring(piece, line + 1, F.length(piece))
        return F.struct(unescape(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    learned = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), (x.start + 1).cast("int"), x.length)))
    return windows.withColumn("turns", F.transform(fresh, turn)).withColumn("learned", learned)
