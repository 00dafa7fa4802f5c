"""Training windows from conversations, in Spark's own functions.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``. Strings in a text or role
that a chat template could take for its own marks get a backslash after their
first character; reading removes it again, so every text comes back exactly.

Running sums of the turns' tokens choose windows of whole turns. A window
holds the turns that start in one stretch of ``fresh`` tokens; before them it
repeats the conversation's system turn and the turns that start in the last
``history`` tokens. The token budget of a window is ``budget``: what is left
beside system turn, history and fresh stretch is room for the last turn's end.
Turns are never cut: ``n_tokens`` exceeds the budget only where one turn, or
the system turn, is longer than its room. Without a column of real token counts
the tokens are an estimate for English, and so is the budget: other scripts, code
and digits can have more. The loss covers assistant texts,
each in the one window where it is fresh; repeated turns are masked.

Turns are ordered by turn, then role and text. NULL texts and roles are empty;
rows with a NULL conv_id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a string that some chat template uses as a mark.
MARKS = {"<": r"\|[a-z_]+\|>|/?s>|</?SYS>>", r"\[": r"/?INST\]"}
#: Turns of a conversation whose tokens are summed in one task.
BLOCK_TURNS = 1024


def escaped(text: Column) -> Column:
    for first, rest in MARKS.items():
        text = F.regexp_replace(text, rf"({first})(\\*)({rest})", r"$1\\$2$3")
    return text


def unescaped(text: Column) -> Column:
    for first, rest in MARKS.items():
        text = F.regexp_replace(text, rf"({first})\\(\\*)({rest})", "$1$2$3")
    return text


def _role_out(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(unescaped(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def written(role: Column, text: Column) -> Column:
    """A turn as it stands in a window: what a tokenizer has to count."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.concat(F.lit(START), _role_out(role), F.lit("\n"), escaped(text), F.lit(END))


def token_estimate(text: Column) -> Column:
    """Four bytes a token, and four tokens for the turn's marks: an average for English, not a bound."""
    return F.ceil(F.octet_length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, system: int = 256, history: int = 512, longest: int = 512,
                 tokens: str | Callable[[Column], Column] = token_estimate) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) -> one row per window: conv_id, window,
    formatted, loss (start from 0 and length of each trained stretch, in
    characters), n_repeated (leading turns that earlier windows hold), n_tokens.

    ``tokens`` names a column of ``turns`` with the token count of each turn as
    ``written``, or is a function that gives it for a text."""
    fresh = budget - system - history - longest
    if fresh <= history:
        raise ValueError("the budget leaves no more room for new turns than for repeated ones")
    text = F.coalesce("text", F.lit(""))
    n = F.col(tokens) if isinstance(tokens, str) else tokens(text)
    t = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), n.alias("n"))
    t = t.withColumns({"block": F.floor(F.coalesce("turn", F.lit(0)) / BLOCK_TURNS)})

    # Tokens before each turn: within its block, plus those of the blocks before.
    order = ["turn", "role", "text"]
    in_block = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = t.groupBy("conv_id", "block").agg(F.sum("n").alias("n"))
    blocks = blocks.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    t = t.withColumn("at", F.coalesce(F.sum("n").over(in_block), F.lit(0)))
    t = t.join(blocks, t["conv_id"].eqNullSafe(blocks["c"]) & (t["block"] == blocks["b"]))
    t = t.withColumn("at", F.col("at") + F.col("earlier"))

    # A turn is new in one window and history in the next, if it starts late enough.
    w = F.floor(F.col("at") / fresh)
    late = F.col("at") >= (w + 1) * fresh - history
    t = t.withColumn("window", F.explode(F.when(late, F.array(w, w + 1)).otherwise(F.array(w))))
    t = t.withColumn("new", F.col("window") == w)
    row = F.struct("at", *order, "n", "new")
    windows = t.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(row)).alias("turns"), F.max("new").alias("new"))

    first = t.where("at = 0 AND new AND role = 'system'").select(F.col("conv_id").alias("c"), F.struct("at", *order, "n", F.lit(False).alias("new")).alias("system"))
    windows = windows.where("new").join(first, windows["conv_id"].eqNullSafe(first["c"]) & (F.col("window") > 0), "left")
    windows = windows.withColumn("turns", F.when(F.col("system").isNull(), F.col("turns")).otherwise(F.concat(F.array("system"), F.col("turns"))))

    def add(so_far: Column, turn: Column) -> Column:
        head = F.concat(so_far["text"], F.lit(START), _role_out(turn["role"]), F.lit("\n"))
        text = escaped(turn["text"])
        span = F.struct(F.length(head).alias("start"), F.length(text).alias("length"))
        trained = turn["new"] & (turn["role"] == "assistant")
        return F.struct(F.concat(head, text, F.lit(END)).alias("text"),
                        F.when(trained, F.array_append(so_far["loss"], span)).otherwise(so_far["loss"]).alias("loss"))

    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return windows.withColumn("out", F.aggregate("turns", empty, add)).select(
        "conv_id", "window", F.col("out.text").alias("formatted"), "out.loss",
        F.size(F.filter("turns", lambda x: ~x["new"])).alias("n_repeated"),
        F.aggregate("turns", F.lit(0).cast("bigint"), lambda a, x: a + x["n"]).alias("n_tokens"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Reads formatted windows back: conv_id, window, turns (role, text) that are new
    there, trained (the texts under the loss mask, in order), formatted_chars."""
    parts = F.split("formatted", r"<\|im_end\|>\n")
    parts = F.slice(parts, F.col("n_repeated") + 1, F.size(parts) - 1 - F.col("n_repeated"))

    return windows.select(
        "conv_id", "window",
        F.transform(parts, lambda p: F.struct(
            _role_in(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.regexp_replace(p, r"\A[^\n]*\n", "")).alias("text"))).alias("turns"),
        F.transform("loss", lambda s: unescaped(F.substr("formatted", s["start"] + 1, s["length"]))).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
