"""Conversations as training texts of a limited number of tokens, with a mask of what a model learns to say.

Running sums of the turns' tokens cut a conversation into spans of whole turns. Each span becomes one window:
the system turn, some of the turns before the span, and the span itself. Only the assistant's texts of the span
are targets, so each is a target once, however often later windows repeat it.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line break. Control strings inside a role or text
get a backslash after their first character, and backslashes are doubled, so a window can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tokens of a window, and of the earlier turns that it repeats, both at most.
BUDGET, HISTORY = 2048, 512
START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: The first character of what is a control string here or in other common templates.
_CONTROL = r"([<\[])(?=\||/?s>|/?INST\]|<?/?SYS>>)"
#: Tokens that the template adds to each turn.
_FRAME = 4


def escape(text: Column) -> Column:
    """``text`` without control strings, such that ``unescape`` returns it."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


#: Letters of scripts that put no spaces between words.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))


def count_tokens(text: Column) -> Column:
    """An estimate for the number of tokens: words, at most 12 letters of a longer one, and single signs.

    Where words aren't parted by spaces, each letter counts.
    """
    return F.regexp_count(text, F.lit(rf"(?U)[{_UNSPACED}]|[\w&&[^{_UNSPACED}]]{{1,12}}|[^\w\s]"))


def _written(turn: Column) -> Column:
    return F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR), escape(turn["text"]), F.lit(END))


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """The windows of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``window`` (its order in the conversation), ``text``, ``n_repeated`` (turns at its start that
    earlier windows hold) and ``loss_spans`` (``begin`` and ``end`` of each target in ``text``, in characters).

    A window keeps to ``budget`` tokens unless one turn, with the system turn, is longer; turns are never cut. Turns
    are ordered by ``turn``, null first, then by role and text; repeated rows are turns of their own. A null role or
    text counts as empty, and a null ``conv_id`` is a conversation of its own. A system turn is repeated if the
    conversation begins with it. Other columns are ignored. An empty table gives an empty result. A conversation's
    turns are ordered in one task, which spills to disk if they don't fit into memory.
    """
    whole = Window.partitionBy("conv_id")
    ordered = whole.orderBy("turn", "role", "text")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    t = turns.select("conv_id", "turn", role, text).withColumn("place", F.row_number().over(ordered))
    t = t.withColumn("is_system", (F.col("place") == 1) & (F.col("role") == "system"))
    t = t.withColumn("tokens", count_tokens("text") + _FRAME)
    t = t.withColumn("system_tokens", F.max(F.when(F.col("is_system"), F.col("tokens")).otherwise(0)).over(whole))
    running = F.sum(F.when(F.col("is_system"), 0).otherwise(F.col("tokens"))).over(whole.orderBy("place"))
    t = t.withColumn("until", running).withColumn("since", F.col("until") - F.when(F.col("is_system"), 0).otherwise(F.col("tokens")))
    # Stretches of equal length on the running sum; a turn that crosses into the next one is a span of its own.
    stretch = F.greatest(F.lit(1), F.lit(budget - history) - F.col("system_tokens"))
    first, last = F.floor(F.col("since") / stretch), F.floor((F.greatest("until", F.lit(1)) - 1) / stretch)
    t = t.withColumn("window", F.when(F.col("is_system"), 0).otherwise(2 * first + (last > first).cast("int")))
    turn = F.struct("role", "text")
    several = F.max("window").over(whole) > 0
    t = t.withColumn("several", several)
    before = whole.orderBy("since").rangeBetween(-history, -1)
    t = t.withColumn("earlier", F.collect_list(F.when(F.col("several") & ~F.col("is_system"), turn)).over(before))
    t = t.withColumn("system", F.max(F.when(F.col("is_system") & F.col("several"), turn)).over(whole))
    spans = t.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("own"),
        F.min_by("earlier", "place").alias("earlier"),
        F.first("system").alias("system"),
    )
    begins = F.col("own")[0]["place"] == 1
    system = F.when(F.col("system").isNull() | begins, F.array().cast("array<struct<role:string,text:string>>")).otherwise(F.array("system"))
    spans = spans.withColumn("context", F.when(begins, system).otherwise(F.concat(system, "earlier")))
    spans = spans.withColumn("lead", F.array_join(F.transform("context", _written), ""))
    state = F.struct(F.length("lead").cast("long").alias("at"), F.array().cast("array<struct<begin:bigint,end:bigint>>").alias("spans"))

    def mark(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEPARATOR)))
        end = begin + F.length(escape(turn["text"]))
        target = F.array(F.struct(begin.cast("long").alias("begin"), end.cast("long").alias("end")))
        return F.struct(
            (end + len(END)).cast("long").alias("at"),
            F.when(turn["role"] == "assistant", F.concat(done["spans"], target)).otherwise(done["spans"]).alias("spans"),
        )

    return spans.select(
        "conv_id",
        "window",
        F.concat("lead", F.array_join(F.transform("own", _written), "")).alias("text"),
        F.size("context").alias("n_repeated"),
        F.aggregate("own", state, mark, lambda done: done["spans"]).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns, with ``role`` and ``text``, that a window's ``text`` was written from."""
    written = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    parts = F.transform(written, lambda t: F.split(F.substring(t, len(START) + 1, 1 << 30), r"<\|im_sep\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their texts.

    ``n_turns``, ``turns_sha256`` (of role, line break, text, line break for each turn), ``loss_chars`` and ``loss_sha256``
    (of all targets, joined) and ``formatted_chars`` (of all windows).
    """
    new = F.filter(read_turns(F.col("text")), lambda t, i: i >= F.col("n_repeated"))
    target = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("text"), s["begin"].cast("int") + 1, (s["end"] - s["begin"]).cast("int"))))
    read = windows.select("conv_id", "window", F.length("text").alias("chars"), new.alias("turns"), F.array_join(target, "").alias("targets"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("window", said.alias("said"), "targets"))).alias("parts"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    loss = F.array_join(F.col("parts")["targets"], "")
    return parts.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(F.col("parts")["said"], ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
