"""Training windows from long conversations, cut at turns within a token budget.

Prefix sums of the turns' tokens decide the cuts: a window takes new turns as
long as they fit, after the conversation's system turn and a limited history of
the turns before it. Only the assistant texts that are new in a window are
trained on, so each of them counts once.

The text marks every turn: ``<|turn|>role<|text|>text<|end|>``. Inside roles and
texts, strings that a tokenizer may take for control tokens get a backslash
after their first character; ``unescape`` takes it out again.

Tokens are estimated on the safe side (``token_count``), so that a window fits the
budget of a real tokenizer. The system turn and the history are repeated only as
far as they fit beside the window's own turns.

Turns are ordered by turn number, then role and text, so repeated numbers have
a fixed order. A NULL text or role is empty, and rows with a NULL conversation
form one conversation. A turn that exceeds the budget alone, however long it is,
keeps a window of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: of this template, and of others in use.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
WINDOW_TOKENS = 2048
HISTORY_TOKENS = 256
#: Tokens of a turn's marks, where a tokenizer spells them out.
MARK_TOKENS = 15
ROLE_TRAINED = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string is left."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2")


def token_count(text: Column) -> Column:
    """How many tokens a text has at most, estimated for tokenizers that know common words.

    Two ASCII letters count as one token, and so does every other visible
    character, each further byte of it, and each letter of a run of over 20.
    """
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z](?=[A-Za-z]{20})|[A-Za-z]{1,2}|[^\sA-Za-z]"))
    return pieces + F.octet_length(text) - F.char_length(text)


def _ordered_turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str, history: int) -> DataFrame:
    """Numbered turns with the tokens before them, and the first turn of the history that a window starting there repeats."""
    turns = rows.select(
        F.col(conversation).alias("conversation"),
        # Joins drop NULL keys, so conversations are matched by this text.
        F.coalesce(F.concat(F.lit("="), F.col(conversation).cast("string")), F.lit("")).alias("key"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).select("*", (token_count(F.concat("role", "text")) + MARK_TOKENS).cast("bigint").alias("tokens"))
    ordered = turns.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY turn, role, text) AS at")
    summed = ordered.selectExpr("*", "sum(tokens) OVER (PARTITION BY key ORDER BY at ROWS UNBOUNDED PRECEDING) - tokens AS before")
    return summed.selectExpr(
        "*",
        f"min(at) OVER (PARTITION BY key ORDER BY before RANGE BETWEEN {history} PRECEDING AND CURRENT ROW) AS history_from",
        "at = 1 AND role = 'system' AS is_system",
    )


def chat_windows(
    rows: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = WINDOW_TOKENS,
    history: int = HISTORY_TOKENS,
) -> DataFrame:
    """One row for each window: ``conversation``, ``window``, ``text``, ``loss`` and ``repeated``.

    ``loss`` lists the parts of ``text`` to train on (``start`` and ``length``
    in characters), ``repeated`` is how many of its first turns stand in an
    earlier window. ``tokens`` is the window's size by ``token_count``.
    """
    turns = _ordered_turns(rows, conversation, turn, role, text, history)
    # The fold sees a few numbers a turn; the texts stay out of it. Room is kept for a system turn of up to half the budget.
    sizes = turns.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("at", "before", "tokens", "history_from"))).alias("turns"),
        F.max(F.when(F.col("is_system") & (F.col("tokens") <= budget // 2), F.col("tokens")).otherwise(0)).alias("system"),
    )
    opens = f"size(s.starts) = 0 OR t.before + t.tokens - s.since > {budget - history} - s.system"
    starts = sizes.selectExpr(
        "key",
        "system",
        "turns",
        "aggregate(turns, struct(CAST(array() AS array<int>) AS starts, bigint(0) AS since, system AS system),"
        f" (s, t) -> IF({opens}, struct(array_append(s.starts, t.at) AS starts, t.before AS since, s.system AS system), s),"
        " s -> s.starts) AS starts",
    )
    # Turns are numbered from 1 without gaps, so a turn stands at its own number.
    windows = starts.selectExpr(
        "key",
        "system",
        "inline(transform(starts, (first, i) -> struct(i AS window, first, element_at(turns, first).history_from AS history_from,"
        " element_at(turns, first).before AS since, element_at(turns, coalesce(get(starts, i + 1) - 1, size(turns))) AS end)))",
    )
    # What is left of the budget beside the window's own turns goes to the system turn, then to the history.
    left = f"{budget} - (end.before + end.tokens - since)"
    spans = windows.selectExpr(
        "key",
        "window",
        "first",
        "since",
        f"IF(first > 1 AND system <= {left}, system, 0) AS system",
        f"{left} AS room",
        "explode(array_distinct(concat(IF(system > 0, array(1), CAST(array() AS array<int>)), sequence(history_from, end.at)))) AS at",
    )
    marked = turns.select(
        "key",
        "conversation",
        "at",
        "before",
        "tokens",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == ROLE_TRAINED).alias("trained"),
    )
    gathered = (
        spans.join(marked, ["key", "at"])
        .where(f"at >= first OR IF(at = 1 AND system > 0, true, since - before <= least({history}, room - system))")
        .groupBy("key", "window")
        .agg(
            F.first("conversation").alias("conversation"),
            F.sum("tokens").alias("tokens"),
            F.count_if(F.col("at") < F.col("first")).cast("int").alias("repeated"),
            F.sort_array(F.collect_list(F.struct("at", "head", "body", F.expr("trained AND at >= first").alias("trained")))).alias("turns"),
        )
    )
    loss = (
        "aggregate(turns, struct(0 AS upto, CAST(array() AS array<struct<start: int, length: int>>) AS spans), (s, t) -> struct("
        f"s.upto + length(t.head) + length(t.body) + {len(END)} AS upto,"
        " IF(t.trained, array_append(s.spans, struct(s.upto + length(t.head) AS start, length(t.body) AS length)), s.spans) AS spans"
        "), s -> s.spans)"
    )
    return gathered.selectExpr(
        "conversation",
        "window",
        f"array_join(transform(turns, t -> concat(t.head, t.body, '{END}')), '') AS text",
        f"{loss} AS loss",
        "repeated",
        "tokens",
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations that ``chat_windows`` wrote, with each turn once.

    ``turns`` is role, line break, text, line break for every turn, ``loss`` all
    text that is trained on, both in order and unescaped.
    """
    parts = windows.select(
        "conversation",
        "window",
        F.length("text").alias("chars"),
        F.expr(f"slice(split(text, '[<][|]end[|][>]'), repeated + 1, size(split(text, '[<][|]end[|][>]')) - repeated - 1)").alias("turns"),
        F.transform("loss", lambda s: F.col("text").substr(s["start"] + 1, s["length"])).alias("loss"),
    )
    role_and_text = F.transform("turns", lambda t: F.split(F.substring(t, len(TURN) + 1, 1 << 30), r"<\|text\|>"))
    texts = parts.select(
        "conversation",
        "window",
        "chars",
        F.size("turns").alias("n"),
        F.array_join(F.transform(role_and_text, lambda t: F.concat(unescape(t[0]), F.lit("\n"), unescape(t[1]), F.lit("\n"))), "").alias("turns"),
        F.array_join(F.transform("loss", unescape), "").alias("loss"),
    )
    whole = texts.groupBy("conversation").agg(
        F.sum("n").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("window", "turns", "loss"))).alias("parts"),
    )
    return whole.select(
        "conversation",
        "n_turns",
        F.array_join("parts.turns", "").alias("turns"),
        F.array_join("parts.loss", "").alias("loss"),
        "formatted_chars",
    )
