"""Judge documents by a table of thresholds, compiled into one projection of built-in functions.

``measures`` counts what the rules need in one pass over each text; ``judge`` turns a rule
table into a single boolean expression over those counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A document passes if ``ratio`` (an SQL expression) lies from ``least`` to ``most``."""

    name: str
    ratio: str
    least: float | None = None
    most: float | None = None


#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = (
    "the of and to in is that for it as was with on are by this be at from or an not have "
    "de la que el en y los del las por con una para su se al lo como un es "
    "le et les des est pas qui dans du sur au ne ce il plus par pour "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine"
).split()

#: Each ratio is taken over words or lines that exist, so texts without any are left to the base rules.
RULES = (
    Rule("word_length", "word_chars / n_words", least=2.0, most=14.0),
    Rule("symbols", "n_symbols / n_words", most=0.2),
    Rule("stop_words", "n_stop_words / n_words", least=0.03),
    Rule("exclamations", "n_exclamations / n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5),
)

SPACES = r"[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window when repeated passages inside a text are counted.
WINDOW = 8


def _let(value: str, name: str, expression: str) -> str:
    """SQL that works ``value`` out once and uses it in ``expression`` as ``name``."""
    return f"transform(array({value}), {name} -> {expression})[0]"


def repeated_words(hashes: str, window: int = WINDOW) -> Column:
    """Words covered by windows that occur twice or more in an array of word hashes.

    Windows are compared by a 64-bit hash.  Texts in which all differ, nearly all texts, are
    settled by one set; the others sort their windows to find the equal ones.
    """
    places = ", ".join(f"{hashes}[i + {k}]" for k in range(window))
    windows = f"if(size({hashes}) >= {window}, transform(sequence(0, size({hashes}) - {window}), i -> xxhash64({places})), array())"
    ordered = "sort_array(transform(w, (h, i) -> struct(h, i)))"
    twice = "filter(s, (x, k) -> (k > 0 and x.h = s[greatest(k - 1, 0)].h) or (k < size(s) - 1 and x.h = s[least(k + 1, size(s) - 1)].h))"
    starts = _let(ordered, "s", f"sort_array(transform({twice}, x -> x.i))")
    # Each start covers the words up to the next one, at most a window.
    covered = f"aggregate(p, struct(0L as n, -{window} as at), (a, x) -> struct(a.n + least({window}, x - a.at) as n, x as at), a -> a.n)"
    counted = f"if(size(array_distinct(w)) = size(w), 0L, {_let(starts, 'p', covered)})"
    return F.expr(_let(windows, "w", counted))


def measures(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col`` and counts) of every whole text.

    n_words, word_chars (code points in words), n_symbols, n_exclamations, n_stop_words,
    n_lines (those with a word), n_dup_lines (of them, equal to an earlier one) and
    n_repeat_words (words in 8-word windows found twice or more).  Words are runs of anything
    but ASCII white space.  A null text counts as empty and gives zeros.  Further columns are
    ignored.
    """
    texts = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    stop_words = ", ".join(f"'{w}'" for w in sorted(set(STOP_WORDS)))
    split = texts.select(
        id_col,
        F.expr(f"filter(split(_text, '{SPACES}'), w -> w != '')").alias("_words"),
        F.expr(r"filter(split(_text, '\n'), l -> trim(BOTH ' \t\n\u000B\u000C\r' FROM l) != '')").alias("_lines"),
        (F.char_length("_text") - F.char_length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.char_length("_text") - F.char_length(F.replace("_text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    hashed = split.select(
        "*",
        F.expr("transform(_words, w -> xxhash64(w))").alias("_hashes"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.expr(f"size(filter(_words, w -> lower(w) in ({stop_words})))").cast("long").alias("n_stop_words"),
    )
    return hashed.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_exclamations",
        "n_stop_words",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("_hashes").alias("n_repeat_words"),
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One expression that is true if every rule holds; a ratio without a denominator passes."""
    out = F.lit(True)
    for rule in rules:
        ratio = F.expr(f"try_divide({rule.ratio.replace(' / ', ', ')})") if " / " in rule.ratio else F.expr(rule.ratio)
        if rule.least is not None:
            out = out & F.coalesce(ratio >= rule.least, F.lit(True))
        if rule.most is not None:
            out = out & F.coalesce(ratio <= rule.most, F.lit(True))
    return out


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``measures`` plus base_failed and kept.

    base_failed marks texts under 20 words and texts of which over 30 % repeats; kept is false
    for them and otherwise says whether all rules hold.
    """
    counted = measures(documents, id_col=id_col, text_col=text_col)
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counted.select("*", base_failed.alias("base_failed"), (~base_failed & passes(rules)).alias("kept"))
