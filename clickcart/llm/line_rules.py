"""Line-first cleaning of web text, in Spark SQL functions only.

Every line is judged on its own: by its punctuation, as site navigation and as boilerplate. Only
whether a long line is prose is seen from its whole paragraph, which may be wrapped over lines.
Failing lines are removed, and a document that loses too much of its text that way is rejected,
as is one that is very short or mostly repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import computed_once

#: White space between words.
SPACES = " \t\n\x0b\f\r"
#: Every character but the marks that prose uses rarely; the last two count for shouting.
_NOT_MARKS = r"[^#*$%&|<>!?]+"
#: Signs of prose: the end of a sentence anywhere, another mark at the end of a line, or a comma
#: after four words or more (the entries of a list are shorter).
_PROSE = (
    r"""(?m)[.!?…]["'»“”’)\]]*(?:\s|$)|[。！？，；：।۔؟]|[:;,]["'»“”’)\]]*\s*$|"""
    r"""(?<!\S)(?:[^\s,;:]++\s++){3}[^\s,;:]++[,;:]\s"""
)
#: How a line begins that may continue the one before, and one that surely does.
_NEXT_WORD, _MID_SENTENCE = r"""^\s*["'«»“„‘(\[]*[\p{L}\p{N}]""", r"""^\s*["'«»“„‘(\[]*[\p{Ll}\p{Lo}]"""
#: Phrases of page furniture.
_BOILERPLATE = (
    r"(?i)\b(?:cookie policy|accept (?:all )?cookies|privacy policy|terms of (?:use|service)|all rights reserved|"
    r"enable javascript|subscribe to our newsletter|click here|sign in|log in|lorem ipsum)\b"
)
#: Characters that a line may have for each of these marks, at least.
_CHARS_PER_SYMBOL, _CHARS_PER_BAR, _CHARS_PER_SHOUT = 25, 60, 25
#: A line is page furniture if its phrases make up one part in so many, or more.
_FURNITURE_PART = 5
#: Lines below this length, such as headings, may lack all signs of prose.
_HEADING_CHARS = 60


def _paragraphs(lines: Column) -> Column:
    """Paragraphs of ``lines``, each the lines over which running text was wrapped.

    A line goes on in the next one if that begins in the middle of a sentence, or if its first
    word would have made the line wider than those around it.
    """

    def joined(line: Column, n: Column) -> Column:
        last = F.get(lines, n - 1)
        word = F.substring_index(F.btrim(line, F.lit(SPACES)), " ", 1)
        around = F.greatest(F.length(F.get(lines, n - 2)), F.length(line), F.length(F.get(lines, n + 1)))
        wrapped = line.rlike(_MID_SENTENCE) | (line.rlike(_NEXT_WORD) & (F.length(last) + 1 + F.length(word) > around))
        # Only wrapped lines follow a single line feed; neither of the two lines is empty.
        return F.concat(F.when(n == 0, "").when((F.btrim(last, F.lit(SPACES)) != "") & wrapped, "\n").otherwise("\n\n"), line)

    return F.split(F.array_join(F.transform(lines, joined), ""), "\n\n")


def _judged_lines(lines: Column) -> Column:
    """Each line with its number of symbols and whether it passes the rules."""
    paragraphs = F.transform(_paragraphs(lines), lambda p: F.struct(F.split(p, "\n").alias("lines"), p.rlike(_PROSE).alias("prose")))
    return F.flatten(F.transform(paragraphs, lambda p: F.transform(p["lines"], lambda line: _judged_line(line, p["prose"]))))


def _judged_line(line: Column, prose: Column) -> Column:
    """A line with its number of symbols and whether it passes, given if its paragraph is prose."""
    marks = F.regexp_replace(line, _NOT_MARKS, "")
    symbols = F.length(F.translate(marks, "!?", ""))
    shouts = F.length(marks) - symbols
    bars = F.length(F.regexp_replace(marks, r"[^|]+", ""))
    size = F.length(line)
    # Prose may well mention a phrase; only what mostly consists of them is furniture.
    furniture = (size - F.length(F.regexp_replace(line, _BOILERPLATE, ""))) * _FURNITURE_PART >= size
    passes = (
        (symbols * _CHARS_PER_SYMBOL <= size + _CHARS_PER_SYMBOL)
        & (bars * _CHARS_PER_BAR <= size + _CHARS_PER_BAR)
        & (shouts * _CHARS_PER_SHOUT <= size + _CHARS_PER_SHOUT)
        & ((size < _HEADING_CHARS) | prose)
        & ~F.when(line.rlike(_BOILERPLATE), furniture).otherwise(F.lit(False))
    )
    return F.struct(line.alias("line"), symbols.alias("symbols"), passes.alias("passes"))


def judge_documents(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_kept_percent: int = 50) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``quality``: a struct of

    - ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (``#*$%&|<>``),
    - ``n_dup_lines``: lines with a word that equal an earlier line,
    - ``n_repeat_words``: words in runs of three that occur twice or more in the text,
    - ``base_failed``: fewer than ``min_words`` words, or too large a share of repeats,
    - ``kept``: false if ``base_failed`` or if less than ``min_kept_percent`` of the characters
      remain once failing lines are gone,
    - ``text``: the lines that passed.

    A null text has no words and is rejected. Column names of ``docs`` are free, and repeated
    rows are judged alike.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = computed_once(
        docs.select(F.struct("*").alias("row")),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+")).alias("words"),
        F.split(text, "\n").alias("lines"),
    )
    # A run of three words as 33 bits of its hash before its place, so that sorting plain
    # numbers brings runs together that may be equal.
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.shiftleft(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)), 31).bitwiseOR(i.cast("long")),
    )
    sorted_runs = computed_once(words, F.col("words"), _judged_lines(F.col("lines")).alias("lines"), F.sort_array(runs).alias("runs"))

    def same_hash(x: Column, other: Column) -> Column:
        return F.coalesce(F.shiftright(x, 31) == F.shiftright(other, 31), F.lit(False))

    maybe = F.filter("runs", lambda x, i: same_hash(x, F.get("runs", i + 1)) | same_hash(x, F.get("runs", i - 1)))
    places = F.transform(maybe, lambda x: x.bitwiseAND(F.lit((1 << 31) - 1)).cast("int"))
    # Those few are compared by their words.
    spelled = F.sort_array(
        F.transform(places, lambda p: F.struct(F.concat_ws(" ", F.slice("words", p + 1, 3)).alias("run"), p.alias("place")))
    )
    compared = computed_once(sorted_runs, F.col("words"), F.col("lines"), spelled.alias("runs"))
    equal = F.filter(
        "runs",
        lambda x, i: F.coalesce(x["run"] == F.get("runs", i + 1)["run"], F.lit(False))
        | F.coalesce(x["run"] == F.get("runs", i - 1)["run"], F.lit(False)),
    )
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    covered = F.aggregate(
        F.sort_array(F.transform(equal, lambda x: x["place"])),
        start,
        lambda s, p: F.struct(p.alias("last"), (s["covered"] + F.least(F.lit(3), p - s["last"])).alias("covered")),
        lambda s: s["covered"],
    )
    with_words = F.filter(F.transform("lines", lambda x: x["line"]), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    good = F.filter("lines", lambda x: x["passes"])
    counted = computed_once(
        compared,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.aggregate("lines", F.lit(0), lambda n, x: n + x["symbols"]).cast("long").alias("n_symbols"),
        with_words.alias("with_words"),
        covered.cast("long").alias("n_repeat_words"),
        F.array_join(F.transform(good, lambda x: x["line"]), "\n").alias("text"),
    )
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    enough = 100 * F.length("text") >= min_kept_percent * F.length(F.coalesce(F.col("row.text"), F.lit("")))
    return counted.select(
        "row",
        F.struct(
            "n_words",
            "word_chars",
            "n_symbols",
            (F.size("with_words") - F.size(F.array_distinct("with_words"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            base_failed.alias("base_failed"),
            (~base_failed & enough).alias("kept"),
            "text",
        ).alias("quality"),
    )
