"""Find credentials in text, in Spark SQL functions only.

Three patterns find secrets of known form. Besides, any long run of letters and digits is
slid over by a window, and the run is reported where the characters of a window are as evenly
mixed as those of random keys: by the window's Shannon entropy, against a limit for the run's
class of characters. Known harmless runs are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcart.llm.shared import computed_once

#: Kinds of secrets by pattern, with the least length of the last group or the whole match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),  # a match is the whole run, so its least length can stand here
}
#: Classes of mixed runs: the pattern of a run, what it must hold, and the least entropy in bits
#: of a window of 24 characters. Only base64 has signs inside; for the others they end a run, so
#: that a key is found behind ``id=`` or in a path. Its runs also need a stretch without signs that
#: mixes all kinds of letters, as urls, paths, hyphenated words and UUIDs have none. The fewer characters a class has, the lower
#: the entropy of its random keys.
CLASSES = {
    "hexadecimal": (r"(?<![A-Za-z0-9])[0-9a-fA-F]{24,}+(?![A-Za-z0-9])", r"^(?=.*[0-9])(?=.*[a-fA-F])", 3.0),
    "capitals": (r"(?<![A-Za-z0-9])[A-Z0-9]{24,}+(?![A-Za-z0-9])", r"^(?=.*[0-9])(?=.*[A-Z])", 3.5),
    "lower case": (r"(?<![A-Za-z0-9])[a-z0-9]{24,}+(?![A-Za-z0-9])", r"^(?=.*[0-9])(?=.*[a-z])", 3.6),
    "base64": (
        r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{24,}+",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z+]*[0-9])(?=[A-Z0-9+]*[a-z])(?=[a-z0-9+]*[A-Z])[A-Za-z0-9+]{12,}",
        3.9,
    ),
}
WINDOW = 24
#: Runs that look random but are not secret: identifiers in UUID form, and alphabets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefghijkl|0123456789abcdef",
)
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Start, end and string of every match, left to right without overlap."""
    # What lies between the matches gives their places: the pattern also splits the text.
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,kind:string,end:int,found:string>>")

    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), s["spans"]).otherwise(F.concat(s["spans"], F.array(span))).alias("spans"))

    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none)


def _hot_part(run: Column, limit: float) -> Column:
    """First and last place in ``run`` of windows whose entropy reaches ``limit`` (or nulls).

    The state of the slide is how often each character is in the window, and the sum of
    c * log2(c) over these counts c; a step changes two counts and their two terms.
    """

    def term(c: Column) -> Column:
        return F.when(c > 0, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(F.lit(0.0))

    def step(letters: Column, s: Column, i: Column) -> Column:
        enters = F.get(letters, i)
        leaves = F.when(i >= WINDOW, F.get(letters, i - WINDOW)).otherwise(F.lit(0))
        more, less = F.get(s["counts"], enters), F.get(s["counts"], leaves)
        total = F.when(enters == leaves, s["sum"]).otherwise(
            s["sum"] + term(more + 1) - term(more) + F.when(leaves > 0, term(less - 1) - term(less)).otherwise(F.lit(0.0))
        )
        counts = F.transform(s["counts"], lambda c, n: c + (n == enters).cast("int") - ((n == leaves) & (leaves > 0)).cast("int"))
        hot = (i >= WINDOW - 1) & (F.log2(F.lit(WINDOW)) - total / WINDOW >= limit)
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            F.when(hot, F.coalesce(s["first"], i + 1 - WINDOW)).otherwise(s["first"]).alias("first"),
            F.when(hot, i + 1).otherwise(s["last"]).alias("last"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(_LETTERS) + 1).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    def slide(letters: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(letters) - 1)
        return F.aggregate(places, start, lambda s, i: step(letters, s, i), lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    # The run as numbers of letters, made once and then read by place.
    letters = F.transform(F.regexp_extract_all(run, F.lit("."), F.lit(0)), lambda x: F.instr(F.lit(_LETTERS), x))
    return F.transform(F.array(letters), slide)[0]


def _mixed_spans(text: Column) -> Column:
    """Spans of kind ``entropy``: the parts of long runs that are mixed like random keys."""
    allowed = "|".join(f"(?:{p})" for p in ALLOWED)

    def of_class(pattern: str, holds: str, limit: float) -> Column:
        runs = F.filter(_spans(text, pattern, "entropy"), lambda x: x["found"].rlike(holds) & ~x["found"].rlike(allowed))
        parts = F.transform(runs, lambda x: F.struct(x["start"].alias("start"), _hot_part(x["found"], limit).alias("hot")))
        return F.transform(
            F.filter(parts, lambda x: x["hot"]["first"].isNotNull()),
            lambda x: F.struct(
                (x["start"] + x["hot"]["first"]).alias("start"), F.lit("entropy").alias("kind"), (x["start"] + x["hot"]["last"]).alias("end")
            ),
        )

    return _joined(F.concat(*(of_class(*c) for c in CLASSES.values())))


def _joined(spans: Column) -> Column:
    """Spans of one kind with overlapping ones made one."""

    def step(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), x["kind"].alias("kind"), F.greatest(last["end"], x["end"]).alias("end"))
        overlap = F.coalesce(x["start"] < last["end"], F.lit(False))
        return F.when(overlap, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(x)))

    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    return F.aggregate(F.sort_array(spans), none, step)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``secrets``: an array of structs
    ``start``, ``kind`` and ``end`` (in characters, the end exclusive) for each kind of
    ``PATTERNS``, and ``entropy`` for runs that no pattern has to know.

    Spans of different kinds may overlap. Null and empty texts have none.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))

    def long_enough(kind: str) -> Column:
        pattern, least = PATTERNS[kind]
        return F.transform(
            F.filter(_spans(text, pattern, kind), lambda x: F.length(F.regexp_extract(x["found"], pattern, 1)) >= least),
            lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")),
        )

    found = F.concat(*map(long_enough, PATTERNS), _mixed_spans(text))
    return computed_once(docs.select(F.struct("*").alias("row")), found.alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then in the order of the kinds."""
    order = {kind: n for n, kind in enumerate([*PATTERNS, "entropy"])}

    def rank(kind: Column) -> Column:
        return reduce(lambda rest, k: F.when(kind == k, F.lit(order[k])).otherwise(rest), order, F.lit(len(order)))

    ranked = F.transform(spans, lambda x: F.struct(x["start"].alias("start"), rank(x["kind"]).alias("rank"), x["kind"].alias("kind"), x["end"].alias("end")))
    return F.array_join(F.transform(F.sort_array(ranked), lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def mask_secrets(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """``text`` with every found part, overlaps joined, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        fresh = x["start"] >= s["at"]
        return F.struct(
            F.when(fresh, F.concat(s["out"], gap, F.lit(mark))).otherwise(s["out"]).alias("out"),
            F.greatest(x["end"], s["at"]).alias("at"),
        )

    masked = F.aggregate(F.sort_array(secrets), start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)
