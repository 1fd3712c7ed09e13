"""Credentials in documents: known patterns, and strings too random for text.

Candidate strings are judged by the Shannon entropy of a window that slides over
them. The window's character counts are carried along: each step updates them
for the character that leaves and the one that enters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.text import let

#: Known kinds: pattern, group whose length counts, least length. Order matters
#: for spans that start together.
PATTERNS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
#: What a text must contain for the pattern above to have a match long enough.
_HINTS = {"assign": PATTERNS["assign"][0], "access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}

WINDOW = 20
#: Bits per character that a window must reach, for strings of hexadecimal
#: digits, for others without both cases of letters, and for the rest. The fewer
#: characters a class has, the more of them repeat in a random window.
HEX_BITS, ONE_CASE_BITS, OTHER_BITS = 3.0, 3.5, 3.8
_CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Part of a path: a word in one case or capitalised, a number, or a word with a
#: number after it. Random strings mix cases and digits.
_PART = r"([A-Z]?[a-z]{1,12}|[A-Z]{1,12})?[0-9]{0,12}"
#: Strings that are no secrets: without digits or without letters, placeholders,
#: alphabets, UUIDs, and paths of words.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$|(?i:example|placeholder|your[_-]|xxxx|0123456789|abcdefgh"
    r"|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$)"
    rf"|^/?{_PART}([/_-]{_PART})+$"
)

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def spans(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Places of the leftmost matches that don't overlap, without those whose
    ``group`` is shorter than ``least``.

    The text between matches gives the places: a match starts where the gaps and
    matches before it end.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    each = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), parts.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")
        )
        found = F.when(F.length(x["part"]) >= least, F.array_append(acc["found"], span))
        return F.struct(end.alias("at"), found.otherwise(acc["found"]).alias("found"))

    return F.aggregate(each, start, step, lambda acc: acc["found"])


def is_random(candidate: Column) -> Column:
    """Whether some window of the string has the entropy of its character class."""

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))

    def lowest(chars: Column, symbols: Column) -> Column:
        # The entropy of a window is log2(width) - sum(n * log2(n)) / width over
        # its characters' counts n, so the lowest sum decides.
        def state(counts: Column, total: Column, least: Column) -> Column:
            return F.struct(counts.alias("counts"), total.alias("total"), least.alias("lowest"))

        window = F.slice(chars, 1, WINDOW)
        first = F.transform(symbols, lambda s: F.size(F.filter(window, lambda c: c == s)))

        def begin(counts: Column) -> Column:
            total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + weight(n))
            return let(total, lambda t: state(counts, t, t))

        def slide(acc: Column, step: Column) -> Column:
            # Places of the two characters in the counts.
            leaves, enters = step["leaves"], step["enters"]
            less, more = F.element_at(acc["counts"], leaves), F.element_at(acc["counts"], enters)
            change = weight(less - 1) - weight(less) + weight(more + 1) - weight(more)
            total = acc["total"] + F.when(leaves == enters, F.lit(0.0)).otherwise(change)
            counts = F.transform(
                acc["counts"], lambda n, k: n - (k + 1 == leaves).cast("int") + (k + 1 == enters).cast("int")
            )
            return let(total, lambda t: state(counts, t, F.least(acc["lowest"], t)))

        def steps(places: Column) -> Column:
            entering = F.slice(places, F.lit(WINDOW + 1), F.size(places))
            leaving = F.slice(places, F.lit(1), F.size(places) - WINDOW)
            return F.arrays_zip(leaving.alias("leaves"), entering.alias("enters"))

        places = F.transform(chars, lambda c: F.array_position(symbols, c).cast("int"))
        return F.aggregate(let(places, steps), let(first, begin), slide, lambda acc: acc["lowest"])

    def judge(chars: Column) -> Column:
        total = let(F.array_distinct(chars), lambda symbols: lowest(chars, symbols))
        bits = F.lit(math.log2(WINDOW)) - total / WINDOW
        only_hex = ~F.exists(chars, lambda c: ~c.rlike("[0-9a-fA-F]"))
        one_case = ~candidate.rlike("[a-z]") | ~candidate.rlike("[A-Z]")
        limit = F.when(only_hex, F.lit(HEX_BITS)).when(one_case, F.lit(ONE_CASE_BITS))
        return bits >= limit.otherwise(F.lit(OTHER_BITS))

    return ~candidate.rlike(ALLOWED) & let(F.split(candidate, ""), judge)


def remainders(span: Column, known: Column) -> Column:
    """What is left of a string outside the ``known`` spans, which come in order:
    the pieces that are long enough for a window."""

    def cut(inside: Column) -> Column:
        ends = F.transform(inside, lambda b: b["end"])
        # Known spans may overlap each other, so a gap starts behind all before it.
        starts = F.transform(ends, lambda e, i: F.array_max(F.slice(ends, F.lit(1), i + 1)))
        gaps = F.arrays_zip(
            F.concat(F.array(span["start"]), starts).alias("start"),
            F.concat(F.transform(inside, lambda b: b["start"]), F.array(span["end"])).alias("end"),
        )
        long = F.filter(gaps, lambda g: g["end"] - g["start"] >= WINDOW)
        return F.transform(long, lambda g: F.struct(g["start"].alias("start"), span["rank"], span["kind"], g["end"].alias("end")))

    inside = F.filter(known, lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
    return F.when(F.size(inside) == 0, F.array(span)).otherwise(let(inside, cut))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in every whole text.

    One row per input row: ``id_col``, ``base`` and ``random``, arrays of spans with
    ``start``, ``end`` (code points, end exclusive) and ``kind``, in order. ``random``
    holds high-entropy strings outside the spans of ``base``. Null and empty texts
    have no spans. Repeated rows stay; other columns are left out.
    """
    none = F.array().cast(_SPAN)
    text = F.col("_text")
    found = [
        F.when(text.rlike(_HINTS[kind]), spans(text, pattern, group, least, rank, kind)).otherwise(none)
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    ]
    strings = F.when(text.rlike(_CANDIDATE), spans(text, _CANDIDATE, 0, WINDOW, len(PATTERNS), "entropy"))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("base", F.sort_array(F.concat(*found)))
    rows = rows.withColumn("_strings", strings.otherwise(none))

    rows = rows.withColumn("_strings", F.flatten(F.transform("_strings", lambda s: remainders(s, F.col("base")))))

    def random(span: Column) -> Column:
        return is_random(F.substring(text, span["start"] + 1, span["end"] - span["start"]))

    return rows.withColumn("random", F.filter("_strings", random)).select(id_col, "base", "random")


def span_list(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    parts = F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")
