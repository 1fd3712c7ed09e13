"""Quality rules on whole texts, in an order that rejects early and cheaply.

Rules differ in cost by a factor of ten or more. A sample tells what each one
costs and how many documents it rejects; the rules then run by rejections per
cost, and a document that fails one isn't put through the rest.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.text import GAP, let

LEAST_WORDS = 20
#: Words per repeated passage, and the share of words in such passages that a text may have.
WINDOW = 8
MOST_REPEATED = 0.3
#: Symbols like # or | per word.
MOST_SYMBOLS = 0.1
#: Share of the lines with a word that equal an earlier one.
MOST_DUPLICATE_LINES = 0.5
#: Share of words that equal the word before.
MOST_STUTTER = 0.2
#: Documents that the sample holds, about.
SAMPLE_DOCUMENTS = 500

_SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, GAP)).otherwise(F.array().cast("array<string>"))


def lines_of(text: Column) -> Column:
    """Lines with a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")


def repeats_in(lines: Column) -> Column:
    """Lines that equal an earlier one."""
    return F.size(lines) - F.size(F.array_distinct(lines))


def repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once.

    Windows are compared by 64-bit hashes, made by doubling: hashes of one word,
    then of two, four and eight.
    """

    def doubled(hashes: Column, width: int) -> Column:
        def pair(all_: Column) -> Column:
            later = F.slice(all_, F.lit(width + 1), F.greatest(F.size(all_) - width, F.lit(0)))
            return F.zip_with(all_, later, lambda a, b: F.xxhash64(a, b))

        return let(hashes, pair)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for width in (1, 2, 4):
        hashes = doubled(hashes, width)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(by_hash: Column) -> Column:
            def twin(x: Column, k: Column) -> Column:
                before = F.get(by_hash, k - 1)["h"].eqNullSafe(x["h"])
                return before | F.get(by_hash, k + 1)["h"].eqNullSafe(x["h"])

            return F.sort_array(F.filter(by_hash, twin)["i"])

        def total(found: Column) -> Column:
            later = F.slice(found, F.lit(2), F.size(found))
            new = F.zip_with(
                found, later, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))
            )
            return F.aggregate(new, F.lit(0), lambda sum_, n: sum_ + n)

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(let(placed, starts), total)).otherwise(F.lit(0))

    full = let(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(let(full, covered))


def stutters(words: Column) -> Column:
    """Words that equal the word before them."""
    later = F.slice(words, F.lit(2), F.size(words))
    same = F.zip_with(words, later, lambda a, b: a.eqNullSafe(b).cast("int"))
    return F.aggregate(same, F.lit(0), lambda sum_, n: sum_ + n)


def rules(text: Column, words: Column) -> dict[str, Column]:
    """Conditions under which a document is rejected."""
    n = F.size(words)
    return {
        "few_words": n < LEAST_WORDS,
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")) > MOST_SYMBOLS * n,
        "stutter": stutters(words) > MOST_STUTTER * n,
        "duplicate_lines": let(
            lines_of(text), lambda lines: repeats_in(lines) > MOST_DUPLICATE_LINES * F.size(lines)
        ),
        "repeated_words": 100 * repeated_words(words).cast("long") > round(100 * MOST_REPEATED) * n,
    }


def with_words(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds ``_text`` (null as empty) and ``_words``."""
    return docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit(""))).withColumn(
        "_words", words_of(F.col("_text"))
    )


def rule_order(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Rule names by documents rejected per second, measured on a sample.

    The order changes the work, never the verdicts.
    """
    one_in = max(1, docs.count() // SAMPLE_DOCUMENTS)
    chosen = F.pmod(F.xxhash64(id_col), F.lit(one_in)) == 0
    sample = with_words(docs.where(chosen).select(text_col), text_col).select("_text", "_words").cache()
    sample.count()
    began = time.perf_counter()
    sample.agg(F.count_if(F.col("_text").isNull())).first()
    idle = time.perf_counter() - began  # what any job takes
    worth = {}
    for name, rule in rules(F.col("_text"), F.col("_words")).items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        worth[name] = rejected / max(time.perf_counter() - began - idle, 0.001)
    sample.unpersist()
    return sorted(worth, key=worth.get, reverse=True)


def verdict(order: list[str], text: Column, words: Column) -> Column:
    """True if no rule rejects; a rule runs only on what the earlier ones keep."""
    failed = rules(text, words)
    kept = F.when(failed[order[0]], F.lit(False))
    for name in order[1:]:
        kept = kept.when(failed[name], F.lit(False))
    return kept.otherwise(F.lit(True))


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures and verdict for every document.

    One row per input row: ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few words, or too many
    in repeated passages) and ``kept``. Null and empty texts have no words and
    fail. Repeated rows stay; other columns are left out.
    """
    text, words = F.col("_text"), F.col("_words")
    other = [r for r in rule_order(docs, id_col, text_col) if r not in ("few_words", "repeated_words")]
    measured = with_words(docs.select(id_col, text_col), text_col).select(
        F.col(id_col),
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines_of(text), repeats_in).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        verdict(other, text, words).alias("_kept"),
    )
    n = F.col("n_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * n)
    return measured.withColumn("base_failed", failed).select(
        *measured.columns[:-1], "base_failed", (~F.col("base_failed") & F.col("_kept")).alias("kept")
    )


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass every rule."""
    order = rule_order(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Each text is cut into words once, however many rules read them.
    return docs.where(let(words_of(text), lambda words: verdict(order, text, words)))
