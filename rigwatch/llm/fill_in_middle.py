"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut at two random places into prefix, middle and suffix, and the middle
moves to the end. Cuts fall between units: a run of the letters A-Z, or any other
single character. The places where a text may be cut form a compressed set, so
the offset after the k-th unit is found without listing the units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.token_ids import text_slices

#: Marks in front of the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Share of texts that are rearranged, and of those with the suffix first.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Offsets that one container covers.
SPAN = 1 << 16


class CutPlaces:
    """An ascending set of offsets that answers "which is the k-th?".

    Each stretch of ``SPAN`` offsets is held in the smallest of three forms: the
    offsets themselves, a bitmap, or the first and last offset of each run.
    ``before`` counts the offsets ahead of each stretch, so a search among the
    stretches and one inside a single stretch find any offset.
    """

    def __init__(self, text: str) -> None:
        self.stretches = [self._packed(marks) for marks in self._marks(text)]
        self.before = np.cumsum([0] + [n for n, _, _ in self.stretches])

    @staticmethod
    def _marks(text: str) -> Iterator[np.ndarray]:
        """For each stretch, whether the text may be cut in front of a character."""
        for start in range(0, len(text) + 1, SPAN):
            part = text[max(start - 1, 0) : start + SPAN].encode("utf-32-le")
            letter = ((np.frombuffer(part, dtype="<u4") | 32) - 97) < 26
            edges = [np.zeros(int(start == 0), bool), letter, np.zeros(int(start + SPAN > len(text)), bool)]
            letter = np.concatenate(edges)
            yield ~(letter[:-1] & letter[1:])

    @staticmethod
    def _packed(marks: np.ndarray) -> tuple[int, str, np.ndarray]:
        n = int(np.count_nonzero(marks))
        ends = np.flatnonzero(np.diff(marks, prepend=False, append=False))
        sizes = {"runs": 2 * len(ends), "offsets": 2 * n, "bitmap": (len(marks) + 7) // 8}
        form = min(sizes, key=sizes.get)
        if form == "runs":
            return n, form, (ends.reshape(-1, 2) - [0, 1]).astype(np.uint16)
        if form == "offsets":
            return n, form, np.flatnonzero(marks).astype(np.uint16)
        return n, form, np.packbits(marks, bitorder="little")

    def __len__(self) -> int:
        return int(self.before[-1])

    def __getitem__(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        _, form, held = self.stretches[at]
        k -= int(self.before[at])
        if form == "offsets":
            place = held[k]
        elif form == "runs":
            first, last = held.astype(np.int64).T
            upto = np.cumsum(last - first + 1)
            run = int(np.searchsorted(upto, k, side="right"))
            place = last[run] + 1 - (upto[run] - k)
        else:
            upto = np.cumsum(np.bitwise_count(held), dtype=np.int64)
            byte = int(np.searchsorted(upto, k, side="right"))
            bits = np.flatnonzero(np.unpackbits(held[byte], bitorder="little"))
            place = 8 * byte + bits[k - (int(upto[byte - 1]) if byte else 0)]
        return at * SPAN + int(place)


def rearranged(text: str, draws: list[int]) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form, characters of prefix and middle, and the new text.

    Of the four ``draws``, two choose the cuts, the third whether the text is
    rearranged at all, the last which part comes first.
    """
    places = CutPlaces(text)
    n = len(places) - 1
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= REARRANGED_PERCENT:
        return n, "plain", None, None, text
    a, b = (places[k] for k in sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < SUFFIX_FIRST_PERCENT:
        return n, "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return n, "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def rearrange(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document once, most of them rearranged for filling in the middle.

    Columns: ``id_col``; ``n``, the units of the text; ``form``, which is "psm"
    (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain" (as it was);
    ``prefix_chars`` and ``middle_chars``, null for plain texts; ``output``, the new
    text. Choices depend on ``seed`` and the id alone, so reruns agree and repeated
    rows have equal results; all rows without an id share one choice. A null text
    counts as empty. Empty texts and those that hold one of the marks stay plain.
    Other columns are left out.
    """
    schema = "id {}, n long, form string, prefix_chars long, middle_chars long, output string"
    arrow = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch.column(1).to_pylist()
            for start, texts in text_slices(batch.column(2).to_pylist()):
                rows = [rearranged(t, d) for t, d in zip(texts, draws[start:], strict=False)]
                made = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), arrow, strict=True)]
                names = ["id", "n", "form", "prefix_chars", "middle_chars", "output"]
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), *made], names)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    digest = F.sha2(key, 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    rows = docs.select(F.col(id_col).alias("id"), F.array(*draws).alias("draws"), F.col(text_col).alias("text"))
    made = rows.mapInArrow(run, schema.format(rows.schema["id"].dataType.simpleString()))
    return made.withColumnRenamed("id", id_col)


def restored(output: Column, form: Column) -> Column:
    """The text as it was, from the columns ``output`` and ``form``."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix, suffix = F.when(form == "psm", part[1]).otherwise(part[2]), F.when(form == "psm", part[2]).otherwise(part[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, part[3], suffix))
