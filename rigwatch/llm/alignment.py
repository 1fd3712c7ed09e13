"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Places where both cut split a text into groups;
inside a group, each token of one side is linked with the tokens of the other that
share a byte with it. Most groups hold one token a side with the same bytes. For
those a table by vocabulary id names the partner, so they are counted in one vector
per task. Only links of other groups are shuffled as pairs, and of those only rare
ones need a lookup per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import stored
from rigwatch.llm.token_ids import PieceEncoder, byte_letters, text_slices

#: Every worker knows the counts of pairs that hold at least one in so many links.
FREQUENT_ONE_IN = 100_000
#: Characters of text that a task aligns at a time; each takes some 200 bytes.
_CHARACTERS = 200_000
#: Words that a worker remembers for the second tokenizer; about 40 MB.
CACHED_WORDS = 150_000
#: Distinct pairs that a task counts before it passes them on.
_TASK_PAIRS = 1_000_000
#: A pair is one number: the first side's id times this, plus the second side's.
_SIDE = 1 << 24
_SPACE = "▁"


class SpacedPieces:
    """Token ids of texts by a sentencepiece model, through a cache of words.

    If no token reaches over a space into the next word, words can be encoded on
    their own. Texts with several spaces in a row are encoded whole.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.token_bytes = [
            bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace(_SPACE, " ").encode()
            for i, name in enumerate(names)
        ]
        self.by_word = not any(_SPACE in name.lstrip(_SPACE) for name in names)
        self.words: dict[str, bytes] = {}
        self.altered: set[str] = set()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian numbers; none where they don't spell it out."""
        cut = {i: t.split(" ") for i, t in enumerate(texts) if self.by_word}
        cut = {i: words for i, words in cut.items() if all(words)}
        if len(self.words) > CACHED_WORDS:
            self.words, self.altered = {}, set()
        new = list({w for words in cut.values() for w in words if w not in self.words})
        for word, ids in zip(new, self.library.encode(new, num_threads=1), strict=True):
            self.words[word] = np.array(ids, dtype="<u4").tobytes()
            if not self._spells(ids, word):
                self.altered.add(word)
        out = [b""] * len(texts)
        for i, words in cut.items():
            if self.altered.isdisjoint(words):
                out[i] = b"".join(map(self.words.__getitem__, words))
        whole = [i for i in range(len(texts)) if i not in cut]
        for i, ids in zip(whole, self.library.encode([texts[i] for i in whole], num_threads=1), strict=True):
            if self._spells(ids, texts[i]):
                out[i] = np.array(ids, dtype="<u4").tobytes()
        return out

    def _spells(self, ids: list[int], text: str) -> bool:
        return b"".join(map(self.token_bytes.__getitem__, ids)) == b" " + text.encode()


class Pair:
    """The two tokenizers, and the partner of each token of the first one.

    ``same[a]`` is the second side's token with the bytes of ``a``, or -1.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        self.first, self.second = PieceEncoder(definition, special_as_text=True), SpacedPieces(model)
        letters, vocabulary = byte_letters(), self.first.library.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            known = all(c in letters for c in token)
            self.bytes_a[i] = bytes(letters[c] for c in token) if known else token.encode()
        self.bytes_b = self.second.token_bytes
        self.size_a, self.size_b = (np.fromiter(map(len, t), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Of several tokens with the same bytes, written-out ones come after single bytes.
        partner = {token: i for i, token in enumerate(self.bytes_b)}
        self.same = np.array([partner.get(token, -1) for token in self.bytes_a])
        ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        #: Each id as text before a comma, a bar and a semicolon.
        self.digits = np.array([[f"{i}{mark}" for i in ids] for mark in ",|;"], dtype=object)

    def ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of each text on both sides; none where they don't spell out the text."""
        spaced = [" " + t for t in texts]
        sides = self.first.encode(spaced), self.second.encode(texts)
        found = [[np.frombuffer(ids, dtype="<u4").astype(np.int64) for ids in side] for side in sides]
        for i, (a, b) in enumerate(zip(*found, strict=True)):
            # Cut at its pieces, the first side works on plain bytes and alters nothing.
            altered = not self.first.by_piece and b"".join(map(self.bytes_a.__getitem__, a)) != spaced[i].encode()
            if not texts[i] or not len(b) or altered:
                found[0][i] = found[1][i] = np.zeros(0, dtype=np.int64)
        return found[0], found[1]


def _lists(owner: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> tuple[pa.Array, pa.Array]:
    """For each of ``n`` owners, its distinct values and how often each occurs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(values) != 0)])[: len(owner)])
    times = np.diff(np.append(first, len(owner)))
    offsets = pa.array(np.searchsorted(owner[first], np.arange(n + 1)), pa.int32())
    parts = pa.array(values[first], kind), pa.array(times, pa.int32())
    return tuple(pa.ListArray.from_arrays(offsets, part) for part in parts)


def aligned(texts: list[str], pair: Pair) -> list[pa.Array]:
    """Columns of ``align`` after the id, for a run of texts.

    The texts are handled as one, since both sides cut at the end of each.
    """
    ids_a, ids_b = pair.ids(texts)
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (ids_a, ids_b))
    a, b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = np.cumsum(pair.size_a[a]), np.cumsum(pair.size_b[b])
    cuts_a, cuts_b = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), dtype=bool)
    cuts_a[ends_a], cuts_b[ends_b] = True, True
    ends = np.flatnonzero(cuts_a | cuts_b)
    # Between two neighbouring cuts of either side lies exactly one link.
    link_a, link_b = (np.cumsum(cuts[ends]) - cuts[ends] for cuts in (cuts_a, cuts_b))
    last_a, last_b = np.flatnonzero(cuts_b[ends_a]), np.flatnonzero(cuts_a[ends_b])
    last_link = np.flatnonzero(cuts_a[ends] & cuts_b[ends])
    links = np.diff(last_link, prepend=-1)
    regular = (links == 1) & (pair.same[a[last_a]] == b[last_b]) if len(a) else np.zeros(0, bool)
    of_text = np.repeat(np.arange(len(texts)), n_a)
    owner = of_text[last_a]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    # The written groups: tokens of both sides in turn, each with the mark that follows it.
    closes_a, closes_b = cuts_b[ends_a], cuts_a[ends_b]
    before_a, before_b = (np.concatenate([[0], last + 1]) for last in (last_a, last_b))
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + before_b[np.cumsum(closes_a) - closes_a]] = pair.digits[closes_a.astype(int), a]
    written[np.arange(len(b)) + before_a[np.cumsum(closes_b) - closes_b + 1]] = pair.digits[2 * closes_b, b]
    stops = np.cumsum(n_a + n_b).tolist()
    groups = ["".join(written[x:y].tolist())[:-1] for x, y in zip([0, *stops], stops, strict=False)]
    odd = np.repeat(~regular, links)
    pairs = a[link_a[odd]] * _SIDE + b[link_b[odd]]
    n_links = np.bincount(of_text[link_a], minlength=len(texts)) if len(ends) else np.zeros(len(texts), np.int64)
    counts = [pa.array(np.asarray(c), pa.int64()) for c in (n_a, n_b, np.diff(cuts), n_links)]
    plain = _lists(owner[regular], a[last_a][regular], len(texts), pa.int32())
    return [*counts, pa.array(groups, pa.string()), *plain, *_lists(of_text[link_a[odd]], pairs, len(texts), pa.int64())]


_COLUMNS = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
    "same": "array<int>", "same_times": "array<int>", "pairs": "array<long>", "pairs_times": "array<int>",
}


def tokenizer_pair(shared: dict) -> Pair:
    """The tokenizers in a broadcast dictionary, built once per worker."""
    if "pair" not in shared:
        shared["pair"] = Pair(shared["definition"], shared["model"])
    return shared["pair"]


def align(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text by two tokenizers, in groups that cover the same bytes.

    ``first`` is the path of a byte-level ``tokenizers`` JSON file, ``second`` that
    of a sentencepiece model; both read a space in front of the text, and special
    tokens' strings inside a text as plain text. One row per input row: ``id_col``;
    ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, such as
    ``5,8|7;9|2`` for tokens 5 and 8 against 7, then 9 against 2; and the links for
    ``count_pairs``. A text that is null or empty, or that either tokenizer alters,
    has no tokens. Repeated rows stay. Other columns are left out.
    """
    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        files = {"definition": f.read(), "model": g.read()}
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1).to_pylist(), _CHARACTERS):
                columns = aligned(texts, tokenizer_pair(shared.value))
                yield pa.record_batch([batch.column(0).slice(start, len(texts)), *columns], ["id", *_COLUMNS])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items())
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {schema}")
    return found.withColumnRenamed("id", id_col)


def pair_totals(rows: DataFrame, same: np.ndarray) -> DataFrame:
    """``pair`` and ``n``: how many links of all documents join the two tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = np.zeros(len(same), dtype=np.int64)
        keys = times = np.zeros(0, dtype=np.int64)
        for batch in batches:
            a, n, pairs, m = (c.flatten().to_numpy() for c in batch.columns)
            np.add.at(plain, a, n)
            keys, places = np.unique(np.concatenate([keys, pairs]), return_inverse=True)
            times = np.bincount(places, np.concatenate([times, m]), len(keys)).astype(np.int64)
            if len(keys) > _TASK_PAIRS:
                yield pa.record_batch([pa.array(keys), pa.array(times)], ["pair", "n"])
                keys = times = np.zeros(0, dtype=np.int64)
        used = np.flatnonzero(plain)
        keys = np.concatenate([keys, used * _SIDE + same[used]])
        yield pa.record_batch([pa.array(keys), pa.array(np.concatenate([times, plain[used]]))], ["pair", "n"])

    links = rows.select("same", "same_times", "pairs", "pairs_times").mapInArrow(run, "pair long, n long")
    return links.groupBy("pair").agg(F.sum("n").alias("n"))


def count_pairs(rows: DataFrame, first: str, second: str) -> DataFrame:
    """How common the links of each text are among all texts.

    ``rows`` comes from ``align`` with the same two files; it may have gained or lost
    columns other than the links, and those that it has stay. The links give way to
    ``n_best``, the links whose pair is the most frequent one of their second token
    (ties count), and ``count_sum``, the sum of the pairs' frequencies over the links.
    """
    spark = rows.sparkSession
    with open(first, encoding="utf-8") as f, open(second, "rb") as g:
        same = Pair(f.read(), g.read()).same
    links = ["same", "same_times", "pairs", "pairs_times"]
    kept = [c for c in rows.columns if c not in links]
    rows = stored(rows.select(F.struct(*kept).alias("kept"), *links, F.monotonically_increasing_id().alias("row")))
    totals = stored(pair_totals(rows, same))
    # At most one number per token of the second side.
    best = totals.groupBy((F.col("pair") % _SIDE).alias("b")).agg(F.max("n").alias("most"))
    totals = totals.join(F.broadcast(best), F.col("pair") % _SIDE == F.col("b"))
    totals = totals.select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # Both kinds of known pairs are bounded: by the vocabulary, and by the share of the links.
    partners = spark.createDataFrame([(int(a) * _SIDE + int(b),) for a, b in enumerate(same) if b >= 0], "partner long")
    least = (totals.agg(F.sum("n")).first()[0] or 0) / FREQUENT_ONE_IN
    known = totals.join(F.broadcast(partners), F.col("pair") == F.col("partner"), "left")
    known = known.where(F.col("partner").isNotNull() | (F.col("n") >= least)).select("pair", "n", "best")
    table = known.orderBy("pair").toPandas()
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            rows, total, good = batch.num_rows, 0, 0
            for at in (1, 3):
                sizes = np.diff(batch.column(at).offsets.to_numpy())
                keys, times = (batch.column(at + i).flatten().to_numpy().astype(np.int64) for i in (0, 1))
                keys = keys * _SIDE + same[keys] if at == 1 else keys
                owner = np.repeat(np.arange(rows), sizes)
                place = np.minimum(np.searchsorted(pairs, keys), max(len(pairs) - 1, 0))
                found = pairs[place] == keys if len(pairs) else np.zeros(0, bool)
                hit, place = owner[found], place[found]
                total = total + np.bincount(hit, times[found] * n[place], rows)
                good = good + np.bincount(hit, times[found] * best[place], rows)
            offsets = pa.array(np.searchsorted(owner[~found], np.arange(rows + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (keys, times)]
            sums = [pa.array(x.astype(np.int64)) for x in (good, total)]
            yield pa.record_batch([batch.column(0), *sums, *rare], ["row", "good", "total", "pairs", "times"])

    schema = "row long, good long, total long, pairs array<long>, times array<long>"
    looked_up = stored(rows.select("row", *links).mapInArrow(run, schema))
    rare = looked_up.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "rare")
    rare = rare.join(totals, F.col("rare") == F.col("pair")).select(
        "row", (F.col("times") * F.col("best").cast("long")).alias("good"), (F.col("times") * F.col("n")).alias("total")
    )
    sums = looked_up.select("row", "good", "total").union(rare).groupBy("row")
    sums = sums.agg(F.sum("good").alias("n_best"), F.sum("total").alias("count_sum"))
    return rows.select("row", "kept").join(sums, "row").select("kept.*", "n_best", "count_sum")
