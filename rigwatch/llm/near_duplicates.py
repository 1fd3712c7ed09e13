"""Near-duplicate documents by MinHash bands, confirmed on their whole shingle sets.

1. Each text becomes a set of word shingles. Texts with equal sets are one class.
2. Classes that share a band meet in a bucket. The smallest class of a bucket is
   its pivot, and all classes that met one pivot form its party. Any two classes
   that share a bucket are in a party together, so parties replace pairs.
3. Inside a party, all sets are compared. A large party is dealt out in blocks
   that each hold the pivot; only classes without a link to the pivot then need a
   look at the other blocks.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed
from rigwatch.llm.components import components
from rigwatch.llm.shingles import band_keys, shingle_set

#: Linked sets have this share of their union in common.
SIMILARITY_PERCENT = 85
#: Sets of a party that one task compares at a time, about.
BLOCK = 500
#: Shared shingles that are counted at a time.
_COLUMNS = 4096
#: Classes whose keys are sent to every executor, at some 100 bytes each.
MOST_BROADCAST_CLASSES = 1_000_000


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``n_shingles``, ``same`` (digest of the set) and ``bands`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in batch.column(1):
                hashes = shingle_set(text.as_py() or b"", known)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                bands.append(band_keys(hashes) if len(hashes) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
            columns.append(pa.array(bands, pa.list_(pa.int64())))
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_shingles", "same", "bands"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_shingles long, same binary, bands array<bigint>")


def parties(documents: DataFrame) -> DataFrame:
    """``pivot`` and ``member``, for classes that share a bucket. A pivot is a
    member of its own party."""
    classes = documents.where("n_shingles > 0").dropDuplicates(["same"])
    met = classes.select(F.col("same").alias("member"), F.explode("bands").alias("band"))
    pivots = met.groupBy(F.col("band").alias("shared")).agg(
        F.min("member").alias("pivot"), F.max("member").alias("other")
    )
    pivots = pivots.where("pivot < other").select("shared", "pivot")
    return met.join(pivots, F.col("band") == F.col("shared")).select("pivot", "member").distinct()


def sets_of(docs: DataFrame, documents: DataFrame, members: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Shingle sets of the classes in ``members``: ``member`` and ``hashes``."""
    wanted = documents.join(members, F.col("same") == F.col("member"), "left_semi")
    wanted = checkpointed(wanted.groupBy("same").agg(F.min(F.struct("id")).alias("of")).select("of.id", "same"))
    # Short keys fit on every executor, which spares moving the texts.
    side = F.broadcast(wanted) if wanted.count() <= MOST_BROADCAST_CLASSES else wanted
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
    texts = rows.join(side, F.col("_id").eqNullSafe(F.col("id"))).select("same", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            members, found = [], []
            for same, text in zip(batch.column(0), batch.column(1), strict=True):
                hashes = shingle_set(text.as_py() or b"", known).tobytes()
                # Rows that share an id may have other texts.
                if hashlib.blake2b(hashes, digest_size=16).digest() == same.as_py():
                    members.append(same.as_py())
                    found.append(hashes)
            yield pa.record_batch([pa.array(members, pa.binary()), pa.array(found, pa.binary())], ["member", "hashes"])

    return texts.mapInArrow(run, "member binary, hashes binary").dropDuplicates(["member"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of sets that are similar enough.

    Only shingles in two sets or more count towards what sets share, so they are
    the columns of the matrix product.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    order = np.repeat(np.arange(n), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(seen > 1) - 1
    often = seen[column] > 1
    order, column = order[often], renumbered[column[often]]
    by_column = np.argsort(column, kind="stable")
    order, column = order[by_column], column[by_column]
    shared = np.zeros((n, n), dtype=np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((n, int(column[b - 1]) - first + 1), dtype=np.float32)
        holds[order[a:b], column[a:b] - first] = 1
        shared += holds @ holds.T
    union = sizes[:, None] + sizes[None, :] - shared
    return 100 * shared >= percent * union


def forest(close: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row of its component."""
    root = np.full(len(close), -1)
    for i in range(len(close)):
        if root[i] < 0:
            reached = np.zeros(len(close), dtype=bool)
            new = reached.copy()
            new[i] = True
            while new.any():
                reached |= new
                new = close[new].any(axis=0) & ~reached
            root[reached] = i
    return root


def by_party(run: Callable[[list[bytes], list[np.ndarray]], Iterator[tuple]], schema: pa.Schema):
    """A function for ``mapInArrow`` that calls ``run`` with the members and sets
    of each party. Rows are sorted by ``party``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
        party, members, sets = None, [], []
        for batch in batches:
            for key, member, hashes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != party and members:
                    yield members, sets
                    members, sets = [], []
                party = key
                members.append(member)
                sets.append(np.frombuffer(hashes, dtype=np.uint64))
        if members:
            yield members, sets

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for members, sets in parts(batches):
            rows += run(members, sets)
            if len(rows) > 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                rows = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return apply


def confirmed_links(met: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Links between similar members of a party, enough to connect all that are
    connected: ``a`` and ``b``."""
    sizes = met.groupBy("pivot").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / block).cast("int")
    dealt = met.join(sizes.select(F.col("pivot").alias("of"), blocks.alias("blocks")), F.col("pivot") == F.col("of"))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = dealt.withColumn("block", F.when(F.col("member") == F.col("pivot"), everywhere).otherwise(F.array(own)))
    dealt = dealt.select("pivot", "member", "blocks", F.explode("block").alias("block"))

    def compare(rows: DataFrame, key: list[str], schema: str, run) -> DataFrame:
        party = F.struct(*key)
        held = rows.select(party.alias("party"), "member").join(sets, "member")
        held = held.select(F.to_json("party").alias("party"), "member", "hashes")
        held = held.repartition("party").sortWithinPartitions("party", "member")
        arrow = pa.schema([tuple([f.split()[0], pa.bool_() if "bool" in f else pa.binary()]) for f in schema.split(", ")])
        return held.mapInArrow(by_party(run, arrow), schema)

    def inside(members: list[bytes], found: list[np.ndarray]) -> Iterator[tuple]:
        # Members come in order, so the pivot is the first.
        for i, root in enumerate(forest(linked(found, percent))):
            yield members[i], members[root], members[0], root > 0

    links = checkpointed(
        compare(dealt, ["pivot", "block"], "a binary, b binary, pivot binary, apart boolean", inside)
    )
    near = links.where("a <> b").select("a", "b")
    large = dealt.where("blocks > 1")
    apart = links.where("apart").select(F.col("pivot").alias("p"), F.col("a").alias("m"))
    same = (F.col("pivot") == F.col("p")) & (F.col("member") == F.col("m"))
    loose = checkpointed(large.join(apart, same, "left_semi"))
    if not loose.take(1):
        return near
    # Blocks of members that the pivot doesn't connect, against every block.
    groups = loose.select("pivot", F.col("block").alias("loose")).distinct()
    visits = loose.select("pivot", "member", F.col("block").alias("loose"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    hosts = large.where("member <> pivot").join(groups, "pivot").select("pivot", "member", "loose", "block")
    meetings = visits.union(hosts).where("loose <> block").distinct()

    def across(members: list[bytes], found: list[np.ndarray]) -> Iterator[tuple]:
        for i, root in enumerate(forest(linked(found, percent))):
            if i != root:
                yield members[i], members[root]

    return near.union(compare(meetings, ["pivot", "loose", "block"], "a binary, b binary", across))


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    block: int = BLOCK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents connected by links between similar texts.

    One row per input row: ``id_col``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id of its group) and ``kept`` (whether that is its
    own). Texts without words, null ones too, are linked with nothing. Rows that
    repeat an id and text have equal results. Other columns are left out.
    """
    documents = checkpointed(signatures(docs, id_col, text_col))
    met = checkpointed(parties(documents))
    sets = checkpointed(sets_of(docs, documents, met.select("member").distinct(), id_col, text_col))
    roots = checkpointed(components(confirmed_links(met, sets, percent, block)))
    joined = documents.drop("bands").join(roots, F.col("same") == F.col("node"), "left")
    joined = joined.select("id", "n_shingles", F.coalesce("root", "same").alias("root"))
    groups = joined.where("n_shingles > 0").groupBy(F.col("root").alias("group"))
    groups = groups.agg(F.min("id").alias("smallest"))
    linked_rows = (F.col("root") == F.col("group")) & (F.col("n_shingles") > 0)
    component = F.coalesce("smallest", "id")
    return joined.join(groups, linked_rows, "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay: of each group, the one with the smallest id.

    Rows that repeat an id and text are one document; different texts that share an
    id are documents of their own. Rows without an id all stay.
    """
    digest = F.unhex(F.substring(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256), 1, 32))
    key = F.struct(F.col(id_col).alias("id"), digest.alias("text"))
    # The caller's columns stay in one, so that no name can clash.
    rows = docs.where(F.col(id_col).isNotNull())
    rows = rows.select(F.struct("*").alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    without_id = docs.where(F.col(id_col).isNull())
    kept = find_near_duplicates(rows, id_col="key", text_col="text", **options)
    kept = kept.where("kept").select(F.col("key").alias("kept_key")).distinct()
    stay = rows.join(kept, F.col("key") == F.col("kept_key"), "left_semi").dropDuplicates(["key"])
    return stay.select("row.*").union(without_id)
