"""Token counts of whole texts.

A table of the most frequent pieces between spaces, with their numbers of
tokens, goes to every worker. Pieces that it lacks are encoded once by each
worker, which remembers them. No piece of the documents is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.token_ids import PieceEncoder, encoder, text_slices

#: Size of the frequent-piece table: pieces sent to workers, about 3 MB.
FREQUENT_PIECES = 50_000
#: One document in so many is read to find frequent pieces. The table only
#: saves work: the counts are the same whatever it holds.
SAMPLE_ONE_IN = 100
#: Most frequent pieces that one task of the sample reports.
TASK_PIECES = 5_000


def frequent_pieces(docs: DataFrame, id_col: str, text_col: str) -> list[str]:
    """The pieces seen most often in a sample of the documents, without edge white space."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((text or "").split(" ")[1:])
        top = [(p, n) for p, n in seen.most_common(TASK_PIECES) if p and p == p.strip()]
        yield pa.record_batch(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
            ["piece", "n"],
        )

    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(SAMPLE_ONE_IN)) == 0)
    counts = sample.select(text_col).mapInArrow(count, "piece string, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece")
    return [r.piece for r in top.limit(FREQUENT_PIECES).collect()]


def count_tokens(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text: ``id_col``, ``n_bytes``, ``n_tokens``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a sentencepiece
    model, read here and sent to the workers. No begin, end or other special
    tokens are added; texts are neither cut nor padded. One row per input row:
    a null or empty text has 0 bytes and 0 tokens, repeated rows stay, and
    other columns are left out.
    """
    with open(tokenizer, "rb") as f:
        model = f.read()
    spark = docs.sparkSession
    if tokenizer.endswith(".model"):
        return _count_sentencepiece(docs, model, id_col, text_col)
    definition = model.decode()
    enc = PieceEncoder(definition)
    table: dict[str, int] = {}
    if enc.by_piece:
        frequent = frequent_pieces(docs, id_col, text_col)
        lengths = enc.encode_pieces([" " + p for p in frequent])
        table = {p: len(ids) // 4 for p, ids in zip(frequent, lengths, strict=True)}
    shared = spark.sparkContext.broadcast({"definition": definition, "frequent": table})

    def count(texts: list[str]) -> list[int]:
        worker, frequent = encoder(shared.value), shared.value["frequent"]
        cut = {i: t.split(" ") for i, t in enumerate(texts) if worker.can_cut(t)}
        totals, rare = {}, {}
        for i, pieces in cut.items():
            known = list(map(frequent.get, pieces[1:], repeat(0)))
            totals[i] = sum(known)
            rare[i] = [pieces[0], *(p for p, n in zip(pieces[1:], known, strict=True) if not n)]
        worker.learn(list(rare.values()))
        whole = [i for i in range(len(texts)) if i not in cut]
        for i, missed in rare.items():
            # Frequent pieces have no white space at their edges, so only the others can join.
            if not worker.open_start.isdisjoint(missed) and worker.joins(cut[i]):
                whole.append(i)
            else:
                ids = len(worker.heads[missed[0]])
                totals[i] += (ids + sum(map(len, map(worker.pieces.__getitem__, missed[1:])))) // 4
        for i, ids in zip(whole, worker.direct([texts[i] for i in whole]), strict=True):
            totals[i] = len(ids) // 4
        return [totals[i] for i in range(len(texts))]

    return _counted(docs, count, id_col, text_col)


def _count_sentencepiece(docs: DataFrame, model: bytes, id_col: str, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(texts: list[str]) -> list[int]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=shared.value)
        return [len(ids) for ids in processor.encode(texts, num_threads=1)]

    return _counted(docs, count, id_col, text_col)


def _counted(docs: DataFrame, count, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: list[int] = []
            for _, texts in text_slices(batch.column(2).to_pylist()):
                totals += count(texts)
            columns = [batch.column(0), batch.column(1), pa.array(totals, pa.int64())]
            yield pa.record_batch(columns, ["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("n_bytes"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
