"""Web archives (WARC 1.1) of crawled pages: writing, and reading in parallel.

An archive is read in byte ranges that know nothing of each other, so a reader
meets the start mark of a record wherever the bytes have it, inside payloads
too. Each mark gives a candidate record and, by its length field, the offset of
its successor. Only candidates on the chain that begins at the file's start are
records; pointer jumping finds them in a few joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed
from rigwatch.llm.text import let

MARK = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload groups that are sent to every executor, at 100 bytes each.
MOST_BROADCAST_GROUPS = 500_000

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, from the hexadecimal digest five digits at a time."""

    def encode(digest: Column) -> Column:
        parts = [
            F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)
        ]
        return F.translate(F.concat(*parts), _CONV32, _BASE32)

    return let(F.sha1(payload), encode)


def with_first_page(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``first``: the smallest id among pages with the same payload, if that
    is another page and the payload has ``least_bytes`` or more."""
    key = F.sha2("payload", 256)
    large = pages.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull())
    groups = checkpointed(
        large.groupBy(key.alias("same"))
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("same", "first")
    )
    # Few groups fit on every executor, which spares moving the payloads.
    side = F.broadcast(groups) if groups.count() <= MOST_BROADCAST_GROUPS else groups
    first = F.when(F.col("first") < F.col("id"), F.col("first"))
    return pages.join(side, key == F.col("same"), "left").withColumn("first", first).drop("same")


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to new archive files in the folder ``path``.

    A null page is an empty payload. Of pages with equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest id is a response and the others
    revisit it, without the payload. Pages without an id are responses, and so
    are rows that repeat the smallest id. A missing URL leaves its field out.
    """
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.regexp_replace(url_col, r"[\r\n]", " ").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload"),
    )
    rows = with_first_page(rows, least_bytes)
    revisit = F.col("first").isNotNull()

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(number.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"),
        F.lit(BREAK),
    )
    block = F.concat(F.col("http"), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(MARK),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", urn(F.col("id"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("payload")))),
        field("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
        F.col("block"),
    )
    records = rows.withColumn("http", http).withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", BREAK).text(path)  # two line ends close each record


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between start marks: ``file``, ``split``, ``row`` and ``value``."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("value"),
    )


def placed(pieces: DataFrame, size: Column) -> DataFrame:
    """Adds ``at``, the offset of the mark before each piece. The first piece of a
    file, before any mark, is left out."""
    earlier = Window.partitionBy("file").orderBy("split", "row")
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    at = F.sum(size + len(MARK)).over(before) - len(MARK)
    return pieces.withColumn("at", at).where("at is not null").drop("split", "row")


def record_fields(value: Column) -> Column:
    """A candidate's fields, lengths in bytes. ``length`` is that of the whole
    record with its mark, or null if there is no length field. ``whole`` says
    whether the record ends where the bytes do."""

    def parse(head: Column) -> Column:
        def text(name: str) -> Column:
            found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
            return F.when(found != "", found)

        def page(name: str) -> Column:
            return F.regexp_extract(text(name), r"urn:page:(-?\d+)", 1).try_cast("long")

        content = text("Content-Length").try_cast("long")
        ended = F.octet_length(head) < F.octet_length(value)
        start = F.octet_length(head) + len(BREAK)
        length = F.when(ended, start + content + len(BREAK))
        http = F.substring_index(F.substring(value, start + 1, content.cast("int")).cast("string"), BREAK, 1)

        def body(http_head: Column) -> Column:
            skipped = F.octet_length(http_head) + len(BREAK)
            payload = F.substring(value, start + skipped + 1, (content - skipped).cast("int"))
            stated = F.regexp_extract(http_head, r"(?im)^Content-Length:[ \t]*(\d+)", 1).try_cast("long")
            revisit = text("WARC-Type") == "revisit"
            return F.struct(
                page("WARC-Record-ID").alias("page_id"),
                F.when(revisit, stated).otherwise(F.octet_length(payload)).cast("long").alias("payload_bytes"),
                F.when(revisit, F.regexp_replace(text("WARC-Payload-Digest"), "^sha1:", ""))
                .otherwise(base32_sha1(payload))
                .alias("payload_digest"),
                text("WARC-Type").alias("record_type"),
                page("WARC-Refers-To").alias("refers_to"),
                (length + len(MARK)).alias("length"),
                (length == F.octet_length(value)).alias("whole"),
            )

        return let(http, body)

    return let(F.substring_index(value.cast("string"), BREAK, 1), parse)


def chain_starts(marks: DataFrame) -> DataFrame:
    """The candidates that are records: ``file`` and ``at``.

    ``marks`` has ``file``, ``at`` and ``next``. Neighbours that follow each other
    are one run; jumps lead from run to run, and each round doubles their reach.
    """
    order = Window.partitionBy("file").orderBy("at")
    jumps = marks.withColumn("follower", F.lead("at").over(order)).where("next <> follower")
    landings = jumps.select(F.col("file").alias("f"), F.col("next").alias("n")).distinct()
    landed = (F.col("file") == F.col("f")) & (F.col("at") == F.col("n"))
    starts = F.col("n").isNotNull() | ~F.col("at").eqNullSafe(F.lag("next").over(order))
    runs = marks.join(landings, landed, "left").withColumn("run", F.sum(starts.cast("int")).over(order))
    runs = checkpointed(runs.select("file", "at", "next", "run"))
    hops = runs.groupBy("file", "run").agg(F.min("at").alias("at"), F.max("next").alias("next"))
    hops = hops.select("file", "at", "next")
    real = hops.select(F.col("file").alias("f"), F.col("at").alias("a"))
    on = (F.col("file") == F.col("f")) & (F.col("next") == F.col("a"))
    hops = checkpointed(hops.join(real, on, "left").select("file", "at", F.col("a").alias("next")))
    reached = hops.where("at = 0").select("file", "at")
    while hops.where("next is not null").take(1):
        steps = hops.where("next is not null").join(reached, ["file", "at"])
        reached = checkpointed(reached.union(steps.select("file", "next")).distinct())
        after = hops.select(F.col("file").alias("f"), F.col("at").alias("a"), F.col("next").alias("n"))
        hops = checkpointed(hops.join(after, on, "left").select("file", "at", F.col("n").alias("next")))
    first = runs.groupBy("file", "run").agg(F.min("at").alias("at"))
    return runs.join(first.join(reached, ["file", "at"]).select("file", "run"), ["file", "run"]).select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archive files in the folder ``path``.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in base 32),
    ``record_type`` and ``refers_to``. Length and digest are taken from the bytes
    read; a revisit has those of the payload it stands for. A file that doesn't
    start with a record has none.
    """
    fields = record_fields(F.col("value"))
    pieces = candidates(spark, path)
    scanned = pieces.select("file", "split", "row", F.octet_length("value").alias("size"), fields.alias("record"))
    marks = checkpointed(placed(scanned, F.col("size")))
    marks = marks.withColumn("next", F.col("at") + F.col("record.length"))
    records = checkpointed(chain_starts(marks.select("file", "at", "next")))
    found = marks.join(records, ["file", "at"])
    cut = found.where("not record.whole").select("file").distinct()
    whole = found.where("record.whole").select("record.*")
    if not cut.take(1):
        return whole.drop("length", "whole")
    # Payloads with a mark inside were cut there; join the pieces of those files.
    starts = records.withColumn("starts", F.lit(True))
    parts = placed(pieces.join(cut, "file", "left_semi"), F.octet_length("value"))
    parts = parts.join(starts, ["file", "at"], "left")
    record = F.max(F.when(F.col("starts"), F.col("at"))).over(Window.partitionBy("file").orderBy("at"))
    joined = (
        parts.withColumn("record", record)
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .where("size(parts) > 1")
    )
    mark = F.lit(MARK).cast("binary")
    value = F.aggregate(
        F.slice("parts", F.lit(2), F.size("parts")),
        F.element_at("parts", 1)["value"],
        lambda text, part: F.concat(text, mark, part["value"]),
    )
    merged = joined.select(value.alias("value")).select(record_fields(F.col("value")).alias("record"))
    return whole.unionByName(merged.select("record.*")).drop("length", "whole")
