"""Write and read WARC archives of web pages with Spark's own text files.

Writing: records are text, ended by an empty line, so the text writer produces
valid archives.  Of pages with equal payloads of 1000 bytes or more, one is a
response and the others are revisits that refer to it.

Reading: an archive is cut at every ``WARC/1.`` and read in parallel splits.
Payloads may hold that text too, even whole records, so a cut alone proves
nothing.  Each split links every possible record to where it says that the next
one starts, and follows those links to the end of the split.  Pointer jumping
from the start of each file then finds the split's first true record: only
records on the chain from the file's start are returned.  Records that cross
splits are put together again.

Defined results for odd rows: a null page has an empty payload; a null url
leaves out the target header; repeated page ids are separate records; an empty
table gives an empty archive; a record that the file's end cuts off is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.sources.topics import broadcast_if_bounded
from keelson.workspace import fresh_dir

MAGIC = "WARC/1."
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_FROM = 1000
#: Digests of repeated payloads that are looked up without a shuffle of all pages, if they are no more.
LOOKED_UP = 1_000_000


def write_archives(pages: DataFrame, path: str, page: str = "page_id", url: str = "url", html: str = "html", date: str = "2026-01-01T00:00:00Z") -> None:
    """One record per row of ``pages`` as uncompressed archives below ``path``."""
    archive_records(pages, page, url, html, date).write.option("lineSep", "\r\n\r\n").text(path)


def archive_records(pages: DataFrame, page: str = "page_id", url: str = "url", html: str = "html", date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """One record per row of ``pages``, each as text."""
    rows = pages.select(F.col(page).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8"))).withColumn("size", F.octet_length("payload"))
    copies = rows.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(F.max("page").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1").select(F.col("digest").alias("copied"), "first")
    work = fresh_dir(pages.sparkSession, "warc-copies")
    copies.write.parquet(work)
    copies = broadcast_if_bounded(pages.sparkSession.read.schema(copies.schema).parquet(work), LOOKED_UP)
    rows = rows.join(copies, (F.col("digest") == F.col("copied")) & (F.col("size") >= REVISIT_FROM), "left")
    revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP), "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    head = F.concat_ws(
        "\r\n", F.lit(f"{MAGIC}0"), line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        F.when(revisit, line("X-Payload-Length", F.col("size").cast("string"))),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(head, F.lit("\r\n\r\n"), block).alias("value"))


def header(head: Column | str, name: str) -> Column:
    """A header's value, or an empty string."""
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*(.*?)[ \t\r]*$", 1)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between two cuts, in file order within each split."""
    text = spark.read.option("lineSep", MAGIC).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), "value")


def _measured(pieces: DataFrame) -> DataFrame:
    """``size``, the way to the next piece, and ``length``, the way to the next record if this one is formed like a record."""
    head = F.substring_index("value", "\r\n\r\n", 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d{1,18})[ \t\r]*$", 1)
    formed = head.rlike(r"^[01]\r\n") & (F.octet_length(head) < F.octet_length("value")) & (length != "")
    following = F.when(formed, F.octet_length(head) + 8 + len(MAGIC) + length.try_cast("long"))
    size = F.octet_length("value") + len(MAGIC)
    return pieces.select("file", "split", size.cast("long").alias("size"), following.cast("long").alias("length"), "value")


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its bytes, and for each possible record where its chain leaves the split, counted from the split's first piece."""
    open_split, at, records = None, 0, []

    def leave() -> pa.RecordBatch:
        exits = {}
        for start, following in reversed(records):
            exits[start] = exits.get(following, following)
        rows = [(*open_split, at, start, end) for start, end in exits.items()] or [(*open_split, at, None, None)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["file", "split", "size", "start", "leaves"])

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    for batch in batches:
        for file, split, size, length in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, split) != open_split:
                if open_split:
                    yield leave()
                open_split, at, records = (file, split), 0, []
            if length is not None:
                records.append((at, at + length))
            at += size
    if open_split:
        yield leave()


def split_starts(spark: SparkSession, path: str) -> DataFrame:
    """Per split of the archives: ``base``, the offset of its first piece, and ``until``,
    that of the first true record (or the end of the last one) from there on."""
    narrow = _measured(_pieces(spark, path)).drop("value")
    work = fresh_dir(spark, "warc-links")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    found = saved(narrow.mapInArrow(_links, "file string, split long, size long, start long, leaves long"), "found")
    splits = found.groupBy("file", "split").agg(F.max("size").alias("size"))
    ends = splits.groupBy("file").agg(F.lit(2**62).alias("split"), F.lit(1).cast("long").alias("size"))  # where the last record ends
    in_order = Window.partitionBy("file").orderBy("split")
    before = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    splits = saved(splits.unionAll(ends).withColumn("base", F.coalesce(before, F.lit(0))), "splits")
    jumps = found.where("start IS NOT NULL").join(splits.drop("size"), ["file", "split"]).select(
        "file", (F.col("base") + F.col("start")).alias("start"), (F.col("base") + F.col("leaves")).alias("leaves")
    )
    # an archive starts with a cut, so its first record stands right behind one
    reached = splits.where("split = 0").select("file", F.lit(len(MAGIC)).cast("long").alias("start"))
    most = splits.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for k in range(int(most).bit_length()):
        reached = saved(reached.unionAll(jumps.join(reached, ["file", "start"]).select("file", "leaves")).distinct(), f"reached-{k}")
        after = jumps.select("file", F.col("start").alias("leaves"), F.col("leaves").alias("further"))
        jumps = saved(jumps.join(after, ["file", "leaves"]).select("file", "start", F.col("further").alias("leaves")), f"jumps-{k}")
    inside = (F.col("file") == F.col("f")) & (F.col("start") >= F.col("base")) & (F.col("start") < F.col("base") + F.col("size"))
    entries = splits.join(reached.withColumnRenamed("file", "f"), inside, "left").groupBy("file", "split", "base").agg(F.min("start").alias("entry"))
    return entries.withColumn("until", F.min("entry").over(in_order.rowsBetween(0, Window.unboundedFollowing))).drop("entry")


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every piece with the start of the record after the one that it belongs to."""
    open_split, at, until = None, 0, None
    for batch in batches:
        places, owners, starts = [], [], []
        for file, split, base, first, size, length in zip(*(c.to_pylist() for c in batch.columns[:6])):
            if (file, split) != open_split:
                open_split, at, until = (file, split), base, first
            starts.append(at == until and length is not None)
            if starts[-1]:
                until = at + length
            places.append(at)
            owners.append(until)
            at += size
        columns = [batch["file"], pa.array(places, pa.int64()), pa.array(owners, pa.int64()), pa.array(starts), batch["value"]]
        yield pa.RecordBatch.from_arrays(columns, ["file", "at", "until", "starts", "value"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The true records: ``file``, offset ``at`` of the record's version number, ``head`` (text) and ``block`` (binary)."""
    # one row per split of the archives, that is one per 128 MB by default
    starts = F.broadcast(split_starts(spark, path))
    pieces = _measured(_pieces(spark, path)).join(starts, ["file", "split"])
    pieces = pieces.select("file", "split", "base", "until", "size", "length", F.col("value").cast("binary").alias("value"))
    owned = pieces.mapInArrow(_owned, "file string, at long, until long, starts boolean, value binary")
    whole = F.col("starts") & (F.col("at") + F.octet_length("value") + len(MAGIC) == F.col("until"))
    # payloads that hold the magic are cut into several pieces, maybe in different splits
    cut = owned.where(~whole & F.col("until").isNotNull()).groupBy("file", "until").agg(F.array_sort(F.collect_list(F.struct("at", "value", "starts"))).alias("p"))
    joined = F.array_join(F.col("p.value").cast("array<string>"), MAGIC).cast("binary")  # these casts keep all bytes
    cut = cut.where("p[0].starts").select("file", F.col("p")[0]["at"].alias("at"), "until", joined.alias("value"))
    cut = cut.where(F.col("at") + F.octet_length("value") + len(MAGIC) == F.col("until"))
    records = owned.where(whole).select("file", "at", "value").unionAll(cut.select("file", "at", "value"))
    head = F.substring_index(F.col("value").cast("string"), "\r\n\r\n", 1)
    block = F.substring("value", F.octet_length(head) + 5, F.octet_length("value") - F.octet_length(head) - 8)
    return records.select("file", "at", head.alias("head"), block.alias("block"))
