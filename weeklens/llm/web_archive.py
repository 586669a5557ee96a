"""Web archives (WARC): pages written as records, and records read back safely.

Reading splits archives at every occurrence of the record mark, but the mark may also stand
inside a page. Each piece is therefore only a
candidate that names the place of its successor. Jumping along these pointers from the
start of the file, twice as far each time, keeps the true records; all else is payload.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weeklens.llm.graph import whole_groups
from weeklens.llm.saved import saved
from weeklens.session import new_run_folder
from weeklens.sources.tables import read_table

MARK = "WARC/1.1\r\n"
_LINE = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}{_LINE}"
#: An archive file holds at most so many records. It is compressed and read by one task.
RECORDS_PER_FILE = 10_000
_LAST = 2**63 - 1


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base32, without padding."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archive files under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest id
    is a response; the others are revisits, which name it and hold no payload. A null
    html is an empty payload; a null id counts as the largest; rows that repeat the first
    page are responses too. Line breaks in an address are written as blanks."""
    payload = F.coalesce("html", F.lit(""))
    order = F.coalesce(F.col("page_id").cast("long"), F.lit(_LAST))
    marked = pages.select(order.alias("id"), "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    seen = marked.where(F.octet_length("payload") >= least_bytes).select("id", "digest").distinct()
    first = seen.groupBy("digest").agg(F.min("id").alias("first"))
    later = saved(seen.join(first, "digest").where("id > first"), "later-copies")  # as a file its size is known, so few copies move no page
    record = marked.join(later, ["id", "digest"], "left")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.when(F.col(c) == _LAST, "").otherwise(F.col(c).cast("string")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))
    revisit = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("payload")))
    text = F.concat(
        F.lit(MARK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn("id")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), F.coalesce(line("WARC-Refers-To", urn("first")), F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE), block, F.lit(_LINE))
    record.select(text).write.option("lineSep", _LINE).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between record marks, with its file and its order in it."""
    return (spark.read.option("lineSep", MARK).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("piece")))


def _parsed(value: Column) -> dict[str, Column]:
    """The fields of a record that ``value`` begins, without its mark."""
    head = F.substring_index(value, _LINE * 2, 1)
    both = F.substring_index(value, _LINE * 2, 2)
    field = lambda name: F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}: *([^\r\n]*)", 1)
    length = field("Content-Length").try_cast("long")
    payload = F.substring(value.cast("binary"), F.octet_length(both) + 5, (length - F.octet_length(both) + F.octet_length(head)).cast("int"))
    return {"page_id": F.regexp_extract(field("WARC-Record-ID"), r"^<urn:page:(\d+)>$", 1).try_cast("long"), "record_type": field("WARC-Type"),
            "url": field("WARC-Target-URI"), "noted_digest": F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", ""),
            "refers_to": F.regexp_extract(field("WARC-Refers-To"), r"^<urn:page:(\d+)>$", 1).try_cast("long"),
            "size": F.octet_length(head) + 4 + length + 4 + len(MARK), "payload": payload}


def reachable(at: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which candidates of one file lie on the chain from its start, by pointer jumping.

    ``at``: sorted places; ``successor``: the place that each points to. A pointer that
    leads backwards, or to a place without a candidate, ends the chain."""
    n = len(at)
    jump = np.searchsorted(at, successor)
    jump[(successor <= at) | (np.append(at, -1)[jump] != successor)] = n
    jump = np.append(jump, n)
    found = np.append(at == 0, False)
    while (jump[:-1] < n).any():
        found[jump[found]] = True
        found[n] = False
        jump = jump[jump]
    return found[:-1]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive files under ``path``: page_id, url, record_type, refers_to,
    noted_digest (as the record states it), payload_bytes and payload_digest (as read).

    Payloads are hashed where they are read. Only those that hold a record mark are put
    together again from their pieces, which a second read finds by their hash and length."""
    pieces = _pieces(spark, path)
    fields = _parsed(F.col("value"))
    kept = ["page_id", "record_type", "url", "noted_digest", "refers_to"]
    candidates = saved(pieces.select(
        "file", "block", "piece", F.octet_length("value").alias("length"), F.xxhash64("value").alias("hash"), fields["size"].alias("size"),
        *[fields[k].alias(k) for k in kept], F.octet_length(fields["payload"]).cast("long").alias("payload_bytes"),
        base32_sha1(fields["payload"]).alias("payload_digest")), "archive-pieces")
    before = Window.partitionBy("file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = candidates.select("file", "piece", "size", (F.coalesce(F.sum(F.col("length") + len(MARK)).over(before), F.lit(0)) - len(MARK)).alias("at"))

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in whole_groups(batches, ["file"]):
            for _, f in b.groupby("file"):
                at = f["at"].to_numpy()
                true = reachable(at, at + f["size"].fillna(0).to_numpy(np.int64))
                owner = np.maximum.accumulate(np.where(true, np.arange(len(f)), -1))
                pieces = np.bincount(owner[owner >= 0], minlength=len(f))
                inner = owner >= 0
                yield pd.DataFrame({"piece": f["piece"].to_numpy()[inner], "record": f["piece"].to_numpy()[owner[inner]],
                                    "pieces": pieces[owner[inner]]})

    chained = saved(placed.repartition("file").sortWithinPartitions("file", "at").mapInPandas(
        follow, "piece long, record long, pieces long"), "archive-chains")
    records = candidates.join(chained.where("piece = record"), "piece")
    whole = records.where("pieces = 1").select(*kept, "payload_bytes", "payload_digest")
    broken = saved(candidates.select("piece", "hash", "length").join(chained.where("pieces > 1"), "piece"), "cut-records")
    texts = (pieces.select("value", F.xxhash64("value").alias("hash"), F.octet_length("value").alias("length"))
             .join(broken.select("hash", "length").distinct(), ["hash", "length"], "left_semi").dropDuplicates(["hash", "length"]))
    mended = broken.join(texts, ["hash", "length"]).groupBy("record").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("piece", "value"))), lambda p: p["value"]), MARK).alias("value"))
    fields = _parsed(F.col("value"))
    mended = mended.select(*[fields[k].alias(k) for k in kept], F.octet_length(fields["payload"]).cast("long").alias("payload_bytes"),
                           base32_sha1(fields["payload"]).alias("payload_digest"))
    return whole.unionByName(mended)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to archives and read back, revisits with the size of the payload they refer to."""
    path = new_run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    records = read_archives(spark, path)
    full = records.where("record_type = 'response'")
    sizes = full.groupBy("payload_digest").agg(F.max("payload_bytes").alias("payload_bytes"))
    again = (records.where("record_type = 'revisit'").select("page_id", F.col("noted_digest").alias("payload_digest"), "record_type", "refers_to")
             .join(sizes, "payload_digest"))
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return full.withColumn("refers_to", F.lit(None).cast("long")).select(*names).unionByName(again.select(*names))
