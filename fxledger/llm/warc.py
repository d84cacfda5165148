"""Web archives (WARC files) as a Spark data source.

    register(spark)
    df.write.format("warc").mode("append").save(folder)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Each file of a folder is one partition of a read; the writer starts a new file
before one grows large.  The reader takes a record's headers first.  Equality
filters on record_type and on other header columns are applied there, and the
payload of a record that fails them, or any payload with option
`payload=false`, is skipped without being decoded.

Archives are written compressed record by record (`.warc.gz`), as is usual.
Plain ones are read as well, and their unwanted payloads are not even read from
the file.  They may hold records of any type; only HTTP records have HTTP headers before their
payload.  Files are opened through Arrow's file systems, so a folder may be
local or in any store they know (hdfs://, s3:// or s3a://, gs://).  `full_path`
turns a path without a scheme into what it means on the cluster.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import DataType

FILE_BYTES = 256 << 20
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open_folder(path: str):
    from pyarrow import fs
    scheme, found, rest = path.partition(":")
    if not found or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if found else path
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


def full_path(spark: SparkSession, path: str) -> str:
    """`path` with the scheme of the cluster's default file system when it has none."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(found).toString()


@dataclass
class WrittenFile(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Writes under hidden names; the commit gives the files of successful tasks their final ones."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: Iterator) -> WrittenFile:
        files, folder = _open_folder(self.path)
        files.create_dir(folder, recursive=True)
        names, out, size = [], None, 0
        for row in rows:
            if out is None or size > FILE_BYTES:
                if out:
                    out.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out, size = files.open_output_stream(f"{folder}/_{names[-1]}", compression=None), 0
            # Each record is compressed by itself, so that readers can start at any of them.
            size += out.write(gzip.compress(_record(row.asDict()), 6, mtime=0))
        if out:
            out.close()
        return WrittenFile(names)

    def commit(self, messages: list) -> None:
        files, folder = _open_folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.move(f"{folder}/_{name}", f"{folder}/{name}")

    def abort(self, messages: list) -> None:
        files, folder = _open_folder(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.delete_file(f"{folder}/_{name}")


def _record(row: dict) -> bytes:
    """One record; a revisit has the HTTP headers of the full payload but not the payload."""
    payload = bytes(row["payload"] or b"")
    size = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if row["record_type"] == "revisit" else payload)
    lines = ["WARC/1.1", *(f"{h}: {' '.join(str(row[c]).split())}" for c, h in HEADERS.items() if row.get(c) is not None)]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, {}

    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADERS and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        from pyarrow import fs
        files, folder = _open_folder(self.path)
        found = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [WarcFile(f.path) for f in found if f.base_name.endswith((".warc", ".warc.gz")) and not f.base_name.startswith("_")]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:
            return
        files, _ = _open_folder(self.path)
        with files.open_input_file(partition.path) as raw:
            source = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 16)
            while head := _read_head(source):
                size, begin = int(head["content-length"]), source.tell()
                values = {c: head.get(h.lower()) for c, h in HEADERS.items()}
                if all(values[c] == v for c, v in self.wanted.items()):
                    http = _read_head(source) if size and head.get("content-type", "").startswith("application/http") else {}
                    payload, payload_bytes = None, begin + size - source.tell()
                    if values["record_type"] == "revisit":
                        # Headers may tell the size of the payload that was left out.
                        told = http.get("content-length", "")
                        payload_bytes = int(told) if told.isdigit() else None
                    elif self.with_payload:
                        payload = source.read(payload_bytes)
                    yield (*values.values(), payload_bytes, payload)
                source.seek(begin + size)


def _read_head(source) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; nothing at the end of the file."""
    line = source.readline()
    while line in (b"\r\n", b"\n"):
        line = source.readline()
    head = {"": line.decode("utf-8", "replace").strip()} if line else {}
    name = ""
    while line and (line := source.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the last record of an archive is cut off")
        text = line.decode("utf-8", "replace")
        if text[0] in " \t":
            head[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            head[name] = value.strip()
    return head


class WarcSource(DataSource):
    """Options: path; payload (false leaves payloads unread)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever appended to")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make format "warc" known to the session, with its filters pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


MIN_SHARED_BYTES = 100


def archive_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One archive record per page; a payload stored before becomes a revisit.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    id is the response and the others refer to it.  A NULL page has an empty
    payload.  Ids must be unique, since they name the records.
    """
    payload = F.coalesce(F.encode(F.col(html_column), "UTF-8"), F.lit(b""))
    rows = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"))
            .withColumn("payload_bytes", F.length("payload").cast("long"))
            .withColumn("digest", F.sha2("payload", 256)))
    firsts = (rows.where(F.col("payload_bytes") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    revisit = F.col("first") != F.col("id")

    def name(c: Column) -> Column:
        return F.format_string("<urn:page:%s>", c.cast("string"))

    return (rows.join(firsts, "digest", "left")
            .select(F.when(revisit, "revisit").otherwise("response").alias("record_type"), name(F.col("id")).alias("record_id"),
                    "target_uri", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                    F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
                    F.when(revisit, name(F.col("first"))).alias("refers_to"), "payload_bytes",
                    F.when(~F.coalesce(revisit, F.lit(False)), F.col("payload")).alias("payload")))


def archive_pages(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html") -> DataFrame:
    """Write `pages` to archives in `folder` and list what they hold.

    Returns one row per page, as `list_pages` does.
    """
    register(pages.sparkSession)
    folder = full_path(pages.sparkSession, folder)
    archive_records(pages, id_column, url_column, html_column).write.format("warc").mode("append").save(folder)
    return list_pages(pages.sparkSession, folder, id_column, pages.schema[id_column].dataType)


def list_pages(spark: SparkSession, folder: str, id_column: str = "page_id", kind: DataType | str = "long") -> DataFrame:
    """What the archives in `folder` hold, one row per page.

    Records of other types are left out.
    Returns id, payload_bytes and payload_digest, record_type and refers_to (the
    id of the response it repeats).  Size and digest of a response are those of
    the payload as read; a revisit has none, so its headers give them.
    """
    register(spark)

    def page(c: str) -> Column:
        return F.regexp_extract(c, "<urn:page:(.*)>", 1).cast(kind)

    revisit = F.col("record_type") == "revisit"
    return (spark.read.format("warc").load(full_path(spark, folder)).where(F.col("record_type").isin("response", "revisit"))
            .select(page("record_id").alias(id_column),
                    F.when(revisit, F.col("payload_bytes")).otherwise(F.length("payload").cast("long")).alias("payload_bytes"),
                    F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
                    "record_type", F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")))
