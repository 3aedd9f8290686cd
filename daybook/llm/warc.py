"""Read and write web pages as sharded WARC 1.1 archives.

Pages are range-partitioned and sorted by id into shards of similar size. A task writes each shard
as individually gzipped records, rolling over to a new file before exceeding the size limit.
Headers, record ids and digests depend only on the pages, so output is byte-for-byte deterministic.

Each file is written to a temporary path and then renamed, so task retries are idempotent. An
archive is committed once ``_COMMITTED`` points to a complete manifest, and consists of exactly the
files in that manifest. The folder must be accessible to both Spark and pyarrow on every executor.
"""

import gzip
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daybook.llm.batches import (
    CHUNK_BYTES,
    Batches,
    iter_chunk_slices,
    streaming_cogroup,
)
from daybook.llm.steps import stored
from daybook.operators.skew import HotKeys
from daybook.sources.files import HadoopFileSystem

# Cap the shard count to bound the id sample. At the cap, shards grow beyond their target size.
MAX_SHARDS = 50_000

_COMMITTED = "_COMMITTED"
_SAMPLE_PER_SHARD = 16
_HEADER_BYTES = 600
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcConfig:
    """Writer settings, including uncompressed shard size, compressed file size and record date.

    Payloads of at least ``min_revisit_bytes`` are deduplicated, keeping the lowest page id's copy.
    """

    shard_bytes: int = 32 << 20
    file_bytes: int = 8 << 20
    min_revisit_bytes: int = 100
    compression: int = 4
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)


def write_warc(
    pages: DataFrame, folder: str, layout: WarcConfig = WarcConfig()
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to a WARC archive and return its manifest.

    Null html becomes an empty payload, and a missing URL becomes ``urn:page:<id>``. Rows with a null
    id are dropped, and the rest are deduplicated by id and payload. A record over the file size
    limit gets its own file. Empty input produces an archive with no files. Other columns are
    ignored. Raises ``FileExistsError`` if the folder already contains an archive.
    """
    spark = pages.sparkSession
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/{_COMMITTED}"):
        raise FileExistsError(f"{folder} already holds an archive")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload).dropna(
        subset="page_id"
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    metadata_df = stored(
        pages.withColumn("bytes", F.length("payload")).drop("payload"), "digests"
    )

    bounds = _compute_shard_bounds(metadata_df, layout)
    shard_id = _assign_range_id(bounds)
    manifest_df = streaming_cogroup(
        _find_revisits(metadata_df, layout).withColumn("shard", shard_id),
        pages.withColumn("shard", shard_id),
        "shard",
        len(bounds) + 1,
        partial(_write_shard, folder, layout),
        from_arrow_schema(MANIFEST_SCHEMA).toDDL(),
        order=["page_id", "digest", "url"],
    )
    manifest_path = f"_manifest/{uuid4().hex}"
    manifest_df.write.parquet(f"{folder}/{manifest_path}")
    fs.publish_text(f"{folder}/{_COMMITTED}", manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    fs = HadoopFileSystem(spark, folder)
    if not fs.exists(f"{folder}/{_COMMITTED}"):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    manifest_path = fs.read_text(f"{folder}/{_COMMITTED}")
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).parquet(
        f"{folder}/{manifest_path}"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by :func:`write_warc`, failing on corrupt or missing records.

    A revisit record has a null ``payload`` but carries the size and digest of the one it ``refers_to``.
    """
    manifest_df = read_manifest(spark, folder)
    files_df = manifest_df.select("file", "records").repartitionByRange(
        manifest_df.count() or 1, "file"
    )
    read_partition = partial(
        _read_files, HadoopFileSystem(spark, folder).qualified(folder)
    )
    return files_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _compute_shard_bounds(metadata_df: DataFrame, layout: WarcConfig) -> np.ndarray:
    """Return the starting page id of each shard after the first.

    Spark's range partitioner resamples on every run. To keep the bounds deterministic, pages are
    sampled by the hash of their id, with probability proportional to their size.
    """
    record_bytes = F.col("bytes") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(record_bytes)).first()[0] or 0
    bytes_per_sample = (
        max(layout.shard_bytes, total_bytes // MAX_SHARDS) // _SAMPLE_PER_SHARD + 1
    )
    sample = metadata_df.where(
        F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < record_bytes
    )
    sample = np.unique(
        sample.select("page_id").distinct().toArrow()["page_id"].to_numpy()
    )
    return sample[_SAMPLE_PER_SHARD::_SAMPLE_PER_SHARD]


def _assign_range_id(bounds: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def find_range_id(page_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, page_ids.to_numpy(), "right"))

    return find_range_id("page_id")


def _find_revisits(metadata_df: DataFrame, layout: WarcConfig) -> DataFrame:
    """Return pages with duplicate payloads, each paired with its original (the lowest page id)."""
    eligible_df = metadata_df.where(F.col("bytes") >= layout.min_revisit_bytes)
    digests_df = eligible_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("original"), F.count("*").alias("count")
    )
    duplicates_df = stored(digests_df.where("count > 1"), "shared-payloads")
    joined_df = HotKeys.of(duplicates_df, ["digest"]).join(
        eligible_df.drop("url", "bytes"), duplicates_df, by="page_id"
    )
    return joined_df.where("page_id != original.page_id").drop("count")


def _write_shard(
    folder: str, layout: WarcConfig, revisits: pa.Table, batches: Batches
) -> Batches:
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(f"{path}/_drafts")
    members = _iter_gzip_members(layout, revisits, batches)
    page, member = next(members)
    manifest_entries = []
    while member:
        filename = f"shard-{page['shard']:05}-{len(manifest_entries):05}.warc.gz"
        entry = {
            "file": filename,
            "records": 0,
            "bytes": 0,
            "first_page_id": page["page_id"],
        }
        temp_path = f"{path}/_drafts/{filename}.{uuid4().hex}"
        checksum = sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as out:
            while member and (
                not entry["bytes"] or out.tell() + len(member) <= layout.file_bytes
            ):
                checksum.update(member)
                entry["bytes"] += out.write(member)
                entry["records"] += 1
                entry["last_page_id"] = page["page_id"]
                page, member = next(members, (None, None))
        fs.move(temp_path, f"{path}/{filename}")
        manifest_entries.append(entry | {"sha256": checksum.hexdigest()})
    yield pa.RecordBatch.from_pylist(manifest_entries, MANIFEST_SCHEMA)


def _iter_gzip_members(
    layout: WarcConfig, revisits: pa.Table, batches: Batches
) -> Iterator[tuple[dict, bytes]]:
    """Yield each distinct page in a sorted shard with its WARC record as a gzip member."""
    originals = {
        (row["page_id"], row["digest"]): row["original"] for row in revisits.to_pylist()
    }
    warc_date = layout.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    last_key = None
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["payload"]):
            for page in batch[chunk_slice].to_pylist():
                if last_key != (last_key := (page["page_id"], page["digest"])):
                    record = _record(page, originals.get(last_key), warc_date)
                    yield page, zlib.compress(record, layout.compression, wbits=31)


def _record(page: dict, original: dict | None, warc_date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _build_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], page["digest"]),
            "WARC-Refers-To-Target-URI": _build_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _build_target_uri(page: dict) -> str:
    """Return the page URL with invalid URI characters, notably line breaks, percent-encoded."""
    return quote(
        page["url"] or f"urn:page:{page['page_id']}", safe="%/:?#[]@!$&'()*+,;="
    )


def _read_files(folder: str, batches: Batches) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        filename, record_count = entry["file"], 0
        with fs.open_input_stream(f"{path}/{filename}", compression=None) as stream:
            for records in _batch_records(
                _parse_records(gzip.GzipFile(fileobj=stream), filename)
            ):
                record_count += len(records)
                yield records
        if record_count != entry["records"]:
            raise ValueError(
                f"{filename} has {record_count} records instead of {entry['records']}"
            )


def _parse_records(stream: BinaryIO, filename: str) -> Iterator[dict]:
    while stream.readline():
        lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        fields = dict(line.split(": ", 1) for line in lines)
        block = stream.read(int(fields["Content-Length"]) + 4)[:-4]
        if fields["WARC-Block-Digest"] != f"sha256:{sha256(block).hexdigest()}":
            raise ValueError(
                f"{filename} has a damaged record, {fields['WARC-Record-ID']}"
            )
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        record = {
            "page_id": int(fields["Page-ID"]),
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "file": filename,
        }
        if fields["WARC-Type"] == "revisit":
            yield record | {
                "refers_to": int(fields["Refers-To-Page-ID"]),
                "payload_bytes": int(http_headers.rpartition(b"Content-Length: ")[2]),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            }
        else:
            yield record | {
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": sha256(payload).hexdigest(),
            }


def _batch_records(records: Iterable[dict]) -> Batches:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe=":/@"))
