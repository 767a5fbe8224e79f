"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member, and the index stores its file, offset and length along with
its URL and digest. Readers filter the index like any table and fetch only the byte ranges they
need. Tasks access the files through PyArrow, on a mounted file system, HDFS, S3 or GCS.
"""

import base64
import gzip
import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, nullif, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from parcelake.llm import arrays
from parcelake.llm.tables import broadcast_if_small, store
from parcelake.llm.text import null_to_empty
from parcelake.operators.joins import lookup_join
from parcelake.scratch import scratch_scope
from parcelake.session import fixed_partitions
from parcelake.sources.files import hadoop_path

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("digest", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_INVALID_URL_CHAR_PATTERN = r"[\x00-\x20\x7f]"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_INDEX_BATCH_ROWS = 4096
_STRIPE_BYTES = 16 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to a new ``folder`` and return the index.

    The payload is the UTF-8 encoded ``html``, with null treated as empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes the
    response record and the others become revisit records. All rows with that id are responses, as
    are rows with a null id and no response to refer to. A null URL is written as ``about:blank``,
    and whitespace and control characters are percent-encoded; the index keeps the original URL.

    Each task attempt writes its own files, which become part of the archive only when Spark
    commits the index. An executor failure therefore leaves at worst an orphaned file.
    """
    spark = pages.sparkSession
    file_system, path = hadoop_path(spark, folder)
    uri = re.sub(
        "^s3[an]:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )
    moment = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = null_to_empty("html").cast("binary")
    records = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    records = records.withColumn("digest", sha1("payload"))
    with scratch_scope(spark):
        responses = store(
            records.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("refers_to"), count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        records = lookup_join(records, broadcast_if_small(responses), "digest")
        records = records.withColumn("refers_to", nullif("refers_to", "page_id"))
        write_partition = partial(
            _write_files, f"{uri}/records", max_file_bytes, moment
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index.

    Each row has a record's ``page_id``, ``url``, SHA-1 ``digest``, ``record_type``, ``refers_to``
    and location (``file``, ``offset``, ``length``).
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def with_responses(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return the given index ``entries`` plus the entries of the responses they refer to."""
    referenced_ids = entries.select(col("refers_to").alias("page_id")).distinct()
    return entries.unionByName(
        lookup_join(index, referenced_ids, "page_id", "left_semi")
    ).distinct()


def read_records(
    entries: DataFrame, max_gap: int = 64 << 10, max_read: int = 2 << 20
) -> DataFrame:
    """Read the WARC header metadata and ``payload`` of the records for the index ``entries``.

    Records at most ``max_gap`` bytes apart are coalesced into one read of up to ``max_read`` bytes.
    Reads are partitioned by file and stripe, so multiple tasks can read a large file. Revisit
    records have an empty payload; see ``resolve_revisits``.
    """
    stripe = floor(col("offset") / _STRIPE_BYTES)
    return (
        entries.select("file", "offset", "length")
        .repartition(fixed_partitions(entries.sparkSession), "file", stripe)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            partial(_read_ranges, max_gap, max_read), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, or with nulls if ``records`` lacks it."""
    is_revisit = col("record_type") == "revisit"
    join_key = struct(coalesce("refers_to", "page_id").alias("page_id"), "digest")
    keyed_records = store(records).withColumn("_target", join_key)
    revisits = keyed_records.where(is_revisit)
    responses = keyed_records.where(~is_revisit)
    referenced = lookup_join(
        responses, revisits.select("_target").distinct(), "_target", "left_semi"
    )
    resolved = lookup_join(
        revisits.drop(*columns),
        referenced.select("_target", *columns).distinct(),
        "_target",
    )
    return responses.unionByName(resolved).drop("_target")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in one read."""
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _record_id(page_id: int | None, digest: str, moment: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {moment}').urn}>"


def _format_record(page: dict, moment: str) -> bytes:
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], moment),
        "WARC-Date": moment,
        "WARC-Target-URI": re.sub(
            _INVALID_URL_CHAR_PATTERN,
            lambda m: quote(m[0]),
            page["url"] or _PLACEHOLDER_URL,
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
    }
    if page["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"], moment)
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1" + header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not one whole WARC record: {header[:200]!r}")

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "digest": base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "payload": body[:length].partition(_BLANK_LINE)[2],
    }


def _rows(batches: Iterator[pa.RecordBatch], largest_column: str) -> Iterator[dict]:
    for batch in batches:
        for block in arrays.iter_blocks(batch[largest_column]):
            yield from batch[block].to_pylist()


def _write_files(
    folder: str, max_file_bytes: int, moment: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    pages = _rows(batches, "payload")
    for first_page in pages:
        name = f"{uuid4().hex}.warc.gz"
        entries = []
        offset = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", compression=None
        ) as archive:
            for page in chain([first_page], pages):
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                member = gzip.compress(
                    _format_record(page, moment), _COMPRESSION_LEVEL, mtime=0
                )
                archive.write(member)
                location = {
                    "file": f"{folder}/{name}",
                    "offset": offset,
                    "length": len(member),
                }
                entries.append(page | location | {"payload": None})
                offset += len(member)
                if offset >= max_file_bytes:
                    break
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_ranges(
    max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_uri, entries in groupby(_rows(batches, "file"), itemgetter("file")):
        file_system, path = FileSystem.from_uri(file_uri)
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with file_system.open_input_file(path) as archive:
            for group in coalesce_ranges(ranges, max_gap, max_read):
                base_offset = group[0][0]
                buffer = archive.read_at(group[-1][1] - base_offset, base_offset)
                members = (
                    buffer[start - base_offset : end - base_offset]
                    for start, end in group
                )
                records = [_parse_record(gzip.decompress(member)) for member in members]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
