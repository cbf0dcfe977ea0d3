"""WARC archives of web pages, with a globally ordered capture index.

Pages are written as gzipped WARC records.  Of captures with equal payloads the
one with the smallest page_id is stored as a response; the others are revisit
records that refer to it.  Reading an archive gives one index line per record,
sorted by URL key and time: a locally sorted run.  The runs are then merged by
key range with a loser tree, which yields every URL's captures in order across
all archives.

Null html is an empty payload and a null url gets the key ``-``.  Pages without a
``captured_at`` column count as captured at the epoch.  Keys end in the page_id,
so ties have a fixed order and a URL with very many captures is spread over
several ranges.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantpanel.llm.files import new_file, open_file
from quantpanel.llm.store import read
from quantpanel.session import run_dir, ship_package

MIN_REVISIT_BYTES = 0
RANGE_CAPTURES = 50_000     # index lines merged by one task at a time
SAMPLES = 64                # keys per archive that place the range bounds
ARCHIVE_BYTES = 256 << 20   # an archive is closed beyond this size
CHUNK = 1 << 20
LEVEL = 2
CAPTURES = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
            "url_key string, captured_at string, archive string, record_offset long, record_length long")


def url_key(url: str | None) -> str:
    """Host labels from the right, then the rest, in lower case: sorts by site."""
    if not url:
        return "-"
    host, rest = re.match(r"(?:[^:/?#]*://)?([^/?#]*)(.*)", escaped(url).lower(), re.S).groups()
    return ",".join(reversed(host.split("."))) + ")" + (rest or "/")


def escaped(url: str) -> str:
    """The url without characters that would end a header line or a key."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)


def record(page_id: int, url: str | None, captured_at: datetime, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if url is None else escaped(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + body + b"\r\n\r\n"


def records(path: str) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of each record of an archive."""
    with open_file(path) as file:
        start, rest = 0, b""
        while rest or (rest := file.read(CHUNK)):
            member, parts, length = zlib.decompressobj(31), [], 0
            while not member.eof:
                if not rest and not (rest := file.read(CHUNK)):
                    raise EOFError(f"{path} ends inside a record")
                parts.append(member.decompress(rest))
                length += len(rest) - len(member.unused_data)
                rest = member.unused_data
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield start, length, fields, block[: int(fields["Content-Length"])]
            start += length


def index_line(path: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> str:
    """Sort key, a tab, and what the record holds."""
    page_id = int(fields["WARC-Record-ID"][10:-1])
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"{path}: the payload at {offset} does not match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    key = capture_key(fields.get("WARC-Target-URI"), fields["WARC-Date"], page_id)
    values = [page_id, size, digest, fields["WARC-Type"], int(fields["WARC-Refers-To"][10:-1]) if revisit else None]
    return f"{key}\t{json.dumps([*values, path, offset, length])}"


def capture_key(url: str | None, date: str, page_id: int) -> str:
    return f"{url_key(url)} {date} {page_id + (1 << 63):020d}"


def merge_runs(runs: list[list[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree.

    Each inner node holds the run that lost there; the winner goes up.  Taking a
    line replays only the winner's path, one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(i, None) for i in iterators]
    n = len(runs)
    losers = [-1] * n

    def wins(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    def build(node: int) -> int:
        if node >= n:
            return node - n
        left, right = build(2 * node), build(2 * node + 1)
        winner, losers[node] = (left, right) if wins(left, right) else (right, left)
        return winner

    winner = build(1) if n else -1
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + n) // 2
        while node:
            if wins(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def with_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """The pages with the page whose payload each one repeats, or null."""
    digests = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    first = digests.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = (digests.join(first, "digest").where("page_id > refers_to")
               .select(F.col("page_id").alias("repeat_id"), "refers_to"))
    return pages.join(repeats, pages.page_id == F.col("repeat_id"), "left").drop("repeat_id")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> list[dict]:
    """Write every page into archives in ``folder``; returns one entry per archive
    with its number of records and evenly spaced keys of its sorted index."""
    ship_package(pages.sparkSession)
    date = F.col("captured_at") if "captured_at" in pages.columns else F.timestamp_seconds(F.lit(0))
    pages = pages.where("page_id IS NOT NULL").select(
        "page_id", "url", F.unix_seconds(date.cast("timestamp")).alias("at"), F.coalesce("html", F.lit("")).alias("html"))

    def write(batches):
        path, stream, keys, size = None, None, [], 0

        def entry():
            keys.sort()
            return pa.RecordBatch.from_pylist([{
                "path": path, "n": len(keys), "keys": keys[:: -(-len(keys) // SAMPLES)]}])

        for batch in batches:
            for page_id, url, at, html, refers_to in zip(*(batch.column(i) for i in range(5))):
                if stream is None:
                    path, stream = new_file(folder, ".warc.gz")
                page_id, url, refers_to = page_id.as_py(), url.as_py(), refers_to.as_py()
                captured_at = datetime.fromtimestamp(at.as_py() or 0, UTC)
                packer = zlib.compressobj(LEVEL, wbits=31)
                data = packer.compress(record(page_id, url, captured_at, html.as_buffer().to_pybytes(), refers_to))
                data += packer.flush()
                stream.write(data)
                size += len(data)
                keys.append(capture_key(url, captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"), page_id))
                if size > ARCHIVE_BYTES:
                    stream.close()
                    yield entry()
                    stream, keys, size = None, [], 0
        if stream:
            stream.close()
            yield entry()

    archives = with_references(pages, min_bytes).mapInArrow(write, "path string, n long, keys array<string>").collect()
    return [a.asDict() for a in archives]


def range_bounds(archives: list[dict], captures: int = RANGE_CAPTURES) -> list[str]:
    """Keys that cut all captures into ranges of about equal size."""
    samples = sorted((key, a["n"] / len(a["keys"])) for a in archives for key in a["keys"])
    bounds, held = [], 0.0
    for key, weight in samples:
        if held >= captures:
            bounds.append(key)
            held = 0.0
        held += weight
    return bounds


def capture_history(spark: SparkSession, archives: list[dict], captures: int = RANGE_CAPTURES) -> DataFrame:
    """Every record of the archives, ordered by URL key, time and page_id."""
    ship_package(spark)
    bounds = range_bounds(archives, captures)

    def runs(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                lines = sorted(index_line(path, *r) for r in records(path))
                parts = [(part, list(own)) for part, own in groupby(lines, lambda line: bisect_right(bounds, line.partition("\t")[0]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in parts], pa.int64()), pa.array([own for _, own in parts], pa.list_(pa.string()))],
                    ["part", "lines"])

    def merged(batches):
        segments = ((part, lines) for batch in batches for part, lines in zip(*(c.to_pylist() for c in batch.columns)))
        for _, own in groupby(segments, lambda s: s[0]):
            rows = []
            for line in merge_runs([lines for _, lines in own]):
                key, _, rest = line.partition("\t")
                (page_id, size, digest, kind, refers_to, *place), (url, date, _) = json.loads(rest), key.rsplit(" ", 2)
                rows.append((page_id, size, digest, kind, refers_to, url, date, *place))
            text, number = pa.string(), pa.int64()
            kinds = number, number, text, text, number, text, text, text, number, number
            names = [field.split()[0] for field in CAPTURES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    paths = spark.createDataFrame([(a["path"],) for a in archives], "path string").repartition(max(1, len(archives)))
    return (paths.mapInArrow(runs, "part long, lines array<string>").repartitionByRange(len(bounds) + 1, "part")
            .sortWithinPartitions("part").mapInArrow(merged, CAPTURES))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the folder's pages and read their capture history back."""
    archives = write_archives(read(spark, data_dir, "pages"), run_dir(spark, "archives"))
    return capture_history(spark, archives)
