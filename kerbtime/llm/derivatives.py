"""Derive metadata and plain-text records from the responses in a web archive.

The records follow the standard WAT and WET conventions and can be written with `write_warc`.
"""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from kerbtime.llm.corpus import prepare
from kerbtime.llm.warc import (
    RECORD_SCHEMA,
    Headers,
    Record,
    index_headers,
    header,
    to_record_batches,
)
from kerbtime.llm.web_pages import HTML_TYPES, HttpResponse, parse_html


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build `metadata` and `conversion` records from WARC `response` records.

    Both reference the response in WARC-Refers-To, copy its target URI and date, and store its
    digests as WARC-Source-Block-Digest and WARC-Source-Payload-Digest. The metadata is JSON with
    all WARC and HTTP headers, the title, meta tags, links and the conversion record's id. The
    conversion record holds all visible text and is emitted for HTML and plain-text payloads, even
    empty ones.

    Ids are deterministic, so reruns and duplicate responses produce the same ids. Missing ids and
    digests are computed; null blocks are treated as empty and null headers are skipped. A response
    that was read with a `problem`, or whose body cannot be decoded, produces only metadata, with
    the error in `problem`. Other columns are ignored, and empty input produces empty output.
    """
    prepare(records.sparkSession)
    problem = col("problem") if "problem" in records.columns else lit(None)
    return (
        records.filter(lower(header("WARC-Type")) == "response")
        .select("headers", "block", problem.cast("string").alias("problem"))
        .mapInArrow(
            lambda batches: to_record_batches(_derive_from_batches(batches)),
            RECORD_SCHEMA,
        )
    )


def derive_records(
    headers: Headers, block: bytes, problem: str | None = None
) -> list[Record]:
    """Return a response's metadata record and, if it has text, its conversion record."""
    source_headers = index_headers(headers)
    response = HttpResponse(block)
    block_digest = source_headers.get("warc-block-digest") or _digest(block)
    payload_digest = source_headers.get("warc-payload-digest") or _digest(
        response.payload
    )
    source_id = source_headers.get("warc-record-id") or _record_id(
        f"{headers} {block_digest}"
    )
    common_headers = {
        "WARC-Refers-To": source_id,
        "WARC-Target-URI": source_headers.get("warc-target-uri"),
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Source-Block-Digest": block_digest,
        "WARC-Source-Payload-Digest": payload_digest,
    }

    def build_record(
        warc_type: str, content_type: str, content: str, problem: str | None = None
    ) -> Record:
        body = content.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _record_id(f"{warc_type} {source_id}"),
            **common_headers,
            "WARC-Block-Digest": _digest(body),
            "Content-Type": content_type,
            "Content-Length": str(len(body)),
        }
        return (
            [field for field in fields.items() if field[1] is not None],
            body,
            problem,
        )

    status = response.status_line.split(maxsplit=2)
    http_metadata = {
        "Response-Message": dict(zip(("Version", "Status", "Reason"), status)),
        "Headers": _headers_to_dict(response.headers),
        "Entity-Length": len(response.payload),
        "Entity-Digest": payload_digest,
    }
    text = None
    if problem is None and response.media_type in (*HTML_TYPES, "text/plain"):
        try:
            text = response.text()
        except ValueError as error:
            problem = str(error)
    if text is not None and response.media_type in HTML_TYPES:
        page = parse_html(text)
        text = page.text
        head = {"Title": page.title, "Metas": page.metas}
        http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}

    conversions = (
        []
        if text is None
        else [build_record("conversion", "text/plain; charset=utf-8", text)]
    )
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": _headers_to_dict(headers),
        "Payload-Metadata": {
            "Block-Digest": block_digest,
            "HTTP-Response-Metadata": http_metadata,
        },
        "Conversion-Record-ID": (
            dict(conversions[0][0])["WARC-Record-ID"] if conversions else None
        ),
        "Problem": problem,
    }
    metadata = json.dumps({"Envelope": envelope})
    return [
        build_record("metadata", "application/json", metadata, problem),
        *conversions,
    ]


def _derive_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for fields, block, problem in zip(*batch.to_pydict().values()):
            pairs = (tuple(field.values()) for field in fields if field)
            yield from derive_records(
                [pair for pair in pairs if None not in pair], block or b"", problem
            )


def _headers_to_dict(headers: Headers) -> dict[str, str | list[str]]:
    """Convert headers to a dict, collecting the values of a repeated header into a list."""
    grouped: dict[str, list[str]] = {}
    for name, value in headers:
        grouped.setdefault(name, []).append(value)
    return {
        name: values if len(values) > 1 else values[0]
        for name, values in grouped.items()
    }


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
