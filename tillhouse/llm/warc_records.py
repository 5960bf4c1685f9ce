"""Format and parse WARC 1.1 response and revisit records for HTML pages."""

import base64
import hashlib
import uuid
from string import punctuation
from urllib.parse import quote

import pyarrow as pa

# The profile that the WARC standard defines for a revisit with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return the id and bytes of a page's WARC record: a revisit if ``original`` is set, otherwise a response."""
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    record_id = _record_id(page, digest, date)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes, start: int) -> dict:
    """Parse the WARC record at byte offset ``start``.

    Content-Length determines where the record ends, so a payload may contain arbitrary bytes, even another record.
    """
    if not data.startswith(b"WARC/", start):
        raise ValueError(f"No WARC record begins at offset {start}")
    fields, block_start = _parse_header(data, start)
    http_fields, body_start = _parse_header(data, block_start)
    block_end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = data[body_start:block_end] if fields["WARC-Type"] == "response" else None
    if not data.startswith(_BLANK_LINE, block_end) or (
        payload is not None and _digest(payload) != digest
    ):
        raise ValueError(f"The record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload,
    }


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so task retries and revisit records in other tasks compute the same value."""
    name = f"{_target_uri(page)} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or "about:blank", safe=punctuation)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in data[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)
