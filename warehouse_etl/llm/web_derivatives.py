"""Metadata and plain-text records derived from archived web responses (WARC 1.1)."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_etl.llm.text_batches import text_slices

_HIDDEN = re.compile(r"<(script|style|template|noscript|head)\b|<!(--|\[CDATA\[)", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head")}
_ENDS |= {"--": re.compile("-->"), "[cdata[": re.compile(r"\]\]>")}
_BREAKS = re.compile(r"<(?:/?(?:p|div|article|section|header|footer|nav|aside|main|h[1-6]|li|ul|ol|table|tr|blockquote|pre)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile("</title", re.I)
_LINK, _ADDRESS = re.compile(r"<a\b[^>]*>", re.I), re.compile(r"\shref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
_COLUMNS = "key long, warc_type string, record_id string, refers_to string, headers map<string,string>, content string"
_TYPES = pa.schema([("key", pa.int64()), ("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                    ("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())])


def _without_hidden(page: str) -> str:
    """``page`` without comments, scripts, styles and its head; what is never closed stays.

    Each kind of end is looked for only until there is none left, so the time grows with the page's
    length, whatever it holds.
    """
    kept, start, at, missing = [], 0, 0, set()
    while opening := _HIDDEN.search(page, at):
        kind = (opening[1] or opening[2]).lower()
        end = None if kind in missing else _ENDS[kind].search(page, opening.end())
        at = end.end() if end else opening.end()
        if end:
            kept += [page[start : opening.start()], " "]
            start = at
        else:
            missing.add(kind)
    return "".join([*kept, page[start:]])


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block."""
    shown = _without_hidden(page)
    last = shown.rfind(">") + 1  # no tag ends behind it
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", shown[:last])) + shown[last:])
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def _title_and_links(page: str) -> tuple[str | None, list[str]]:
    tags = page[: page.rfind(">") + 1]
    title = _TITLE.search(tags)
    end = _TITLE_END.search(page, title.end()) if title else None
    addresses = (_ADDRESS.search(link[0]) for link in _LINK.finditer(tags))
    return page[title.end() : end.start()] if end else None, [a[1] for a in addresses if a]


def _unchunked(body: bytes) -> bytes:
    """The body behind HTTP's chunked transfer coding; one that is not cut into chunks stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at, at + 1000)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
        if not size:
            break
    return b"".join(parts) if parts else body


def _decoded(body: bytes, sent: dict[str, str]) -> bytes:
    """The body as the page's author wrote it: without chunks and gzip or deflate compression, as far as it can be read."""
    if "chunked" in sent.get("transfer-encoding", "").lower():
        body = _unchunked(body)
    coding = sent.get("content-encoding", "").lower()
    for window in {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}.get(coding, ()):
        try:
            return zlib.decompressobj(window).decompress(body)
        except zlib.error:  # stored without its compression, or deflated without a header
            pass
    return body


def _digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode()).digest()).decode()


def _derived(key: int | None, headers: dict[str, str], block: bytes) -> Iterator[dict]:
    """The metadata record of one response and, if it holds text, its conversion record."""
    source = headers.get("WARC-Record-ID", "")
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    own_name = source or f"{key} {hashlib.sha1(repr(sorted(headers.items())).encode() + block).hexdigest()}"
    sent = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines[1:]) if colon}
    kind = sent.get("content-type", "")
    body = _decoded(body, sent)
    charset = _CHARSET.search(kind)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset no one knows
        page = body.decode("utf-8", "replace")
    is_html = "html" in kind.lower()
    title, links = _title_and_links(page) if is_html else (None, [])
    fields = [("source-" + name.lower(), headers[name]) for name in sorted(headers) if name.endswith("Digest")]
    fields += [("http-status", lines[0])] + [("http-" + name, sent[name]) for name in sorted(sent)]
    fields += [("title", " ".join(html.unescape(title).split()))] if title is not None else []
    fields += [("outlink", html.unescape(link)) for link in links]
    contents = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields))}
    if is_html or kind.lower().startswith("text/"):
        contents["conversion"] = ("text/plain; charset=utf-8", plain_text(page) if is_html else page)
    ids = {name: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{own_name} {name}')}>" for name in contents}
    for name, (content_type, content) in contents.items():
        kept = {k: v for k, v in headers.items() if k in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")}
        linked = {"WARC-Concurrent-To": ids["conversion"]} if name == "metadata" and "conversion" in ids else {}
        own = {"WARC-Type": name, "WARC-Record-ID": ids[name], "WARC-Refers-To": source, "Content-Type": content_type,
               "WARC-Block-Digest": _digest(content), "Content-Length": str(len(content.encode()))}
        yield {"key": key, "warc_type": name, "record_id": ids[name], "refers_to": source, "headers": list((own | kept | linked).items()), "content": content}


def derive_records(responses: DataFrame) -> DataFrame:
    """Turn response records into linked metadata and conversion records.

    ``responses`` has a ``key``, the record's WARC ``headers`` (a map) and its ``block``: the HTTP
    response as bytes. Each gives a metadata record (HTTP headers, source digests, title, links)
    and, for HTML and other text, a conversion record with the plain text. Both refer to the
    response and keep its address, date and network headers; the metadata record names the
    conversion. Record ids follow from the source's, or from its key and content if it has none,
    so a repeated task gives the same ones. Chunked, gzipped and deflated bodies are decoded. A null
    block counts as empty and null headers as none: that leaves a metadata record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "block"):
                rows = zip(*(part.column(c).to_pylist() for c in ("key", "headers", "block")), strict=True)
                records = [r for key, headers, block in rows for r in _derived(key, {k: v for k, v in headers or [] if v is not None}, block or b"")]
                yield pa.RecordBatch.from_pylist(records, _TYPES)

    return responses.select(F.col("key").cast("long").alias("key"), "headers", "block").mapInArrow(run, _COLUMNS)


def as_warc(records: DataFrame) -> DataFrame:
    """Add ``record``: each record as the bytes of a WARC file."""
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n"))), "")
    return records.withColumn("record", F.encode(F.concat(F.lit("WARC/1.1\r\n"), lines, F.lit("\r\n"), "content", F.lit("\r\n\r\n")), "UTF-8"))
