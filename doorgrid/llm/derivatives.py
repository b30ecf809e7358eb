"""Convert WARC response records into metadata (WAT) and plain-text (WET) archives."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from doorgrid.llm import warc
from doorgrid.llm.task_files import (
    repartition_by_file,
    publish_manifest,
    qualify_path,
    read_manifest,
)
from doorgrid.llm.web_pages import parse_response, read_page


def build_derivatives(
    archives: DataFrame, output_dir: str, compression: str = ".gz"
) -> DataFrame:
    """Write a WAT and a WET file for each archive in the ``path`` column and return the manifest.

    Every response produces a ``metadata`` record whose JSON contains the source's WARC and HTTP
    headers, its digests and their verification results, and the page title and links. A successful
    HTML or text response also produces a ``conversion`` record with the page text. Both records
    reference the response and each other. Each archive is streamed record by record in a single
    task, so no content is shuffled.

    The manifest has ``source``, ``kind``, ``name``, ``n_records``, ``n_problems`` and ``path``.
    ``compression`` is ``".gz"``, ``".zst"`` or ``""``.

    Empty pages produce empty conversion records, and long pages are not truncated. Headers missing
    from the source are omitted. Duplicate responses each get records with unique ids. Corrupt
    records produce only a metadata record describing the error. Null paths are skipped, duplicate
    paths are read once, and empty input produces an empty manifest. Other columns are ignored.
    """
    spark = archives.sparkSession
    output_uri = qualify_path(spark, output_dir)
    run_ts = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield pa.RecordBatch.from_pylist(
                _convert_archive(path, output_uri, compression, run_ts)
            )

    manifest_df = repartition_by_file(
        archives.select("path").dropna().distinct()
    ).mapInArrow(
        convert_partition,
        "source string, kind string, name string, n_records long, n_problems long",
    )
    publish_manifest(manifest_df, output_dir)
    return read_manifest(spark, output_dir)


def _convert_archive(
    path: str, output_dir: str, compression: str, run_ts: str
) -> list[dict]:
    n_wat = n_wet = n_problems = 0
    with (
        warc.RecordWriter(output_dir, f".warc.wat{compression}") as wat,
        warc.RecordWriter(output_dir, f".warc.wet{compression}") as wet,
    ):
        for writer in (wat, wet):
            writer.write(_build_warcinfo(writer.name, path, run_ts))
        for record_idx, source in enumerate(warc.file_records(path)):
            fields = warc.fields_to_dict(source.headers)
            if fields.get("warc-type") != "response" and not source.problem:
                continue
            metadata, text = _extract_metadata_and_text(source, fields)
            metadata["source"] = {
                "file": posixpath.basename(path),
                "record": record_idx,
            }
            metadata_id, text_id = (
                warc.record_id(path, str(record_idx), k) for k in ("wat", "wet")
            )
            common_headers = {
                "WARC-Date": fields.get("warc-date", run_ts),
                "WARC-Target-URI": fields.get("warc-target-uri"),
                "WARC-Refers-To": fields.get("warc-record-id"),
            }
            if text is not None:
                headers = _build_record_headers(
                    text_id, metadata_id, "text/plain; charset=utf-8"
                )
                wet.write(
                    warc.new_record(
                        "conversion",
                        common_headers | headers,
                        text.encode(errors="replace"),
                    )
                )
                n_wet += 1
            headers = _build_record_headers(
                metadata_id, None if text is None else text_id, "application/json"
            )
            wat.write(
                warc.new_record(
                    "metadata", common_headers | headers, json.dumps(metadata).encode()
                )
            )
            n_wat, n_problems = n_wat + 1, n_problems + bool(metadata["problem"])
    return [
        {
            "source": path,
            "kind": kind,
            "name": name,
            "n_records": count,
            "n_problems": n_problems,
        }
        for kind, name, count in (("wat", wat.name, n_wat), ("wet", wet.name, n_wet))
    ]


def _build_record_headers(
    record_id: str, concurrent_id: str | None, content_type: str
) -> dict:
    return {
        "WARC-Record-ID": record_id,
        "WARC-Concurrent-To": concurrent_id,
        "Content-Type": content_type,
    }


def _build_warcinfo(name: str, source: str, run_ts: str) -> warc.Record:
    headers = _build_record_headers(
        warc.record_id(name), None, "application/warc-fields"
    )
    body = f"software: doorgrid\r\nformat: WARC File Format 1.1\r\nsource: {source}\r\n"
    fields = {"WARC-Date": run_ts, "WARC-Filename": name, **headers}
    return warc.new_record("warcinfo", fields, body.encode())


def _extract_metadata_and_text(
    source: warc.Record, fields: dict[str, str]
) -> tuple[dict, str | None]:
    """Return a response's metadata and its text, which is ``None`` if unavailable."""
    metadata = {"warc_headers": source.headers, "problem": source.problem}
    if source.problem:
        return metadata, None
    metadata["block_digest"] = _verify_digest(
        source.block, fields.get("warc-block-digest")
    )
    try:
        response = parse_response(source.block)
        expected_digest = fields.get("warc-payload-digest")
        metadata["payload_digest"] = _verify_digest(response.payload, expected_digest)
        metadata |= {"status": response.status, "http_headers": response.headers}
        page = read_page(response)
    except ValueError as exc:
        return metadata | {"problem": str(exc)}, None
    if False in (
        metadata["block_digest"]["holds"],
        metadata["payload_digest"]["holds"],
    ):
        metadata["problem"] = "digest mismatch"
    if page is None:
        return metadata, None
    metadata |= {"title": page.title, "links": page.links}
    return metadata, (
        page.text if 200 <= response.status < 300 and not metadata["problem"] else None
    )


def _verify_digest(content: bytes, stated: str | None) -> dict:
    """Verify a digest. ``holds`` is null if it is missing or uses another algorithm or encoding."""
    computed = warc.digest(content)
    is_comparable = stated is not None and len(stated) == len(computed)
    is_match = stated.lower() == computed.lower() if is_comparable else None
    return {"stated": stated, "computed": computed, "holds": is_match}
