"""Test that WARC archives round-trip their pages and are byte-identical across runs."""

import gzip
import re
from hashlib import sha256
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import PythonException

from daybook.llm.warc import WarcConfig, read_warc, write_warc
from tests.llm.texts import generate_text
from tests.support import values

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = WarcConfig(shard_bytes=60_000, file_bytes=9_000)


def generate_pages() -> list[tuple]:
    """Generate synthetic pages, a third of which have identical HTML."""
    rng = Random(19)
    duplicate_html = generate_text(rng, 40)
    return [
        (
            n,
            f"https://example.org/{n}",
            duplicate_html if n % 3 == 1 else generate_text(rng, n % 99),
        )
        for n in rng.sample(range(-300, 600), 900)
    ]


def read_archive_bytes(archive_dir) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def test_files_are_sorted_size_limited_deterministic_and_match_manifest(
    spark, table, tmp_path
):
    pages = generate_pages()
    manifest = (
        write_warc(table(pages, PAGE_SCHEMA), str(tmp_path / "a"), SMALL_LAYOUT)
        .orderBy("file")
        .collect()
    )
    write_warc(
        table(pages[::-1], PAGE_SCHEMA).repartition(7),
        str(tmp_path / "b c"),
        SMALL_LAYOUT,
    )

    files = read_archive_bytes(tmp_path / "a")
    assert files == read_archive_bytes(tmp_path / "b c")
    assert {entry.file: (entry.bytes, entry.sha256) for entry in manifest} == {
        name: (len(data), sha256(data).hexdigest()) for name, data in files.items()
    }
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert 5 < len({name[:11] for name in files}) < len(files) / 2
    assert all(
        prev.last_page_id < curr.first_page_id for prev, curr in pairwise(manifest)
    )
    decompressed = b"".join(gzip.decompress(files[name]) for name in sorted(files))
    assert list(map(int, re.findall(rb"\r\nPage-ID: (-?\d+)", decompressed))) == list(
        range(-300, 600)
    )
    referenced_ids = set(re.findall(rb"Refers-To: (\S+)", decompressed))
    assert referenced_ids < set(re.findall(rb"Record-ID: (\S+)", decompressed))

    records = {
        row.page_id: row for row in read_warc(spark, str(tmp_path / "b c")).collect()
    }
    for page_id, url, html in pages:
        record = records[page_id]
        is_revisit = page_id % 3 == 1 and page_id != -299
        assert (record.url, record.refers_to) == (url, -299 if is_revisit else None)
        assert (records[-299] if is_revisit else record).payload == html.encode()
        assert record.payload_digest == sha256(html.encode()).hexdigest()
        assert record.payload_bytes == len(html)


def test_handles_edge_case_rows(spark, table, tmp_path):
    large_html = generate_text(Random(20), 400_000)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, None, None),
        (2, "a b\r\nX: y", ""),
        (3, "u", warc_like_html),
        (3, "u", warc_like_html),
    ]
    rows += [
        (4, "u", large_html),
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (None, "u", "lost"),
    ]
    rows += [(8, "u", "é" * 50), (7, None, "é" * 50)]
    write_warc(
        table((row + (0,) for row in rows), f"{PAGE_SCHEMA}, digest long"),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    columns = "page_id", "url", "record_type", "payload_bytes", "payload"
    assert values(read_warc(spark, str(tmp_path)), *columns) == [
        (1, "urn:page:1", "response", 0, b""),
        (2, "a%20b%0D%0AX:%20y", "response", 0, b""),
        (3, "u", "response", len(warc_like_html) + 1, warc_like_html.encode()),
        (4, "u", "response", len(large_html), large_html.encode()),
        (5, "u", "response", 99, b"x" * 99),
        (6, "u", "response", 99, b"x" * 99),
        (7, "urn:page:7", "response", 100, "é".encode() * 50),
        (8, "u", "revisit", 100, None),
    ]


def test_rejects_uncommitted_reads_and_overwrites_of_committed_archive(
    spark, table, tmp_path
):
    # Simulate partial output left by an interrupted run.
    (tmp_path / "shard-00000-00000.warc.gz").write_bytes(b"torn")
    (tmp_path / "shard-00009-00000.warc.gz").write_bytes(b"stray")
    (tmp_path / "_manifest" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(table([(1, "u", "page")], PAGE_SCHEMA), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_warc(table([(2, "u", "other")], PAGE_SCHEMA), str(tmp_path))
    assert values(read_warc(spark, str(tmp_path)), "payload") == [b"page"]


@pytest.mark.parametrize(
    "damage", [lambda data: data.replace(b"two", b"2wo"), lambda data: b""]
)
def test_detects_corrupt_archive(spark, table, tmp_path, damage):
    write_warc(table([(1, "u", "one"), (2, "u", "two")], PAGE_SCHEMA), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(gzip.compress(damage(gzip.decompress(file.read_bytes()))))
    with pytest.raises(PythonException, match="damaged record|instead of 2"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, table, tmp_path):
    assert values(write_warc(table([], PAGE_SCHEMA), str(tmp_path))) == []
    assert values(read_warc(spark, str(tmp_path))) == []
