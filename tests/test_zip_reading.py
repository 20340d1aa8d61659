"""Check that ZIP archives read through Spark and decompressed as a stream yield the same lines as ``zipfile``."""

import io
import random
import struct
import zipfile
import zlib
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import DAY, collect_dicts
from tickloom.sources.zip_archives import read_zip_archives
from tickloom.sources.zip_stream import unzip_lines


class UnseekableStream(io.BytesIO):
    """Force ``zipfile`` to write each member's sizes in a trailing data descriptor."""

    def seek(self, *_):
        raise OSError


def make_zip(
    members: list[bytes],
    compression=zipfile.ZIP_DEFLATED,
    stream_cls=io.BytesIO,
    wide: bool = False,
) -> bytes:
    with zipfile.ZipFile(buffer := stream_cls(), "w", compression) as archive:
        for index, content in enumerate(members):
            with archive.open(f"é{index}.csv", "w", force_zip64=wide) as member:
                member.write(content)
    return buffer.getvalue()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.binary() | st.sampled_from([b"\n", b"\r", b"\r\n", "é".encode()])
        ).map(b"".join),
        max_size=3,
    ),
    st.sampled_from(
        [(), (zipfile.ZIP_STORED,), (zipfile.ZIP_DEFLATED, UnseekableStream)]
    ),
    st.booleans(),
    st.integers(1, 50),
)
def test_unzip_lines_handles_arbitrary_archives_and_chunk_sizes(
    members, zip_args, wide, chunk_size
):
    zip_bytes = make_zip(members, *zip_args, wide=wide)
    batches = unzip_lines(
        zip_bytes[offset : offset + chunk_size]
        for offset in range(0, len(zip_bytes), chunk_size)
    )
    actual = [
        (name, line_no, line)
        for _, name, start_line, lines in batches
        for line_no, line in enumerate(lines, start_line)
    ]
    readers = (
        io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", "replace")
        for content in members
    )
    assert actual == [
        (f"é{n}.csv", line_no, line.rstrip("\n"))
        for n, reader in enumerate(readers)
        for line_no, line in enumerate(reader)
    ]


def test_highly_compressed_member_yields_bounded_batches_before_next_member():
    batches = list(unzip_lines([make_zip([b"1,2.5,3\n" * 2_000_000, b"last"])]))
    sizes = [len(lines) for member_index, _, _, lines in batches if member_index == 0]
    assert (
        sum(sizes) == 2_000_000
        and max(sizes) < 150_000
        and batches[-1] == (1, "é1.csv", 0, ["last"])
    )


def test_reads_member_larger_than_two_gigabytes():
    chunk = (b"7" * 4_095 + b"\n") * 256
    num_chunks = 2_100
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    block = compressor.compress(chunk) + compressor.flush(zlib.Z_FULL_FLUSH)
    crc = reduce(lambda acc, _: zlib.crc32(chunk, acc), range(num_chunks), 0)
    compressed_data = block * num_chunks + compressor.flush()
    sizes = len(compressed_data), len(chunk) * num_chunks
    header = struct.pack(
        "<4s4xH4xIII4x", b"PK\x03\x04", zipfile.ZIP_DEFLATED, crc, *sizes
    )
    assert (
        sum(
            len(lines)
            for *_, lines in unzip_lines([header, compressed_data, make_zip([])])
        )
        == 256 * num_chunks
    )


def test_corrupt_archive_raises_bad_zip_file():
    # The archives are deliberately corrupted for this test.
    zip_bytes = make_zip([b"some trades\n" * 9], zipfile.ZIP_STORED)
    for corrupt_bytes in (
        zip_bytes[:60],
        zip_bytes.replace(b"some", b"same", 1),
        b"not a zip",
    ):
        with pytest.raises(zipfile.BadZipFile):
            list(unzip_lines([corrupt_bytes]))


def test_reads_multi_split_archive_from_hadoop_filesystem(spark, tmp_path):
    rng = random.Random(1)
    lines = [f"{n},{rng.random()}" for n in range(30_000)]
    partition_dir = (
        tmp_path
        / f"exchange_id=basalt/mkt_type=swap/symbol=A/kind=trades/archive_date={DAY}"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "day.zip").write_bytes(make_zip(["\n".join(lines).encode()]))
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.venues.link./archives", tmp_path.as_uri())
    session.conf.set("spark.sql.files.maxPartitionBytes", "30k")
    assert [
        row["line"]
        for row in collect_dicts(
            read_zip_archives(session, "viewfs://venues/archives"), "line_id"
        )
    ] == lines
