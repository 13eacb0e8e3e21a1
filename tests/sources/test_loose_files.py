"""All archives and filings built in this module, including the corrupt ones, are synthetic test data."""

import io
import random
import re
import subprocess
import sys
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from tests.comparing import collect_sorted_rows
from tests.zipping import build_zip_archive
from wattledger.plans.emissions.hourly import inventory_emission_archives
from wattledger.sources import archives, loose_files
from wattledger.sources.archives import (
    explode_archive_lines,
    archive_members,
    get_archive_errors,
    unzip_archives,
)
from wattledger.sources.filings import read_filing_facts
from wattledger.sources.loose_files import list_files, with_content
from wattledger.sources.task_files import open_range

FILING = '<xbrl><context id="c"><period><instant>2021-12-31</instant></period></context><a contextRef="c">{}</a></xbrl>'


@pytest.fixture
def delivered(spark, tmp_path):
    """Return a helper that writes files in name order to a folder whose name needs escaping, then lists them."""
    folder = tmp_path / "año 50% #1"

    def write_and_list_files(kind: str, contents: dict[str, bytes]):
        for name, content in sorted(contents.items()):
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(content)
        return list_files(spark, folder, kind)

    write_and_list_files.folder = folder
    return write_and_list_files


def test_archives_streamed_from_files_match_archives_read_from_table(
    frame, delivered, monkeypatch
):
    inner_zip = build_zip_archive(
        {
            "b.csv": b"h\n2\n3\n",
            "deep.zip": build_zip_archive({"c.csv": b"h\n4\n"}),
            "none.csv": b"",
        }
    )
    members = {"a.csv": b"h\n1\n", "notes.txt": b"x", "in.zip": inner_zip}
    valid_zips = [
        build_zip_archive(members, method)
        for method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA)
    ]
    payloads = [
        *valid_zips,
        b"preamble" + valid_zips[0],
        valid_zips[0].replace(b"h\n4\n", b"h\n5\n"),
        valid_zips[1][:-9],
        b"junk",
    ]
    from_table_df = unzip_archives(
        frame("file_id long, payload binary", enumerate(payloads, start=1))
    ).cache()
    monkeypatch.setattr(archives, "INFLATED_AT_ONCE", 0)
    from_files_df = unzip_archives(
        delivered(
            "archive",
            {f"{index}.zip": payload for index, payload in enumerate(payloads)},
        )
    ).cache()
    assert collect_sorted_rows(
        explode_archive_lines(from_files_df)
    ) == collect_sorted_rows(explode_archive_lines(from_table_df))
    assert Counter(
        row.line for row in explode_archive_lines(from_files_df).collect()
    ) == dict.fromkeys("1234", 4)
    assert collect_sorted_rows(get_archive_errors(from_files_df).select("file_id")) == [
        (5,),
        (6,),
        (7,),
    ]


def test_members_are_referenced_by_byte_range_and_truncation_after_listing_raises_storage_error(
    delivered,
):
    monthly_files = {
        f"{month}.csv": random.Random(month).randbytes(20_000) for month in range(24)
    }
    content = build_zip_archive({"year.zip": build_zip_archive(monthly_files)})
    files_df = delivered("archive", {"2019/xa.zip": content})
    members = archive_members(files_df).collect()
    assert all(member.packed is None for member in members)
    assert {
        row.member_name: content[row.start : row.start + row.packed_size]
        for row in members
    } == monthly_files
    (delivered.folder / "2019/xa.zip").write_bytes(b"")
    with pytest.raises(PythonException, match="StorageError"):
        unzip_archives(files_df).collect()


def test_only_selected_filings_are_opened_and_content_is_not_shuffled(
    delivered, frame, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    files_df = delivered(
        "filing",
        {
            f"2021/{filer_id}_a.xbrl": FILING.format(filer_id).encode()
            for filer_id in range(1, 5)
        },
    )
    # Truncate an unselected filing so that the job fails if it is opened.
    (delivered.folder / "2021/2_a.xbrl").write_bytes(b"")
    facts_df = read_filing_facts(files_df, frame("file_id long", [(1,), (4,)]))
    assert collect_sorted_rows(facts_df.select("filer_id", "value")) == [
        (1, "1"),
        (4, "4"),
    ]
    plan = facts_df._sc._jvm.PythonSQLUtils.explainString(
        facts_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = "".join(re.findall(r"\) Exchange\nInput.*", plan))
    assert "path#" in shuffle_inputs and "content#" not in shuffle_inputs


def test_hadoop_filesystem_fallback_returns_same_content(delivered, monkeypatch):
    contents = {"1.csv": "Cañón".encode("utf-8-sig"), "2.csv": b"\xff"}
    expected = [(1, "Cañón"), (2, "\N{REPLACEMENT CHARACTER}")]
    assert (
        collect_sorted_rows(with_content(delivered("sheet", contents), "file_id"))
        == expected
    )
    monkeypatch.setattr(loose_files, "tasks_can_open", lambda _: False)
    assert (
        collect_sorted_rows(delivered("sheet", contents).select("file_id", "content"))
        == expected
    )


def test_open_range_works_on_executors_without_package_installed(tmp_path):
    (tmp_path / "digits").write_bytes(b"0123456789")
    assertion = f"assert pickle.load(sys.stdin.buffer)('file:{tmp_path}/digits', 2, 3).read() == b'234'"
    script = f"import pickle, sys; sys.modules['wattledger'] = None; {assertion}"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(open_range),
        cwd=tmp_path,
        check=True,
    )


def test_archive_inventory_matches_stdlib_zipfile(spark, medium):
    def walk_archive(payload: bytes):
        archive = zipfile.ZipFile(io.BytesIO(payload))
        for entry in archive.infolist():
            if entry.filename.endswith(".zip"):
                yield from walk_archive(archive.read(entry))
            elif entry.filename.endswith(".csv"):
                yield entry.filename, entry.compress_size, entry.file_size, entry.CRC

    files = pq.read_table(
        f"{medium.folder}/source_files.parquet", filters=[("kind", "=", "archive")]
    ).to_pylist()
    valid_files = [
        file for file in files if zipfile.is_zipfile(io.BytesIO(file["payload"] or b""))
    ]
    expected = [
        (file["file_id"], *member)
        for file in valid_files
        for member in walk_archive(file["payload"])
    ]
    copy_counts = Counter(member[-2:] for member in expected)
    inventory_df = inventory_emission_archives(spark, medium)
    actual = collect_sorted_rows(
        inventory_df.filter("problem IS NULL").drop("member_place", "problem")
    )
    assert expected and actual == sorted(
        (*member, copy_counts[member[-2:]]) for member in expected
    )
    assert inventory_df.filter("problem IS NOT NULL AND copies IS NULL").count() == len(
        files
    ) - len(valid_files)
