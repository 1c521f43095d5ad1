import bz2

import pytest

from tonewright.sources.text_files import read_labeled, read_lines

# Synthetic lines; the last one is intentionally malformed.
PLAIN_LINES = ["label,title,text", "", '"2","Nice","Café, 👍"']
COMPRESSED_LINES = ['"2","Nice","Café, 👍"', '"1","short"', ' "1","cut']


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a.csv").write_bytes("\r\n".join(PLAIN_LINES).encode())
    (tmp_path / "b.csv.bz2").write_bytes(
        bz2.compress("".join(f"{line}\n" for line in COMPRESSED_LINES).encode())
    )
    return str(tmp_path)


def test_reads_plain_and_compressed_lines_unchanged(spark, folder):
    assert sorted(row.value for row in read_lines(spark, folder).collect()) == sorted(
        PLAIN_LINES + COMPRESSED_LINES
    )


def test_each_non_empty_line_is_one_record(spark, folder):
    records = read_labeled(spark, folder).orderBy("label").collect()
    assert records == [
        (None, None),
        ("1", None),
        ("2", "Café, 👍"),
        ("2", "Café, 👍"),
        ("label", "text"),
    ]


def test_split_mode_truncates_text_at_comma(spark, folder):
    assert read_labeled(spark, f"{folder}/a.csv", mode="split").collect() == [
        ("label", "text"),
        ("2", '"Café'),
    ]
