import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from tests.support.results import evaluate_expression
from tonewright.functions.fields import count_fields, parse_line


def parse_lines(spark, lines, mode):
    return [
        tuple(row)
        for row in evaluate_expression(spark, struct(*parse_line("value", mode)), lines)
    ]


# Synthetic lines, some intentionally malformed.
@pytest.mark.parametrize(
    ("line", "at_commas", "with_quotes"),
    [
        (
            '"2","Nice","Great sound, would buy"',
            ("2", '"Great sound'),
            ("2", "Great sound, would buy"),
        ),
        ('"1","Bad, sadly","It broke"', ("1", ' sadly"'), ("1", "It broke")),
        (
            '"2","T","Said ""wow"" twice"',
            ("2", '"Said ""wow"" twice"'),
            ("2", 'Said "wow" twice'),
        ),
        ("label,title,text", ("label", "text"), ("label", "text")),
        ('"1","short"', ("1", None), ("1", None)),
        (",,", ("", ""), ("", "")),
        ("2,a, b\\ ,c", ("2", " b\\ "), ("2", " b\\ ")),
        ('"2","Cut","off', ("2", '"off'), (None, None)),
        ('2,a,b,stray"quote', ("2", "b"), (None, None)),
    ],
)
def test_parses_label_and_text_in_split_and_csv_modes(
    spark, line, at_commas, with_quotes
):
    assert parse_lines(spark, [line], "split") == [at_commas]
    assert parse_lines(spark, [line], "csv") == [with_quotes]


@settings(max_examples=6, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é'), min_size=3, max_size=4), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert parse_lines(spark, buffer.getvalue().splitlines(), "csv") == [
        (record[0], record[2]) for record in records
    ]


def test_parses_long_line_of_quotes_and_commas_without_truncation(spark):
    line = '"2","t","' + 'a"",' * 200_000 + '"' + ",x" * 200_000
    assert parse_lines(spark, [line], "csv") == [("2", 'a",' * 200_000)]


def test_count_fields_includes_empty_and_trailing_fields(spark):
    assert evaluate_expression(
        spark, count_fields("value"), ["", "é", "a,,", '"a,b"']
    ) == [1, 1, 3, 2]


def test_rejects_unknown_parse_mode():
    with pytest.raises(ValueError, match="parse mode"):
        parse_line("value", "tsv")
