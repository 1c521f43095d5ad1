from tests.support.results import evaluate_expression
from tonewright.functions.labels import encode_label, is_valid_label, strip_quotes


def test_strip_quotes_removes_quotes_at_any_position(spark):
    assert evaluate_expression(
        spark, strip_quotes("value"), ['"2"', ' 1"0 ', "", None]
    ) == ["2", " 10 ", "", None]


def test_encode_label_parses_decimal_formats(spark):
    expected = {
        "1": 0.0,
        '"2"': 1.0,
        " 2.0\t": 1.0,
        "02": 1.0,
        "+1.": 0.0,
        ".2e1": 1.0,
        "5": 4.0,
        "1.5": 0.5,
    }
    assert evaluate_expression(spark, encode_label("value"), list(expected)) == list(
        expected.values()
    )


def test_encode_label_returns_null_for_malformed_input(spark):
    malformed_labels = [None, "", " ", "good", "2d", "0x1p1", "NaN", "1 2", "٢", "."]
    assert evaluate_expression(spark, encode_label("value"), malformed_labels) == [
        None
    ] * len(malformed_labels)


def test_only_one_and_two_are_valid_labels(spark):
    actual = evaluate_expression(
        spark, is_valid_label(encode_label("value")), ["1", "2", "0", "1.5", "x", None]
    )
    assert actual == [True, True, False, False, False, False]
