"""Telling machine-made random strings from words and identifiers, with built-in functions alone.

A token is read in the smallest encoding that has all its characters, and takes three tests:
chi-squared uniformity over that alphabet, the number of runs of one character class, and the serial
correlation of its symbols. Each gives a score that is about standard normal for a random string and
grows with the root of the length for a structured one.
"""

import math
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    cbrt,
    coalesce,
    exp,
    length,
    lit,
    octet_length,
    position,
    regexp_count,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tonewright.llm.columns import let, total

# The alphabets of common encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "BASE36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}

# Each score of mildly structured text, per root of its length. Words, paths and identifiers score
# higher, so p-values that assume these figures err towards finding nothing.
_STRUCTURED_TEXT_EFFECTS = {"uniformity": 0.5, "runs": 0.7, "serial": 0.1}

# The 99.9% point of chi-squared with three degrees of freedom: one random string in 1,000 fails the battery.
_CHI_SQUARED_THRESHOLD = 16.27

_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def run_randomness_tests(token: Column) -> Column:
    """The ``encoding`` of a token of two or more characters, and its three scores; null if no encoding fits."""

    def scores(encoding: Column) -> Column:
        results = struct(
            encoding["name"].alias("encoding"),
            _uniformity_score(token, encoding).alias("uniformity"),
            _runs_score(token, encoding).alias("runs"),
            _serial_correlation_score(token, encoding).alias("serial"),
        )
        return when(encoding.isNotNull(), results)

    fitting = (
        when(token.rlike(f"^[{re.escape(a)}]+$"), _encoding_struct(name, a))
        for name, a in ENCODINGS.items()
    )
    return let(coalesce(*fitting), scores)


def structure_p_value(token: Column) -> Column:
    """The chance that structured text of this length would look as random; 1 if the token fails the battery.

    Short tokens cannot get small values, because the tests cannot tell them from text.
    """
    effect = math.hypot(*_STRUCTURED_TEXT_EFFECTS.values())

    def p_value(scores: Column) -> Column:
        combined = sum(
            scores[test] * (shift / effect)
            for test, shift in _STRUCTURED_TEXT_EFFECTS.items()
        )
        passes = (
            sum(scores[test] ** 2 for test in _STRUCTURED_TEXT_EFFECTS)
            <= _CHI_SQUARED_THRESHOLD
        )
        return when(
            passes, _normal_cdf(combined - effect * sqrt(length(token)))
        ).otherwise(1.0)

    return let(run_randomness_tests(token), p_value)


def select_by_fdr(candidates: Column, rate: float) -> Column:
    """The Benjamini-Hochberg selection from an array of structs whose first field is ``p_value``."""

    def select(ranked: Column) -> Column:
        passing = transform(
            ranked,
            lambda x, i: when(x["p_value"] * F.size(ranked) <= rate * (i + 1), i + 1),
        )
        return F.slice(ranked, 1, coalesce(array_max(passing), lit(0)))

    return let(sort_array(candidates), select)


def _encoding_struct(name: str, alphabet: str) -> Column:
    """An encoding, with the chances that two and that three of its random symbols are of one class."""
    counts = [
        len(set(alphabet) & set(kind))
        for kind in (digits, ascii_uppercase, ascii_lowercase)
    ]
    shares = [count / len(alphabet) for count in (*counts, len(alphabet) - sum(counts))]
    two, three = (sum(share**n for share in shares) for n in (2, 3))
    fields = {
        "name": name,
        "alphabet": alphabet,
        "size": float(len(alphabet)),
        "two_alike": two,
        "three_alike": three,
    }
    return struct(*(lit(value).alias(field) for field, value in fields.items()))


def _uniformity_score(token: Column, encoding: Column) -> Column:
    """Chi-squared of the symbol counts, made normal by Wilson and Hilferty's cube root."""
    n = octet_length(token)
    squares = transform(
        split(encoding["alphabet"], ""),
        lambda s: (n - octet_length(replace(token, s))) ** 2,
    )
    freedom = encoding["size"] - 1
    variance = 2 / (9 * freedom)
    return (
        cbrt((total(squares) * encoding["size"] / n - n) / freedom) - 1 + variance
    ) / sqrt(variance)


def _runs_score(token: Column, encoding: Column) -> Column:
    """By how many standard deviations the runs of digits, capitals, small letters and signs are too few."""
    gaps = octet_length(token) - 1
    two = encoding["two_alike"]
    three = encoding["three_alike"]
    variance = gaps * two * (1 - two) + (gaps - 1) * 2.0 * (three - two * two)
    return (1 + gaps * (1 - two) - regexp_count(token, lit(_CLASS_RUN_PATTERN))) / sqrt(
        variance
    )


def _serial_correlation_score(token: Column, encoding: Column) -> Column:
    """The correlation of each symbol's value with the next one's, in standard deviations."""
    size = encoding["size"]
    gaps = octet_length(token) - 1
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, encoding["alphabet"]) - (size + 1) / 2,
    )
    products = let(
        centred,
        lambda x: zip_with(
            F.slice(x, 1, gaps), F.slice(x, 2, gaps), lambda a, b: a * b
        ),
    )
    return total(products) / ((size * size - 1) / 12 * sqrt(gaps))


def _normal_cdf(z: Column) -> Column:
    """A logistic approximation that is off by less than 0.0002 (Bowling and others, 2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3))
