"""Detect and redact credentials using only column expressions, so no shuffle is needed.

Three regex patterns match common credential formats. Any other long token is treated as a secret if it
passes the tests in :mod:`tonewright.llm.filters.randomness`.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tonewright.llm.columns import let, prefix_scan, text_or_empty, temp_column_name
from tonewright.llm.filters.randomness import select_by_fdr, structure_p_value


@dataclass(frozen=True)
class SecretPattern:
    """A regex matched left to right without overlaps. ``group`` captures the secret and must end the match.

    Matches whose secret is shorter than ``min_length`` are dropped, and their text is not searched again.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Candidate tokens for the randomness tests, which have too little statistical power on shorter tokens.
RANDOM_TOKEN_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}")


def secret_spans(
    text: Column | str,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
    false_discovery_rate: float = 0.01,
) -> Column:
    """Return the secrets detected in a text as an array of ``(kind, start, end, secret_start)`` structs.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each span covers a full match.
    The secret itself begins at ``secret_start``, which for an assignment is after the name. Spans are
    sorted by start, then by pattern with ``random`` last, and spans of different kinds may overlap.
    ``false_discovery_rate`` bounds the expected fraction of false positives among a text's ``random``
    spans. Null and empty texts have no spans, and long texts are not truncated.
    """
    kinds = lit([pattern.kind for pattern in (*patterns, RANDOM_TOKEN_PATTERN)])

    def with_sort_keys(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda match: _named_struct(
                start=match["start"], rank=lit(rank), match=match
            ),
        )

    def to_span(entry: Column) -> Column:
        end = entry["match"]["end"]
        length = F.length(entry["match"]["secret"])
        return _named_struct(
            kind=get(kinds, entry["rank"]),
            start=entry["start"],
            end=end,
            secret_start=end - length,
        )

    def with_p_value(match: Column) -> Column:
        return _named_struct(p_value=structure_p_value(match["secret"]), match=match)

    def find_spans(text_col: Column) -> Column:
        random_matches = select_by_fdr(
            transform(_find_matches(text_col, RANDOM_TOKEN_PATTERN), with_p_value),
            false_discovery_rate,
        )["match"]
        matches = [
            *(_find_matches(text_col, pattern) for pattern in patterns),
            random_matches,
        ]
        return transform(
            sort_array(concat(*map(with_sort_keys, matches, range(len(matches))))),
            to_span,
        )

    return let(text_or_empty(text), find_spans)


def scan_secrets(
    docs: DataFrame, text: str = "text", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Add or replace a ``secrets`` column containing each row's :func:`secret_spans`.

    Rows are scanned independently, so duplicate rows get the same result and empty input gives empty output.
    """
    return docs.withColumn(
        "secrets", secret_spans(text, false_discovery_rate=false_discovery_rate)
    )


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = 0.01,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret with ``placeholder``, merging overlapping or adjacent secrets.

    If ``length_column`` is given, it is set to the new character count for redacted rows. All rows and
    other columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact(secrets: Column) -> Column:
        return when(
            size(secrets) > 0,
            array_join(_text_outside_spans(text_or_empty(text), secrets), placeholder),
        )

    redacted_col = temp_column_name()
    updates = {text: coalesce(redacted_col, text)}
    if length_column:
        updates[length_column] = coalesce(F.length(redacted_col), length_column)
    spans = secret_spans(text, false_discovery_rate=false_discovery_rate)
    secrets = sort_array(
        transform(
            spans,
            lambda span: _named_struct(start=span["secret_start"], end=span["end"]),
        )
    )
    return (
        docs.withColumn(redacted_col, let(secrets, redact))
        .withColumns(updates)
        .drop(redacted_col)
    )


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """Return ``(secret, start, end)`` for each match. Offsets are cumulative sums of match and gap lengths."""

    def to_match_struct(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return _named_struct(secret=secret, start=end - F.length(match), end=end)

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern.regex), 1, size(matches))
        ).otherwise(matches)
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
            add,
        )
        return F.filter(
            zip_with(matches, ends, to_match_struct),
            lambda m: F.length(m["secret"]) >= pattern.min_length,
        )

    return let(regexp_extract_all(text, lit(pattern.regex), 0), locate_matches)


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after ``spans``, which must be sorted by start."""
    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    gaps = zip_with(
        starts,
        array_append(spans["start"], F.length(text)),
        lambda a, b: _named_struct(start=a, end=b),
    )
    segments = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )

    # Index into a character array, since substring would rescan the UTF-8 text from the start for every gap.
    def extract_text(characters: Column, gap: Column) -> Column:
        gap_characters = transform(
            sequence(gap["start"], gap["end"] - 1), lambda i: get(characters, i)
        )
        return when(
            gap["start"] < gap["end"], array_join(gap_characters, "")
        ).otherwise("")

    return let(
        split(text, ""),
        lambda characters: transform(
            segments, lambda gap: extract_text(characters, gap)
        ),
    )


def _named_struct(**columns: Column) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))
