"""Parsers that extract the label and text from a ``label,title,text`` line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
)

from tonewright.functions.labels import strip_quotes

# A field is either fully quoted, with inner quotes doubled, or has no commas or quotes. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of line length.
_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_FIRST_FIELD = rf"\A({_FIELD})(?:,{_FIELD})*+\z"
_THIRD_FIELD = rf"\A{_FIELD},{_FIELD},({_FIELD})(?:,{_FIELD})*+\z"


def count_fields(line: Column | str) -> Column:
    """Count the fields in a line, treating every comma as a delimiter, even inside quotes."""
    return octet_length(line) - octet_length(replace(line, lit(","), lit(""))) + 1


def split_fields(
    line: Column | str, label_pos: int = 0, text_pos: int = 2
) -> tuple[Column, Column]:
    """Extract the label and text by position, splitting on every comma.

    Quoting is ignored, so the text is truncated at its first comma, and a comma in the title causes
    part of the title to be read as the text. Quotes are stripped from the label. Missing fields are null.
    """

    def get_field(position: int) -> Column:
        return get(split(substring_index(line, ",", position + 1), ","), position)

    return strip_quotes(get_field(label_pos)), get_field(text_pos)


def quoted_fields(line: Column | str) -> tuple[Column, Column]:
    """Extract and unquote the label and text of a CSV line. Both are null if the quoting is malformed.

    Spark's CSV reader repairs malformed lines heuristically, which would leak parts of other fields
    into the training text.
    """

    def extract_field(pattern: str) -> Column:
        matched = get(regexp_extract_all(line, lit(pattern), 1), 0)
        unquoted = regexp_replace(matched, r'\A"|"\z', "")
        return replace(unquoted, lit('""'), lit('"'))

    return extract_field(_FIRST_FIELD), extract_field(_THIRD_FIELD)


PARSE_MODES = {"split": split_fields, "csv": quoted_fields}


def parse_line(line: Column | str, mode: str) -> tuple[Column, Column]:
    """Parse a line into ``label`` and ``text``: ``"split"`` splits on every comma, ``"csv"`` respects quotes."""
    if mode not in PARSE_MODES:
        raise ValueError(
            f"Unknown parse mode {mode!r}; choose from {list(PARSE_MODES)}"
        )
    label, text = PARSE_MODES[mode](line)
    return label.alias("label"), text.alias("text")
