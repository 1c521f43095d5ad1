"""Transform raw lines and reviews into cleaned, labelled tables."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    raise_error,
    when,
)

from tonewright.functions.fields import count_fields, parse_line
from tonewright.functions.labels import GOOD, encode_label, is_valid_label
from tonewright.functions.text import (
    STOP_WORDS,
    normalize_text,
    remove_stopwords,
    tokenize,
)

OK = "ok"
MALFORMED = "malformed"
SHORT = "short"
BAD_LABEL = "bad_label"


def add_row_id(df: DataFrame, name: str = "index") -> DataFrame:
    """Add a unique, non-negative 64-bit ID to each row without a shuffle.

    IDs depend on the input's partitioning and row order, so materialize the result before relying on them.
    """
    return df.withColumn(name, monotonically_increasing_id())


def with_line_status(lines: DataFrame, mode: str = "split") -> DataFrame:
    """Parse each ``line`` and add its encoded ``label``, raw ``text`` and validation ``status``.

    The status is ``malformed`` for invalid quoting (only in mode ``"csv"``), ``short`` for fewer
    than three fields, ``bad_label`` for a label other than 1 or 2, and otherwise ``ok``.
    """
    label = encode_label("label")
    status = (
        when(isnull("label") & isnotnull("line"), MALFORMED)
        .when(isnull("text"), SHORT)
        .when(~is_valid_label(label), BAD_LABEL)
        .otherwise(OK)
    )
    return lines.select("*", *parse_line("line", mode)).withColumns(
        {"label": label, "status": status}
    )


def clean_lines(
    lines: DataFrame, mode: str = "split", on_bad: str = "quarantine"
) -> DataFrame:
    """Clean the valid lines of a batch or streaming DataFrame and flag the invalid ones.

    Valid rows get a ``label``, normalised ``text`` and a null ``line``. Invalid rows keep only the
    raw line, with the reason in ``status``; with ``on_bad="error"`` they fail the job.
    """
    if on_bad not in ("quarantine", "error"):
        raise ValueError(f"on_bad must be 'quarantine' or 'error', not {on_bad!r}")
    is_valid = col("status") == OK
    label = when(is_valid, col("label"))
    if on_bad == "error":
        label = label.otherwise(
            raise_error(format_string("Bad line (%s): %s", "status", "line"))
        )
    return with_line_status(lines, mode).withColumns(
        {
            "label": label,
            "text": when(is_valid, normalize_text("text")),
            "line": when(~is_valid, col("line")),
        }
    )


@dataclass(frozen=True)
class StoredLines:
    """Cleaned lines stored in a directory partitioned by ``status``."""

    rows: DataFrame

    @property
    def prepared(self) -> DataFrame:
        """The valid rows, with ``label`` and ``text``."""
        return self.rows.filter(col("status") == OK).drop("status", "line")

    @property
    def quarantine(self) -> DataFrame:
        """The rejected rows, with the raw ``line`` and the rejection ``reason``."""
        rejected = self.rows.filter(col("status") != OK)
        return rejected.drop("label", "text").withColumnRenamed("status", "reason")


def prepare_corpus(
    lines: DataFrame,
    folder: str,
    mode: str = "split",
    on_bad: str = "quarantine",
    partition_by: Sequence[str] = (),
) -> StoredLines:
    """Write valid and quarantined rows to Parquet in one pass. Fails if ``folder`` exists."""
    cleaned = clean_lines(lines, mode, on_bad)
    cleaned.write.partitionBy(*partition_by, "status").parquet(folder)
    return StoredLines(lines.sparkSession.read.schema(cleaned.schema).parquet(folder))


def validate_lines(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count, per group, valid lines, invalid lines and lines that splitting on commas may truncate."""
    status = col("status")
    is_valid = status == OK
    return (
        with_line_status(lines)
        .groupBy(*by)
        .agg(
            count("*").alias("n_lines"),
            count_if(status == SHORT).alias("n_short"),
            count_if(status == BAD_LABEL).alias("n_bad_label"),
            count_if(is_valid).alias("n_usable"),
            count_if(is_valid & (col("label") == GOOD)).alias("n_good"),
            count_if(is_valid & (count_fields("line") > 3)).alias("n_cut"),
        )
    )


def with_terms(df: DataFrame, stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """Tokenize ``text`` into ``terms`` and remove stop words. Rows with null text are dropped."""
    tokenized = df.filter(isnotnull("text")).withColumn("terms", tokenize("text"))
    return tokenized.withColumn("terms", remove_stopwords("terms", stop_words))


def labelled_corpus(
    df: DataFrame,
    id_column: str,
    label: Column | None = None,
    stop_words: Collection[str] = STOP_WORDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a corpus of ``id``, ``label``, ``terms`` and the ``keep`` columns from a table with ``text``.

    ``label`` gives the class as 0 or 1; by default it is derived from the raw ``label`` column. Rows
    with null text or an invalid label are dropped. Texts are not deduplicated.
    """
    label = encode_label("label") if label is None else label.cast("double")
    valid_rows = with_terms(df.filter(is_valid_label(label)), stop_words)
    return valid_rows.select(
        col(id_column).alias("id"), label.alias("label"), "terms", *keep
    )


def get_deduplicated_review_terms(feed: DataFrame) -> DataFrame:
    """Return ``review_id`` and ``terms`` for reviews with non-null text, deduplicated by ``review_id``."""
    reviews = (
        feed.filter(isnotnull("text"))
        .select("review_id", "text")
        .dropDuplicates(["review_id"])
    )
    return with_terms(reviews).drop("text")
