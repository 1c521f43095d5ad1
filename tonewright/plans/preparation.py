"""Jobs that parse, clean and split the raw lines and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_if, isnotnull, size

from tonewright.frames import union_with_source
from tonewright.functions import fields, labels, text
from tonewright.operators import corpus, sampling
from tonewright.sources.scratch import new_scratch_path
from tonewright.sources.tables import read_table, read_texts


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each training line on every comma and return its field count, label and text."""
    return read_table(spark, data_dir, "train_lines").select(
        "line_id",
        fields.count_fields("line").alias("n_fields"),
        *fields.parse_line("line", "split")
    )


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from the training labels and count total and quoted rows per resulting value."""
    unquoted_label = labels.strip_quotes("label")
    return (
        read_table(spark, data_dir, "train_reviews")
        .groupBy(unquoted_label.alias("bare_label"))
        .agg(
            count("*").alias("n_rows"),
            count_if(unquoted_label != col("label")).alias("n_quoted"),
        )
    )


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training review's unquoted label, its numeric encoding and a validity flag."""
    return (
        read_table(spark, data_dir, "train_reviews")
        .select(
            "review_id",
            labels.strip_quotes("label").alias("bare_label"),
            labels.encode_label("label").alias("label"),
        )
        .withColumn("valid", labels.is_valid_label(col("label")))
    )


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique ID to every row in the review feed, including duplicates."""
    return corpus.add_row_id(
        read_table(spark, data_dir, "review_feed").select("review_id", "text")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the training reviews and replace characters outside a-z with spaces."""
    reviews = read_table(spark, data_dir, "train_reviews")
    return reviews.select(
        "review_id", "label", text.normalize_text("text").alias("text")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training text and return the space-separated tokens and their count."""
    return _words(spark, data_dir).select(
        "review_id",
        array_join("words", " ").alias("words"),
        size("words").alias("n_words"),
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each training text and count the retained and removed tokens."""
    return (
        _words(spark, data_dir)
        .withColumn("kept", text.remove_stopwords("words"))
        .select(
            "review_id",
            array_join("kept", " ").alias("filtered"),
            size("kept").alias("n_kept"),
            (size("words") - size("kept")).alias("n_removed"),
        )
    )


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned training and test lines, quarantining invalid ones."""
    lines = _read_all_lines(spark, data_dir).select("side", "line_id", "line")
    staged = corpus.prepare_corpus(
        lines, new_scratch_path(spark, "corpus"), partition_by=["side"]
    )
    return staged.prepared.select("side", "line_id", "label", "text")


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each input file, count invalid lines and lines that splitting on commas may truncate."""
    return corpus.validate_lines(
        _read_all_lines(spark, data_dir), ["side", "file_name"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 prepared lines of each split."""

    def preview_table(table: str) -> DataFrame:
        valid_df = corpus.with_line_status(read_table(spark, data_dir, table)).filter(
            col("status") == corpus.OK
        )
        preview_df = sampling.preview(valid_df, order_by="line_id")
        return preview_df.select(
            "line_id", "label", text.normalize_text("text").alias("text")
        )

    return union_with_source(
        "side", train=preview_table("train_lines"), test=preview_table("test_lines")
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the training reviews into 70% train and 30% validation, using a fixed seed."""
    return sampling.random_split(
        read_table(spark, data_dir, "train_reviews").select("review_id")
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training review's hash bucket and 70/30 split assignment, based only on its ID."""
    return sampling.split_by_key(
        read_table(spark, data_dir, "train_reviews").select("review_id"), "review_id"
    )


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_texts(spark, data_dir, "train_reviews").filter(isnotnull("text"))
    return reviews.select("review_id", text.tokenize("text").alias("words"))


def _read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = (
        read_table(spark, data_dir, table) for table in ("train_lines", "test_lines")
    )
    return union_with_source("side", train=train, test=test)
