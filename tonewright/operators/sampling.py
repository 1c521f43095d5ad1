"""Splitting a table into training and validation rows, and looking at its first rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    rand,
    struct,
    substring,
    when,
)

SEED = 2018
TRAIN_FRACTION = 0.7
SLOTS = 10_000

TRAIN = "train"
VALIDATION = "validation"


def slot(key: str, seed: int = SEED) -> Column:
    """A number below ``SLOTS`` that depends on the key alone and that any SQL engine can repeat."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % SLOTS).cast("int")


def split_by_key(
    df: DataFrame, key: str, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``slot`` and ``side``. A row keeps its side on any cluster and as the table grows.

    Use the text as the key to keep copies of a text on one side.
    """
    side = when(col("slot") < round(share * SLOTS), TRAIN).otherwise(VALIDATION)
    return df.withColumn("slot", slot(key, seed)).withColumn("side", side)


def random_split(
    df: DataFrame, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` drawn for each row. The same partitions give the same split.

    Partitions are put in a fixed order first, so that a task that runs again draws the same sides.
    """
    side = when(rand(seed) < share, TRAIN).otherwise(VALIDATION)
    return df.sortWithinPartitions(*df.columns).withColumn("side", side)


def train_test_split(
    df: DataFrame,
    share: float = TRAIN_FRACTION,
    seed: int = SEED,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The training and the validation rows: by ``key`` if one is given, otherwise by :func:`random_split`."""
    if key is None:
        sides = random_split(df.select(struct("*").alias("row")), share, seed)
        train, validation = (
            sides.filter(col("side") == side).select("row.*")
            for side in (TRAIN, VALIDATION)
        )
        return train, validation
    in_train = coalesce(slot(key, seed) < round(share * SLOTS), lit(False))
    return df.filter(in_train), df.filter(~in_train)


def preview(df: DataFrame, n: int = 20, order_by: str | None = None) -> DataFrame:
    """The first ``n`` rows. With ``order_by``, each task keeps its own first ``n``; nothing is sorted."""
    return (df if order_by is None else df.orderBy(order_by)).limit(n)
