"""A lookup table of model parameters for any number of hashed features.

The most frequently used features are broadcast, up to a fixed size in bytes. The rest stay in a checkpointed
table and are joined to the texts that need them. The broadcast threshold does not affect scores.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from tonewright.llm.batches import CHUNK_BYTES, Arrays, with_computed_columns
from tonewright.llm.columns import text_or_empty, temp_column_name
from tonewright.llm.kernels import ragged
from tonewright.runtime import fits_hash_join
from tonewright.sources.scratch import checkpoint_table, stored

BROADCAST_BYTES = 16 * 2**20

_NUMBER_BYTES = 8
_LEVELS_PER_DOUBLING = 16

# Use smaller chunks because each character can start several keys, and each lookup returns a full row of values.
_KEYS_CHUNK_BYTES = CHUNK_BYTES // 8


@dataclass(frozen=True, eq=False)
class Features:
    """A task-local subset of a feature table: one row of ``values`` per key, with ``more`` as an optional fallback."""

    keys: np.ndarray
    values: np.ndarray
    more: "Features | None" = None

    @classmethod
    def from_arrow(
        cls,
        keys: pa.Array,
        values: pa.ListArray,
        width: int,
        fallback: "Features | None" = None,
    ) -> Self:
        unique_keys, row_idx = np.unique(keys.to_numpy(), return_index=True)
        return cls(
            unique_keys,
            values.flatten().to_numpy().reshape(len(keys), width)[row_idx],
            fallback,
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """Look up the row of values for each key. A row is all zeros if and only if its key is unknown."""
        row_idx = self._index.get_indexer(keys)
        result = np.zeros((len(keys), self.values.shape[1]))
        result[row_idx >= 0] = self.values[row_idx[row_idx >= 0]]
        if self.more is not None:
            result[row_idx < 0] = self.more[keys[row_idx < 0]]
        return result

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)


@dataclass(frozen=True)
class FeatureTable:
    """Broadcast ``common`` features, plus a DataFrame of any ``rare`` features that did not fit in the broadcast."""

    common: Broadcast[Features]
    rare: DataFrame | None

    @classmethod
    def store(
        cls, df: DataFrame, width: int, broadcast_bytes: int = BROADCAST_BYTES
    ) -> Self:
        """Build a table from rows of ``key``, ``values`` (of length ``width``) and a positive usage ``weight``.

        The broadcast cutoff is chosen from a histogram of the weights, which avoids ranking the rows.
        """
        weight_level = floor(log2("weight") * _LEVELS_PER_DOUBLING)
        features_df = checkpoint_table(
            df.select("key", "values", weight_level.alias("level")), "features"
        )
        common_df, rare_df = features_df, None
        row_bytes = _NUMBER_BYTES * (1 + width)
        histogram = dict(features_df.groupBy("level").count().collect())
        remaining_capacity = broadcast_bytes // row_bytes
        for level, count in sorted(histogram.items(), reverse=True):
            remaining_capacity -= count
            if remaining_capacity < 0:
                common_df, rare_df = features_df.where(
                    col("level") > level
                ), features_df.where(col("level") <= level)
                break
        if rare_df is not None and fits_hash_join(
            df.sparkSession, row_bytes * sum(histogram.values())
        ):
            # A hash join avoids sorting the lookup keys. Larger tables use a sort-merge join, which can spill to disk.
            rare_df = rare_df.hint("shuffle_hash")
        keys, values = (
            column.combine_chunks()
            for column in common_df.select("key", "values").toArrow().columns
        )
        return cls(
            df.sparkSession.sparkContext.broadcast(
                Features.from_arrow(keys, values, width)
            ),
            rare_df,
        )

    def with_scores(
        self,
        df: DataFrame,
        schema: str,
        extract_keys: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]],
        score: Callable[..., Arrays],
        text: str,
        input_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add or replace the columns in ``schema`` with the output of ``score(features, *input_columns)``.

        ``input_columns`` defaults to the text column. Otherwise they must derive solely from the text, and the
        first must be a string column. Given those strings, ``extract_keys`` returns every key that ``score`` may
        look up, along with the index of its source string. Rows are shuffled only if the table has rare features.
        """
        common, (first_col, *extra_cols) = self.common, input_columns or [text]
        if self.rare is None:
            return with_computed_columns(
                df,
                schema,
                lambda *columns: score(common.value, *columns),
                first_col,
                *extra_cols
            )

        def find_missing_keys(texts: pa.StringArray) -> Arrays:
            keys, row_idx = extract_keys(texts)
            missing = np.flatnonzero(~common.value[keys].any(axis=1))
            missing = missing[np.argsort(row_idx[missing], kind="stable")]
            return [
                ragged.to_lists(
                    keys[missing],
                    np.searchsorted(row_idx[missing], np.arange(len(texts) + 1)),
                )
            ]

        def score_with_rare(
            texts: pa.StringArray, rare_features: pa.ListArray, *columns: pa.Array
        ) -> Arrays:
            keys, values = rare_features.flatten().flatten()
            return score(
                Features.from_arrow(
                    keys, values, common.value.values.shape[1], common.value
                ),
                texts,
                *columns
            )

        digest_col, row_id_col, input_col, rare_col, result_col = (
            temp_column_name() for _ in range(5)
        )
        output_cols = StructType.fromDDL(schema).names
        hashed_df = df.withColumn(digest_col, unhex(sha1(text_or_empty(text))))
        inputs_df = hashed_df.select(
            digest_col, text_or_empty(first_col).alias(input_col), *extra_cols
        )
        # Shuffle keys with a row id, which is much smaller than the digest. Materialising keeps the ids stable.
        with stored(
            inputs_df.withColumn(row_id_col, monotonically_increasing_id())
        ) as indexed_df:
            keys_df = with_computed_columns(
                indexed_df,
                "keys array<long>",
                find_missing_keys,
                input_col,
                chunk_bytes=_KEYS_CHUNK_BYTES,
            )
            matched_df = keys_df.select(
                row_id_col, explode(array_distinct("keys")).alias("key")
            ).join(self.rare, "key")
            # The join spreads a row's features across partitions, so map-side aggregation would only add shuffle bytes.
            grouped = matched_df.repartition(row_id_col).groupBy(row_id_col)
            features_df = grouped.agg(
                collect_list(struct("key", "values")).alias(rare_col)
            )
            enriched_df = indexed_df.join(features_df, row_id_col, "left")
            scored_df = with_computed_columns(
                enriched_df, schema, score_with_rare, input_col, rare_col, *extra_cols
            )
            with stored(
                scored_df.select(digest_col, struct(*output_cols).alias(result_col))
            ) as row_scores_df:
                # Checkpoint so both sides of the final join are plain shuffles, which Spark can split if a text is a hot key.
                text_scores_df = checkpoint_table(
                    row_scores_df.dropDuplicates([digest_col]), "text-scores"
                )
        joined_df = hashed_df.join(text_scores_df, digest_col, "left")
        return joined_df.withColumns(
            {name: col(result_col)[name] for name in output_cols}
        ).drop(digest_col, result_col)
