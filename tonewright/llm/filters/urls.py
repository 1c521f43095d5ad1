"""Allow or block URLs by rule, falling back to a character-level classifier when no rule matches.

The rules also provide training labels. One character model is trained on allowed URLs and another on
blocked URLs, and their per-character log-likelihood ratio is calibrated into the probability that a URL
should be blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, translate, when

from tonewright.llm.columns import text_or_empty
from tonewright.llm.filters.fitting import PlattCalibration, is_held_out
from tonewright.llm.filters.markov import MarkovModelPair

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A pair of character models and the calibration that maps their log-likelihood ratio to a block probability."""

    characters: MarkovModelPair
    calibration: PlattCalibration

    @classmethod
    def fit(cls, labelled: DataFrame, url: str = "url", max_order: int = 4) -> Self:
        """Fit on all rows with a non-null ``verdict``, using 80% for training and 20% for calibration.

        If there are no such rows, the model predicts 0.5 for every URL.
        """
        accepted = (col("verdict") == ALLOW).alias("accepted")
        examples = labelled.select(text_or_empty(url).alias("text"), accepted).dropna()
        char_models = MarkovModelPair.fit(
            examples.filter(~is_held_out("text")), max_order
        )
        scored = char_models.with_log_ratio(
            examples.filter(is_held_out("text")), "text"
        )
        return cls(
            char_models, PlattCalibration.fit(scored, "log_ratio", ~col("accepted"))
        )

    def score(self, pages: DataFrame, url: str = "url") -> DataFrame:
        """Add or replace ``log_ratio`` (rejected minus accepted, per character) and ``block_probability``."""
        scored = self.characters.with_log_ratio(pages, url)
        return scored.withColumn(
            "block_probability", self.calibration.probability_column("log_ratio")
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Add or replace ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Ties between rules
    of equal length go to the one listed first.
    """
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [rule.fits(col("host"), col("path")) for rule in sorted_rules]
    names = map(when, conditions, (rule.name for rule in sorted_rules))
    verdicts = map(when, conditions, (rule.verdict for rule in sorted_rules))
    null_string = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(*names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Run :func:`apply_rules`, then block unmatched URLs whose block probability exceeds ``threshold``.

    If ``model`` is omitted, one is trained on ``pages`` using the rule verdicts as labels. Null URLs are
    treated as empty, and long URLs are not truncated. Duplicate rows each count in training and get the
    same verdict. Empty input gives empty output.
    """
    labelled = apply_rules(pages, rules, url)
    scored = (model or UrlModel.fit(labelled, url)).score(labelled, url)
    predicted = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))
