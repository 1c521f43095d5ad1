"""Corpus preprocessing for language model training. Nothing else in the library depends on this package."""

from tonewright.llm.dedup.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tonewright.llm.dedup.substrings import remove_repeated_passages
from tonewright.llm.filters.language import LanguageModel, identify_languages
from tonewright.llm.filters.quality import (
    QualityModel,
    QualityRules,
    drop_low_quality,
    judge_quality,
)
from tonewright.llm.filters.secrets import redact_secrets, scan_secrets
from tonewright.llm.filters.urls import UrlModel, UrlRule, judge_urls
from tonewright.llm.mixing.mixture import MixSettings, mixed_documents, plan_mixture
from tonewright.llm.mixing.targets import named_weights, repeating_weights
from tonewright.llm.search.neighbours import PermutationIndex, recall
from tonewright.llm.tokens.bpe import decode_bpe, encode_bpe
from tonewright.llm.tokens.pieces import tokenizer_path
from tonewright.llm.tokens.token_files import TokenFiles, write_token_files

__all__ = [
    "LanguageModel",
    "MixSettings",
    "PermutationIndex",
    "QualityModel",
    "QualityRules",
    "SimHash",
    "TokenFiles",
    "UrlModel",
    "UrlRule",
    "decode_bpe",
    "drop_low_quality",
    "drop_near_duplicates",
    "encode_bpe",
    "identify_languages",
    "judge_quality",
    "judge_urls",
    "mixed_documents",
    "named_weights",
    "near_duplicate_groups",
    "plan_mixture",
    "recall",
    "redact_secrets",
    "remove_repeated_passages",
    "repeating_weights",
    "scan_secrets",
    "tokenizer_path",
    "write_token_files",
]
