"""Value, file path and context features that distinguish credentials from false positives."""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, lit, lower, regexp_replace

from loadbay.llm.expressions import count_matches

# Keywords that indicate a credential.
CREDENTIAL_WORDS = (
    "auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token"
)
# Keywords that indicate a non-sensitive identifier.
IDENTIFIER_WORDS = (
    "build|checksum|commit|digest|etag|hash|id|md5|revision|sha[0-9]*|trace|uuid"
)
# Common placeholder words, always included in the dictionary.
PLACEHOLDER_WORDS = (
    "access api change config default dummy env example get here insert key none null password"
    " placeholder redacted replace sample secret settings test token value your"
).split()
# Path components that indicate sample files, generated hash lists, and live configuration.
SAMPLE_PATHS = "docs?|examples?|fixtures?|mocks?|readme|samples?|tests?"
GENERATED_PATHS = "changelog|checksums?|lock|sum"
SETTINGS_PATHS = "conf|config|credentials|deploy|env|prod|production|secrets?|settings"


def secret_features(dictionary: Collection[str]) -> dict[str, Column]:
    """Build numeric features from a finding's ``value``, ``before``, ``after`` and ``path``."""
    value, path = col("value"), lower("path")
    before = lower("before")
    after = lower("after")
    context = concat_ws(" ", before, after)
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return count_matches(value, pattern) / length

    unmatched_length = F.length(
        regexp_replace(lower(value), _dictionary_pattern(dictionary), "")
    )
    features = {
        "value_length": length,
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "digit_share": match_ratio("[0-9]"),
        "separator_share": match_ratio("[-_/.]"),
        "bracket_share": match_ratio(r"[<>(){}\[\]]"),
        "dictionary_coverage": 1 - unmatched_length / length,
        "in_sample_path": path.rlike(_whole_word_pattern(SAMPLE_PATHS)),
        "in_generated_path": path.rlike(_whole_word_pattern(GENERATED_PATHS)),
        "in_settings_path": path.rlike(_whole_word_pattern(SETTINGS_PATHS)),
        "is_assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "is_url_login": before.rlike(r"://[^\s/]*:\z") & after.startswith("@"),
        "follows_credential_word": before.rlike(rf"(?:{CREDENTIAL_WORDS})\W*\z"),
        "follows_identifier_word": before.rlike(
            _whole_word_pattern(IDENTIFIER_WORDS) + r"\W*\z"
        ),
        "near_credential_word": context.rlike(CREDENTIAL_WORDS),
        "near_identifier_word": context.rlike(_whole_word_pattern(IDENTIFIER_WORDS)),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _whole_word_pattern(alternatives: str) -> str:
    return f"(?<![a-z])(?:{alternatives})(?![a-z])"


def _dictionary_pattern(dictionary: Collection[str]) -> str:
    """Build a longest-match regex for the words, grouped by first letter to limit backtracking."""
    all_words = {*dictionary, *PLACEHOLDER_WORDS}
    sorted_words = sorted(all_words, key=lambda word: (word[0], -len(word), word))
    return "|".join(
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in words)})"
        for initial, words in groupby(sorted_words, key=lambda word: word[0])
    )
