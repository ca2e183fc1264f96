"""Binary bag-of-words features for tasting notes. No model filters words by rarity or length."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.names import trimmed_name
from corkwise.models.holdout import with_folds
from corkwise.sources.scratch import checkpoint

# With N hash buckets per word, at most one word in N is expected to collide.
_SLOTS_PER_WORD = 8
_MIN_SLOTS = 1 << 14


def extract_words(text: Column | str) -> Column:
    """Extract lowercase alphanumeric tokens in order, returning an empty array for null text."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def labelled_notes(reviews: DataFrame, target_col: str, n_folds: int) -> DataFrame:
    """Return each review's `words`, `fold` and `label` (null unless it has a target and a note).

    Notes with the same words share a fold, so duplicates cannot leak from training to test data.
    """
    has_note = trimmed_name("description").isNotNull()
    notes = reviews.select(
        "review_id",
        target_col,
        has_note.alias("has_note"),
        F.when(has_note, F.col(target_col)).alias("label"),
        F.array_distinct(extract_words("description")).alias("words"),
    )
    return with_folds(
        checkpoint(notes.withColumn("group", F.xxhash64("words"))), n_folds
    )


def build_hashing_tf(n_words: int, max_features: int) -> HashingTF:
    """Build a HashingTF from `words` to sparse `features`. Words may collide; none is dropped."""
    n_features = min(
        max(1 << (_SLOTS_PER_WORD * n_words).bit_length(), _MIN_SLOTS), max_features
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features, binary=True
    )
