"""Detect and remove benchmark passages in training documents, using only Spark functions.

The benchmark's word n-grams (windows) form a lookup table that is size-checked and broadcast. Every
document window is joined to it by hash, and the words are compared to rule out hash collisions.
Only the matches are shuffled. If the table is too large, a Bloom filter of its hashes is broadcast
instead, and only the windows that pass the filter are verified in a salted shuffle join.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.

A null or empty text has no words: such a document is clean, and such a benchmark item has no
windows. Texts are never truncated. Every input row gets its own result, including duplicates and
rows with a null id. Benchmark items that share an id count as one item, and an item with a null id
still matches but is omitted from `item_ids`. An empty benchmark matches nothing, and an empty
corpus returns no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.llm.bloom import BlockedBloomFilter
from corkwise.llm.corpus import (
    ROW_KEY,
    restore_documents,
    select_texts,
    document_struct,
    with_row_key,
)
from corkwise.llm.expressions import ascii_lower, index_range, let, matches
from corkwise.operators.joins import Lookup, lookup_join
from corkwise.sources.scratch import scratch_table

# List the characters individually: Java's regex engine uses a lookup table for single characters
# but tests ranges sequentially, which makes tokenisation several times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
# Long texts are split into overlapping chunks so that exploded rows do not carry every word.
_STRETCH_WORDS = 512
# A corpus has far more windows than matches, so a low false positive rate is worth the extra bits.
_FILTER_BITS_PER_WINDOW = 32


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return the distinct benchmark windows as `hash`, `test_words`, `width` and `item_ids`.

    An item with at least one word but fewer than `window_words` produces a single window.
    """
    items = benchmark.dropna(subset="text").select(
        F.col("item_id").cast("string").alias("item_id"), _words("text").alias("words")
    )
    n_windows = F.least(
        F.size("words"), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    item_windows = items.withColumn("start", F.explode(index_range(n_windows))).select(
        "item_id", F.slice("words", F.col("start") + 1, window_words).alias("window")
    )
    distinct_windows = item_windows.groupBy(
        F.concat_ws(" ", "window").alias("test_words"), F.size("window").alias("width")
    ).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return distinct_windows.withColumn("hash", F.xxhash64("test_words"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return one row per document describing its overlap with `benchmark` (`item_id`, `text`).

    The columns are `doc_id`, `n_words`, `hit_words` (the sorted, zero-based positions of words
    inside a matched benchmark window), `item_ids` (sorted as strings), `contaminated`, and the
    input row as `document`.
    """

    def sorted_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    texts = with_row_key(select_texts(docs, document_struct()))
    hits = _verified_hits(
        texts, scratch_table(benchmark_windows(benchmark, window_words))
    )
    hit_positions = F.sequence("position", F.col("position") + F.col("width") - 1)
    doc_hits = hits.groupBy(*ROW_KEY).agg(
        sorted_union(F.collect_set(hit_positions)).alias("hit_words"),
        sorted_union(F.collect_set("item_ids")).alias("item_ids"),
    )
    with_counts = texts.withColumn(
        "n_words", F.regexp_count("text", F.lit(_WORD)).cast("long")
    )
    return lookup_join(
        with_counts, scratch_table(doc_hits), ROW_KEY, nulls_match=True
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit_words").isNotNull().alias("contaminated"),
        "document",
    )


def remove_contaminated_documents(results: DataFrame) -> DataFrame:
    """Return the input rows that `find_contamination` did not flag as contaminated."""
    return restore_documents(results.where(~F.col("contaminated")))


def remove_contaminated_spans(results: DataFrame) -> DataFrame:
    """Return all input rows, with matched words and their trailing separators removed."""
    text = F.col("document.text")

    def drop_hit_words(words: Column) -> Column:
        lower = F.concat(F.array(F.lit(-1)), "hit_words")
        upper = F.concat("hit_words", F.array(F.size(words)))
        return F.flatten(
            F.zip_with(lower, upper, lambda a, b: F.slice(words, a + 2, b - a - 1))
        )

    prefix = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    cleaned = let(matches(text, f"{_WORD}[{_SEPARATORS}]*"), drop_hit_words)
    return restore_documents(
        results, F.when(F.col("contaminated"), F.concat_ws("", prefix, cleaned))
    )


def _words(text: str) -> Column:
    return matches(ascii_lower(text), _WORD)


def _verified_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the `ROW_KEY`, `position`, `width` and `item_ids` of each benchmark window match."""
    widths = sorted(width for (width,) in windows.select("width").distinct().collect())
    chunk_size = _STRETCH_WORDS + max(widths, default=1) - 1
    starts = index_range(
        F.least(F.size("words") - F.col("tried") + 1, F.lit(_STRETCH_WORDS))
    )
    probes = (
        texts.select(*ROW_KEY, _words("text").alias("words"))
        .withColumn("first", F.explode(index_range(F.size("words"), _STRETCH_WORDS)))
        .withColumn("words", F.slice("words", F.col("first") + 1, chunk_size))
        .withColumn("tried", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn("start", F.explode(starts))
        .select(
            *ROW_KEY,
            (F.col("first") + F.col("start")).alias("position"),
            F.concat_ws(
                " ", F.slice("words", F.col("start") + 1, F.col("tried"))
            ).alias("words"),
        )
        .withColumn("hash", F.xxhash64("words"))
    )
    lookup = Lookup(windows, ["hash"])
    if not lookup.is_small:
        bloom = BlockedBloomFilter(windows, "hash", _FILTER_BITS_PER_WINDOW)
        probes = scratch_table(
            bloom.probe(probes, "possible").where("possible").drop("possible")
        )
    # Spark would add a plain equality to the join key, making every probe compare strings.
    words_match = F.col("words").between(F.col("test_words"), F.col("test_words"))
    return lookup.join(probes, "inner").where(words_match)
