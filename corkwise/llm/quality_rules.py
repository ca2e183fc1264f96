"""Quality rules with a bounded false rejection rate, using only built-in Spark functions.

Each rule rejects a document when a ratio, such as the symbol ratio, exceeds a cutoff. Cutoffs are
calibrated per stratum (e.g. language) from its labelled documents (Learn then Test:
Angelopoulos, Bates, Candès, Jordan and Lei, 2021):

1. Tune each rule's cutoff on a third of the documents to separate good from bad. This defines a
   sequence of increasingly strict candidates, from rejecting nothing up to the tuned cutoffs.
2. Run an exact binomial test on each candidate in order, using the good held-out documents, and
   select the last one that passes. Fixed-sequence testing needs no correction within a stratum,
   and the significance level is split across strata (Bonferroni).

With the given confidence, the false rejection rate of the combined rules is then within the given
bound in every stratum. A stratum with too few labels to show this gets no cutoffs. Fixed baseline
checks on length and repetition also apply and are not covered by the guarantee.

Null or empty texts have no words and fail the baseline checks; long texts are not truncated. Null
is treated as a separate stratum. A ratio equal to its cutoff passes. Every input row is evaluated
independently, including duplicates and rows with a null id. Calibration deduplicates texts, ignores
null labels and treats texts with conflicting labels as good. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corkwise.llm.corpus import select_texts, document_struct
from corkwise.llm.expressions import expand_struct, let, matches, total, windows
from corkwise.operators.joins import lookup_join
from corkwise.sources.scratch import scratch_table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Each rule limits the ratio of two `text_counts` fields: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

_WORD = r"[^\x20\x09-\x0D]+"
# Cutoffs are tuned in steps of 1 / _GRID_SIZE.
_GRID_SIZE = 200
_CALIBRATION_STEPS = 50
# Tuning cost of rejecting a good document, relative to keeping a bad one.
_FALSE_REJECTION_COST = 4


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. `text` must not be null."""

    def count_chars(pattern: str) -> Column:
        return total(
            F.transform(matches(text, f"{pattern}+"), lambda run: F.length(run))
        )

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]"),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        F.struct(matches(text, _WORD).alias("words"), lines.alias("lines")),
        build_counts,
    )


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate the rule cutoffs from `labels` with `doc_id` and `quality` (1 good, 0 bad).

    Returns a scratch table with one row per stratum that meets the bound: `stratum`, `cutoffs` in
    `RULES` order, the number of good held-out texts (`n_good`) and how many of those were rejected
    (`n_rejected`).
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection must be in (0, 1) and confidence in [0.5, 1)"
        )
    examples = scratch_table(_labelled_ratios(docs, labels, stratum))
    tuned = scratch_table(_tune_cutoffs(examples.where("is_tuning")))
    alpha = (1 - confidence) / max(1, tuned.count())

    holdout = lookup_join(
        examples.where("good AND NOT is_tuning"), tuned, ["stratum"], "inner", True
    )
    holdout_steps = holdout.withColumn(
        "rung", F.explode(F.sequence(F.lit(1), F.lit(_CALIBRATION_STEPS)))
    )
    holdout_steps = holdout_steps.withColumn(
        "cutoffs",
        F.transform(
            "tuned", lambda c: c + (1 - c) * (1 - F.col("rung") / _CALIBRATION_STEPS)
        ),
    )
    rejection_counts = holdout_steps.groupBy("stratum", "rung", "cutoffs").agg(
        F.count("*").alias("n_good"),
        F.count_if(F.size(_failed_rules(F.col("shares"))) > 0).alias("n_rejected"),
    )
    candidates = rejection_counts.groupBy("stratum", "n_good").agg(
        F.collect_list(F.struct("rung", "cutoffs", "n_rejected")).alias("rungs")
    )
    # Rejection counts never decrease as cutoffs tighten, so passing steps precede all failing ones.
    last_passed = let(
        max_allowed_rejections(F.col("n_good"), max_false_rejection, alpha),
        lambda allowed: F.array_max(
            F.filter("rungs", lambda step: step.n_rejected <= allowed)
        ),
    )
    selected = candidates.withColumn("chosen", last_passed).where("chosen IS NOT NULL")
    return scratch_table(
        selected.select("stratum", "chosen.cutoffs", "n_good", "chosen.n_rejected")
    )


def apply_rules(
    docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Evaluate every document against the baseline checks and the `cutoffs` from `calibrate`.

    Returns `doc_id`, the `text_counts` fields, `base_failed` (too short or too repetitive),
    `broken_rules` (names of the failed rules), `kept`, and the input row as `document`.
    """
    texts = select_texts(docs, F.col(stratum).alias("stratum"), document_struct())
    texts = lookup_join(
        texts, cutoffs.select("stratum", "cutoffs"), ["stratum"], nulls_match=True
    )
    doc_counts = texts.select(
        "doc_id", expand_struct(text_counts(F.col("text"))), "cutoffs", "document"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = _failed_rules(_rule_ratios())
    result_columns = {
        "base_failed": base_failed,
        "broken_rules": failed_rules,
        "kept": ~base_failed & (F.size(failed_rules) == 0),
    }
    return doc_counts.withColumns(result_columns).drop("cutoffs")


def max_allowed_rejections(n: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n, rate) <= k) <= alpha, or -1. Requires alpha <= 0.5.

    With at most k rejections out of n, the Clopper-Pearson upper bound at significance level
    `alpha` does not exceed `rate`.
    """

    def build_state(log_pmf: Column, cdf: Column, max_k: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"), cdf.alias("tail"), max_k.alias("most")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc.tail + F.exp(acc.log_mass)
        next_log_pmf = acc.log_mass + F.log((n - k) / (k + 1) * (rate / (1 - rate)))
        return build_state(
            next_log_pmf, cdf, F.when(cdf <= alpha, k).otherwise(acc.most)
        )

    initial_state = build_state(
        n * F.log1p(F.lit(-rate)), F.lit(0.0), F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(n * rate)), initial_state, add_term
    ).most


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length `REPEAT_WINDOW` that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.words.isin(
                F.get(sorted_ngrams, i - 1).words, F.get(sorted_ngrams, i + 1).words
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    # Fast path: most texts have no duplicate n-grams, which the hashes show without a sort.
    hashes = F.array_distinct(windows(words, REPEAT_WINDOW, F.xxhash64))
    all_unique = F.size(hashes) > F.size(words) - REPEAT_WINDOW
    ngrams = windows(words, REPEAT_WINDOW, partial(F.concat_ws, " "))
    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
    )
    return F.when(all_unique, 0).otherwise(
        let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def _rule_ratios() -> Column:
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RULES.values()
        ]
    )


def _failed_rules(ratios: Column) -> Column:
    failures = [
        F.when(ratios[i] > F.col("cutoffs")[i], name) for i, name in enumerate(RULES)
    ]
    return F.array_compact(F.array(*failures))


def _labelled_ratios(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Return `stratum`, `shares` (rule ratios), `good`, `is_tuning` per distinct labelled text."""
    doc_labels = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = scratch_table(doc_labels.agg((F.max("quality") == 1).alias("good")))
    labelled = lookup_join(
        select_texts(docs, F.col(stratum).alias("stratum")),
        doc_labels,
        ["doc_id"],
        "inner",
    )
    doc_counts = labelled.select(
        "stratum",
        "good",
        F.xxhash64("text").alias("hash"),
        expand_struct(text_counts(F.col("text"))),
    )
    deduplicated = doc_counts.groupBy("stratum", "hash", _rule_ratios().alias("shares"))
    deduplicated = deduplicated.agg(F.bool_or("good").alias("good"))
    return deduplicated.withColumn("is_tuning", F.pmod("hash", F.lit(3)) == 0).drop(
        "hash"
    )


def _tune_cutoffs(examples: DataFrame) -> DataFrame:
    """Return each rule's `tuned` cutoff per `stratum`: the midpoint of the highest-gain split.

    A bad text counts only towards the rules on which it deviates most from the good texts. This
    avoids tightening a rule for texts that another rule rejects with less risk of false rejections.
    """
    ratios = [F.col("shares")[rule] for rule in range(len(RULES))]
    good_stats = F.array(
        *[F.struct(F.avg(r).alias("mean"), F.stddev_pop(r).alias("sd")) for r in ratios]
    )
    good_stats = (
        examples.where("good").groupBy("stratum").agg(good_stats.alias("usual"))
    )
    z_scores = F.zip_with(
        "shares",
        "usual",
        lambda ratio, stats: (ratio - stats.mean) / (stats.sd + 1 / _GRID_SIZE),
    )
    rule_examples = lookup_join(
        examples, scratch_table(good_stats), ["stratum"], "inner", nulls_match=True
    ).select(
        "stratum",
        "good",
        z_scores.alias("excess"),
        F.posexplode("shares").alias("rule", "share"),
    )
    rule_examples = rule_examples.where("good OR excess[rule] >= array_max(excess) / 2")
    gain = F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)
    bins = rule_examples.groupBy(
        "stratum", "rule", F.ceil(F.col("share") * _GRID_SIZE).alias("cell")
    )
    desc_window = Window.partitionBy("stratum", "rule").orderBy(F.desc("cell"))
    splits = bins.agg(F.sum(gain).alias("gain")).select(
        "stratum",
        "rule",
        F.sum("gain").over(desc_window).alias("gain"),
        (
            (F.col("cell") - 1 + F.lead("cell").over(desc_window)) / (2 * _GRID_SIZE)
        ).alias("cutoff"),
    )

    def select_best_cutoff(rule: int) -> Column:
        is_eligible = (
            (F.col("rule") == rule) & (F.col("gain") > 0) & F.col("cutoff").isNotNull()
        )
        return F.coalesce(
            F.max(F.when(is_eligible, F.struct("gain", "cutoff"))).cutoff, F.lit(1.0)
        )

    return splits.groupBy("stratum").agg(
        F.array(*map(select_best_cutoff, range(len(RULES)))).alias("tuned")
    )
