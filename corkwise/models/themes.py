"""Cluster tasting notes into flavour themes and report their frequency by facet."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.hashing import FINGERPRINT, fingerprint
from corkwise.models.notes import build_hashing_tf, extract_words
from corkwise.operators.joins import lookup_join
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import checkpoint
from corkwise.sources.tables import create_local_table
from corkwise.warehouse.model import Warehouse, geography

# Price band boundaries, in dollars.
PRICE_BANDS = (15, 30, 60)

# Maximum weight multiplier for a word whose frequency depends on the variety. Half the boost
# applies when its chi-squared statistic is `_DEPENDENCE_THRESHOLD` standard deviations above the
# value expected under independence.
_GRAPE_BOOST = 10
_DEPENDENCE_THRESHOLD = 5
# Two words form a phrase if their bigram covers at least this share of each word's occurrences.
_PHRASE_SHARE = 0.9
_NUM_TOP_WORDS = 8
_MAX_HASH_FEATURES = 1 << 18


def tasting_note_themes(
    warehouse: Warehouse, themes: int = 12, seed: int = 0
) -> DataFrame:
    """Count reviews per theme, overall and by country, variety and price band.

    Notes are clustered on all their words with spherical k-means, and `terms` lists each theme's
    top terms. No flavour lexicon is needed: words with mid-range document frequency get the most
    weight, and variety-dependent words are boosted over stock phrases and generic praise. The
    theme is null if every word in a note is either unique to it or present in all notes.

    `facet` is `all`, `country`, `variety` or `price`. `share` is the theme's fraction of reviews
    with that `value`, and `lift` is that share divided by the theme's share of all reviews.
    """
    spark = warehouse.reviews.sparkSession
    notes_df = warehouse.reviews.select(
        "region_id",
        "variety_id",
        "price",
        extract_words("description").alias("words"),
        fingerprint("variety_id", "description"),
    )
    clustered_df, top_terms = _cluster_notes(
        notes_df.where(F.size("words") > 0), themes, seed
    )

    facet_counts = Tally.of(
        _explode_facets(clustered_df, warehouse), "theme", "facet", "value"
    )
    theme_counts = dict(
        facet_counts.cells.where("facet = 'all'").select("theme", "n").collect()
    )
    theme_lookup = [
        (
            theme,
            None if theme is None else top_terms[theme],
            n / sum(theme_counts.values()),
        )
        for theme, n in theme_counts.items()
    ]
    theme_lookup = create_local_table(
        spark, theme_lookup, "theme int, terms string, overall double"
    )
    totals_df = facet_counts.with_group_totals(
        ["facet", "value"], total=F.sum("n")
    ).cells
    return lookup_join(totals_df, theme_lookup, ["theme"], nulls_match=True).selectExpr(
        "theme",
        "terms",
        "facet",
        "value",
        "n AS review_count",
        "n / total AS share",
        "n / total / overall AS lift",
    )


def _cluster_notes(
    notes_df: DataFrame, themes: int, seed: int
) -> tuple[DataFrame, list[str]]:
    """Fit on deduplicated notes; return all notes with a `theme`, and each theme's top terms."""
    deduped_df = checkpoint(
        notes_df.dropDuplicates([FINGERPRINT]).select("variety_id", "words")
    )
    weights_df = checkpoint(_word_weights(deduped_df))
    hashing_tf = build_hashing_tf(weights_df.count(), _MAX_HASH_FEATURES)
    hashed_df = hashing_tf.transform(weights_df.withColumn("words", F.array("word")))
    buckets = hashed_df.groupBy(F.unwrap_udt("features").indices[0].alias("slot"))
    buckets = checkpoint(
        buckets.agg(F.max(F.struct("weight", "word")).alias("top")).select(
            "slot", "top.*"
        )
    )
    bucket_weights = dict(
        buckets.where("weight > 0").select("slot", "weight").collect()
    )
    if not bucket_weights:
        return notes_df.withColumn("theme", F.lit(None).cast("int")), []

    scaling_vec = Vectors.dense(
        Vectors.sparse(hashing_tf.getNumFeatures(), bucket_weights).toArray()
    )
    scaler = ElementwiseProduct(
        scalingVec=scaling_vec, inputCol="features", outputCol="weighted"
    )
    has_weight = F.array_max(F.unwrap_udt("weighted")["values"]) > 0
    kmeans = KMeans(
        k=themes, seed=seed, distanceMeasure="cosine", featuresCol="weighted"
    )
    model = kmeans.fit(
        scaler.transform(hashing_tf.transform(deduped_df)).where(has_weight)
    )

    features_df = scaler.transform(hashing_tf.transform(notes_df))
    clustered_df = model.setPredictionCol("theme").transform(
        features_df.where(has_weight)
    )
    clustered_df = clustered_df.unionByName(
        features_df.where(~has_weight), allowMissingColumns=True
    )
    return clustered_df, _get_top_terms(model.clusterCenters(), buckets, deduped_df)


def _word_weights(deduped_df: DataFrame) -> DataFrame:
    """Compute the `weight` of each `word`. Only non-zero (variety, word) counts are needed."""
    varieties_df = checkpoint(
        deduped_df.groupBy("variety_id").agg(F.count("*").alias("notes"))
    )
    n_varieties, n_notes = varieties_df.agg(
        F.count("*"), F.coalesce(F.sum("notes"), F.lit(1))
    ).first()
    words_df = deduped_df.select(
        "variety_id", F.explode(F.array_distinct("words")).alias("word")
    )
    words_df = lookup_join(
        words_df.groupBy("variety_id", "word").count(),
        varieties_df,
        ["variety_id"],
        "inner",
        True,
    )

    doc_freq = F.sum("count")
    dof = max(n_varieties - 1, 1)
    doc_rate = doc_freq / n_notes
    sum_squares = F.sum(F.col("count") ** 2 / F.col("notes")) - n_notes * doc_rate**2
    z_score = (F.try_divide(sum_squares, doc_rate * (1 - doc_rate)) - dof) / (
        2 * dof
    ) ** 0.5
    dependence = (F.greatest(z_score, F.lit(0)) / _DEPENDENCE_THRESHOLD) ** 2
    boost = 1 + (_GRAPE_BOOST - 1) * dependence / (1 + dependence)
    return words_df.groupBy("word").agg(
        (F.ln(doc_freq) * -F.ln(doc_rate) * boost).alias("weight")
    )


def _detect_phrases(notes_df: DataFrame, words: Sequence[str]) -> dict[str, str]:
    """Map the first word of each phrase to the full phrase, e.g. `white` to `white pepper`."""
    if not words:
        return {}
    bigrams_df = notes_df.select(F.posexplode("words").alias("at", "word"), "words")
    bigrams_df = bigrams_df.where(F.col("word").isin(list(words)))
    bigrams_df = bigrams_df.groupBy(
        "word", F.get("words", F.col("at") + 1).alias("next")
    ).count()
    top_bigrams = (
        bigrams_df.groupBy("word")
        .agg(F.sum("count"), F.max(F.struct("count", "next")))
        .collect()
    )
    word_counts = {word: total for word, total, _ in top_bigrams}
    successors = {
        word: next_word
        for word, total, (bigram_count, next_word) in top_bigrams
        if next_word in word_counts
        and next_word != word
        and bigram_count >= _PHRASE_SHARE * max(total, word_counts[next_word])
    }
    phrases = {}
    for word in words:
        if word not in successors.values():
            phrase = [word]
            while phrase[-1] in successors:
                phrase.append(successors[phrase[-1]])
            phrases[word] = " ".join(phrase)
    return phrases


def _get_top_terms(
    centroids: list[np.ndarray], buckets_df: DataFrame, notes_df: DataFrame
) -> list[str]:
    top_buckets = [
        [
            int(i)
            for i in np.argsort(-centroid)[:_NUM_TOP_WORDS]
            if centroid[i] >= centroid.max() / 4
        ]
        for centroid in centroids
    ]
    top_words_df = buckets_df.where(
        F.col("slot").isin([bucket for buckets in top_buckets for bucket in buckets])
    )
    word_by_bucket = dict(top_words_df.select("slot", "word").collect())
    phrases = _detect_phrases(notes_df, list(word_by_bucket.values())).values()
    phrase_by_word = {word: phrase for phrase in phrases for word in phrase.split()}
    return [
        ", ".join(
            dict.fromkeys(
                phrase_by_word.get(word_by_bucket[bucket], word_by_bucket[bucket])
                for bucket in buckets
            )
        )
        for buckets in top_buckets
    ]


def _explode_facets(clustered_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Unpivot each review into one (`theme`, `facet`, `value`) row per non-null facet."""
    countries_df = geography(warehouse).select("region_id", "country")
    varieties_df = warehouse.varieties.withColumnRenamed("name", "variety")
    enriched_df = lookup_join(
        lookup_join(clustered_df, countries_df, ["region_id"]),
        varieties_df,
        ["variety_id"],
    )
    enriched_df = enriched_df.withColumns({"all": F.lit("all"), "price": _price_band()})
    facets_df = enriched_df.unpivot(
        "theme", ["all", "country", "variety", "price"], "facet", "value"
    )
    return facets_df.dropna(subset="value")


def _price_band() -> Column:
    band = F.when(F.col("price") <= 0, F.lit(None))
    for lower, upper in zip((0, *PRICE_BANDS), PRICE_BANDS):
        band = band.when(F.col("price") < upper, f"{lower} to under {upper}")
    return band.when(F.isnotnull("price"), f"{PRICE_BANDS[-1]} and over")
