"""Entity resolution for winery names that the warehouse incorrectly splits or merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corkwise.functions.hashing import FINGERPRINT
from corkwise.functions.names import name_key, trimmed_name, strip_accents
from corkwise.functions.parsing import null_if_missing
from corkwise.operators.joins import lookup_join
from corkwise.operators.keys import with_hashed_key, with_surrogate_key
from corkwise.operators.linking import (
    connected_components,
    one_edit_links,
    with_wildcards,
)
from corkwise.operators.tally import Tally
from corkwise.sources.scratch import checkpoint
from corkwise.warehouse.load import drop_corrupt_ids

# A title starts with the producer, followed by the vintage or by NV for a non-vintage wine.
_BEFORE_VINTAGE = r"\A\s*(.+?)\s+(?:(?:19|20)[0-9]{2}|NV)\b"


def winery_name_clusters(raw: DataFrame) -> DataFrame:
    """Cluster lowercased, accent-stripped winery names transitively linked by single-edit typos.

    Each cluster is labelled with its most reviewed name. Clusters are only merge candidates;
    `resolve_winery_identities` evaluates the evidence for a merge.
    """
    spellings = drop_corrupt_ids(raw).groupBy("winery").count().dropna()
    normalized_name = F.lower(strip_accents(F.trim("winery"))).alias("name")
    names = spellings.groupBy(normalized_name).agg(F.sum("count").alias("n"))
    # Filter after the checkpoint, or predicate pushdown would send every review through Python.
    names = checkpoint(with_hashed_key(names, "node", ["name"])).where("name != ''")
    components = connected_components(one_edit_links(names, "node", "name"))
    labelled = lookup_join(names, components, ["node"]).select(
        "name", "n", F.coalesce("component", "node").alias("cluster")
    )
    clusters = Tally.from_counts(labelled).with_group_totals(
        ["cluster"], top=_most_reviewed("name"), cluster_size=F.count("*")
    )
    return clusters.cells.selectExpr(
        "name", "n AS review_count", "top.name AS cluster_name", "cluster_size"
    )


def resolve_winery_identities(raw: DataFrame, max_typos: int = 2) -> DataFrame:
    """Resolve each combination of winery spelling and country to a producer.

    A producer is identified by name and country, so the same name in two countries is not merged;
    `n_namesakes` counts the producers sharing the name. Reviews without a country use the name's
    most frequent country. `evidence` records which rule determined the producer name:

    - `own_title`: the review's title starts with the spelling.
    - `title`: the title starts with a name at most `max_typos` edits away, which is used instead.
    - `neighbour`: no title anywhere supports the spelling, but titles support a name one edit away
      in the same province, which is used instead.
    - `none`: there is no evidence for another name, so the spelling is kept.

    Two similar names that are both supported by titles are therefore never merged.
    """
    mentions = (
        _count_mentions(raw, max_typos)
        .transform(_apply_fuzzy_matches)
        .transform(_with_producer_country)
    )
    resolved = checkpoint(
        mentions.groupBy(
            "winery", "place", "name", "home", "evidence", "n_namesakes"
        ).agg(
            _total(),
            F.min(F.upper("country")).alias("country"),
            F.min("titled").alias("titled"),
        )
    )
    return lookup_join(
        resolved, _build_producers(resolved), ["name", "home"], nulls_match=True
    ).select(
        "winery",
        "country",
        "producer_id",
        "producer",
        "evidence",
        F.col("n").alias("review_count"),
        F.nvl("n_namesakes", F.lit(1)).alias("n_namesakes"),
    )


def _count_mentions(raw: DataFrame, max_typos: int) -> DataFrame:
    """Count reviews by spelling, location and title prefix, adding the title-supported `name`."""
    title_name = trimmed_name(F.regexp_extract("title", _BEFORE_VINTAGE, 1)).alias(
        "titled"
    )
    # The prefix check handles winery names that themselves contain a year.
    is_title_prefix = F.ltrim("title").startswith(
        F.concat(F.trim("winery"), F.lit(" "))
    )
    counts = (
        drop_corrupt_ids(raw)
        .groupBy(
            "winery",
            "country",
            "province",
            title_name,
            is_title_prefix.alias("leads_title"),
        )
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "own": _clean_text("winery"),
                **{c: _clean_text(c) for c in ("country", "province")},
            }
        )
        .dropna(subset="own")
    )
    key_sources = {
        "own": "own",
        "other": "titled",
        "place": "country",
        "area": "province",
    }
    keyed = counts.withColumns(
        {key: name_key(column) for key, column in key_sources.items()}
    )
    evidence = F.when(
        F.col("leads_title") | (F.col("own") == F.col("other")), "own_title"
    ).when(F.levenshtein("own", "other", max_typos) > 0, "title")
    classified = keyed.withColumn("evidence", evidence)
    name = F.when(F.col("evidence") == "title", F.col("other")).otherwise(F.col("own"))
    return checkpoint(
        classified.withColumn("name", name).drop("own", "other", "leads_title")
    )


def _apply_fuzzy_matches(mentions: DataFrame) -> DataFrame:
    """Replace unsupported names with their title-supported fuzzy match and finalize `evidence`."""
    joined = lookup_join(
        mentions, _find_fuzzy_matches(mentions), ["name", "place", "area"]
    )
    evidence = F.nvl2("neighbour", F.lit("neighbour"), F.nvl("evidence", F.lit("none")))
    return joined.withColumns(
        {"name": F.coalesce("neighbour", "name"), "evidence": evidence}
    )


def _with_producer_country(mentions: DataFrame) -> DataFrame:
    """Add the producer's country, falling back to the name's most frequent country if missing."""
    country_counts = (
        mentions.dropna(subset="place").groupBy("name", "place").agg(_total())
    )
    top_countries = country_counts.groupBy("name").agg(
        _most_reviewed("place")["place"].alias("home"),
        F.count("*").alias("n_namesakes"),
    )
    return lookup_join(mentions, checkpoint(top_countries), ["name"]).withColumn(
        "home", F.nvl("place", "home")
    )


def _build_producers(resolved: DataFrame) -> DataFrame:
    """Assign each producer a surrogate key and a display name.

    The display name is the most frequent correct spelling, falling back to the one used in titles.
    """
    is_typo = F.col("evidence").isin("title", "neighbour")
    spelling = F.when(F.col("evidence") == "title", F.col("titled")).otherwise(
        _clean_text("winery")
    )
    sort_key = F.struct(
        is_typo, F.col("evidence") != "title", -F.col("n"), spelling.alias("shown")
    )
    producers = resolved.groupBy("name", "home").agg(
        F.min(sort_key).shown.alias("producer")
    )
    return checkpoint(with_surrogate_key(producers, "producer_id"))


def _find_fuzzy_matches(mentions: DataFrame) -> DataFrame:
    """Match each name that no title supports to the most reviewed supported name one edit away."""
    supported = mentions.where(F.isnotnull("evidence"))
    key_cols = ("name", "place", "area")
    unsupported = (
        mentions.where(F.isnull("evidence")).select(*key_cols).dropna().distinct()
    )
    unsupported = checkpoint(
        unsupported.join(supported.select("name").distinct(), "name", "left_anti")
    )
    join_keys = ["place", "area", FINGERPRINT]
    probes = with_wildcards(unsupported, "name", key_cols)
    candidates = with_wildcards(
        supported.groupBy(*key_cols).agg(_total()), "name", [*key_cols, "n"]
    )
    # Keep one supported name per wildcard pattern to avoid generating all pairs of names.
    grouped = lookup_join(
        candidates, probes.select(*join_keys), join_keys, "left_semi"
    ).groupBy(*join_keys)
    matches = probes.join(grouped.agg(_most_reviewed("name").alias("best")), join_keys)
    return checkpoint(
        matches.groupBy(*key_cols).agg(F.min("best")["name"].alias("neighbour"))
    )


def _clean_text(column: str) -> Column:
    """Trim spaces and tabs, returning null for blank strings and missing-value tokens."""
    return trimmed_name(F.btrim(null_if_missing(column), F.lit(" \t")))


def _total() -> Column:
    return F.sum("n").alias("n")


def _most_reviewed(column: str) -> Column:
    """Aggregate to a struct holding the value of `column` from the row with the highest `n`."""
    return F.min(F.struct(-F.col("n"), column))
