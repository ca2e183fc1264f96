"""Detect credentials in documents using fixed regexes and formats learnt from examples.

Each family of labelled credentials is modelled as a probabilistic automaton (see `automata`). Every
long token is a candidate, and is reported if it is much more likely under a family model than under
the background model, a character bigram model of the candidate tokens in all documents. The scan
itself requires no shuffle.

Null or empty texts have no spans, and long texts and tokens are not truncated. Each input row is
scanned independently, including duplicates and rows with a null id. Null and duplicate training
examples are ignored. Ties between families go to the first by name. Candidates contained in a fixed
regex match are not reported again. Without training examples only the fixed regexes apply. Empty
input produces no rows.
"""

import random
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corkwise.llm.automata import END, Automaton, infer_automaton
from corkwise.llm.corpus import select_texts
from corkwise.session import ship_package
from corkwise.sources.tables import create_local_table

# Maps each kind to (regex, capture group of the secret, minimum secret length).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}"

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
# Published token formats, as (prefixes, alphabet of the random part, length of the random part).
_KNOWN_FORMATS = {
    "aws_key": (("AKIA", "ASIA"), string.ascii_uppercase + "234567", 16),
    "github_token": (("ghp_", "gho_", "ghs_"), _LETTERS_AND_DIGITS, 36),
    "gitlab_token": (("glpat-",), _LETTERS_AND_DIGITS + "_-", 20),
    "google_key": (("AIza",), _LETTERS_AND_DIGITS + "_-", 35),
    "slack_token": (
        ("xoxb-", "xoxp-"),
        _LETTERS_AND_DIGITS + 4 * (string.digits + "-"),
        50,
    ),
    "stripe_key": (("sk_live_", "rk_live_"), _LETTERS_AND_DIGITS, 24),
    "upper_hex": (("",), "0123456789ABCDEF", 40),
}


class Span(NamedTuple):
    """The location of a secret as code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretModel:
    """Per-family automata, a background model and a log-likelihood ratio threshold in bits."""

    families: dict[str, Automaton]
    ordinary: Automaton
    min_bits: float

    def family_of(self, token: str) -> str | None:
        """Return the top family if it beats the background and uniform models by `min_bits`."""
        scores = {
            name: model.log2_likelihood(token) for name, model in self.families.items()
        }
        best = max(scores, key=scores.get, default=None)
        baseline = max(self.ordinary.log2_likelihood(token), -6 * (len(token) + 1))
        return best if best and scores[best] - baseline >= self.min_bits else None


def example_credentials(spark: SparkSession, per_family: int = 400) -> DataFrame:
    """Generate synthetic credentials in well-known formats, with columns `family` and `value`."""
    rng = random.Random(0)
    rows = [
        (family, rng.choice(prefixes) + "".join(rng.choices(alphabet, k=length)))
        for family, (prefixes, alphabet, length) in _KNOWN_FORMATS.items()
        for _ in range(per_family)
    ]
    return create_local_table(spark, rows, "family string, value string")


def assigned_credentials(docs: DataFrame) -> DataFrame:
    """Extract credentials from assignments like `token = ...` into columns `family` and `value`."""
    pattern, group, min_length = _SECRET_PATTERNS["assign"]
    values = F.explode(F.regexp_extract_all("text", F.lit(pattern), group)).alias(
        "value"
    )
    matches = select_texts(docs).select(F.lit("like_assigned").alias("family"), values)
    return matches.where(F.length("value") >= min_length)


def train(
    credentials: DataFrame,
    docs: DataFrame,
    min_bits: float = 16.0,
    max_examples: int = 1000,
    max_example_chars: int = 256,
) -> SecretModel:
    """Fit the family models on `credentials` (`family`, `value`) and the background on `docs`.

    Each family is trained on at most `max_examples` distinct values, sampled by hash from those
    no longer than `max_example_chars` characters.
    """
    ship_package(docs.sparkSession)
    eligible = credentials.select("family", "value").dropna()
    eligible = eligible.where(F.length("value") <= max_example_chars).distinct()
    sample_rank = F.row_number().over(
        Window.partitionBy("family").orderBy(F.xxhash64("value"))
    )
    sample = eligible.withColumn("draw", sample_rank).where(
        F.col("draw") <= max_examples
    )
    examples = sorted(sample.groupBy("family").agg(F.collect_list("value")).collect())

    bigrams = select_texts(docs).mapInArrow(
        _count_pairs, "previous string, symbol string, n long"
    )
    bigrams = bigrams.groupBy("previous", "symbol").sum("n").collect()
    states = {
        symbol: i
        for i, symbol in enumerate(sorted({END, *(row[0] for row in bigrams)}))
    }
    background = Automaton.from_counts(
        {
            symbol: (n, states[symbol])
            for previous, symbol, n in bigrams
            if previous == state
        }
        for state in states
    )
    return SecretModel(
        {family: infer_automaton(values) for family, values in examples},
        background,
        min_bits,
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return `doc_id`, `certain_spans` (fixed regex matches) and all `spans` for each document.

    Spans are sorted by start offset, with ties ordered as assign, access, hex, then learnt formats.
    """
    ship_package(docs.sparkSession)
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    return select_texts(docs).mapInArrow(
        partial(_scan_batches, model),
        f"doc_id long, certain_spans {spans_type}, spans {spans_type}",
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, using Arrow to filter out non-matching texts first."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


def _certain_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[group]) >= min_length:
                spans_by_row[row].append(Span(kind, *match.span()))
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _iter_candidates(
    texts: pa.Array, regex_spans: list[list[Span]]
) -> Iterator[tuple[int, re.Match]]:
    """Yield the candidate tokens that are not contained in a fixed regex match."""
    max_ends = [
        [0, *accumulate((span.end for span in spans), max)] for spans in regex_spans
    ]
    for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
        n_preceding = bisect_right(
            regex_spans[row], match.start(), key=lambda span: span.start
        )
        if match.end() > max_ends[row][n_preceding]:
            yield row, match


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bigram_counts: Counter[tuple[str, str]] = Counter()
    for batch in batches:
        for _, match in _iter_candidates(batch["text"], _certain_spans(batch["text"])):
            bigram_counts.update(zip((END, *match[0]), (*match[0], END)))
    if bigram_counts:
        yield pa.record_batch(
            [*map(list, zip(*bigram_counts)), [*bigram_counts.values()]],
            ["previous", "symbol", "n"],
        )


def _scan_batches(
    model: SecretModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    )
    for batch in batches:
        regex_spans = _certain_spans(batch["text"])
        all_spans = [list(spans) for spans in regex_spans]
        for row, match in _iter_candidates(batch["text"], regex_spans):
            if family := model.family_of(match[0]):
                all_spans[row].append(Span(family, *match.span()))
        all_spans = [sorted(spans, key=lambda span: span.start) for spans in all_spans]
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(regex_spans, spans_type),
                pa.array(all_spans, spans_type),
            ],
            ["doc_id", "certain_spans", "spans"],
        )
