import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corkwise.llm import tokenizing
from corkwise.llm.cutting_stock import plan_sequences
from corkwise.llm.packing import assemble_sequences, pack
from corkwise.llm.tokenizing import tokenize, tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, rows


@settings(deadline=None, max_examples=50)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12), max_size=12
    )
)
def test_plan_allocates_exactly_one_slot_per_chunk(histogram):
    slot_counts = Counter()
    for pattern, count in plan_sequences(histogram, 40).items():
        assert 0 < sum(pattern) <= 40
        for length in pattern:
            slot_counts[length] += count
    assert slot_counts == histogram


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    # Best-fit decreasing needs 11,000 sequences for this input; the optimum is 9,000.
    plan = plan_sequences({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert plan.total() <= 9050


def test_padding_is_negligible_for_long_tailed_lengths():
    rng = random.Random(0)
    lengths = [min(512, 1 + int(rng.lognormvariate(5, 1))) for _ in range(50_000)]
    assert plan_sequences(Counter(lengths), 512).total() <= 1.002 * sum(lengths) / 512


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_preserve_document_tokens(spark, name):
    texts = [
        *[(n, prose(n, n)) for n in range(60)],
        (70, "a " * 63),
        (71, "a " * 64),
        *make_edge_case_rows(5000),
    ]
    chunks = tokenize(documents(spark, texts), tokenizer_path(name), max_length=64)
    packed = pack(
        chunks.withColumns(
            {column: F.lit(1) for column in ("offset", "rank", "copies")}
        ),
        64,
    )
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4").tolist()
        for row in rows(assemble_sequences(packed))
    }

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed.collect()
    ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) <= 64
    assert sorted(sequences) == list(range(len(sequences)))


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_IDS", 100)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder = tokenizing._Encoder(tokenizer.to_str())
    for text in [*map(prose, range(5)), "x" * 5000, prose(0)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_pack_accepts_empty_input_and_rejects_oversized_chunks(spark):
    assert pack(tokenize(documents(spark, []), tokenizer_path())).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 4"):
        pack(tokenize(documents(spark, [(1, prose(1))]), tokenizer_path()), 4)
