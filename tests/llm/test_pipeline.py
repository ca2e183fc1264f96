import pytest

import corpus_pipeline
from corkwise.sources.scratch import scratch_table
from corkwise.sources.tables import create_local_table
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, rows

QUESTION = prose("question", 30)
# The low-quality texts and the email address are synthetic test data.
TEXTS = [
    *[
        (i, prose(i).replace(" ", "$$$ ") if i % 4 == 0 else prose(i))
        for i in range(300)
    ],
    (400, prose(1)),
    (401, prose(2) + " and an ending"),
    (402, f"{prose(402)} {QUESTION}"),
    (403, f"{prose(403)} someone@example.org"),
    *make_edge_case_rows(5000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, []),
        "labels": create_local_table(
            spark, [(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int"
        ),
        "benchmark": create_local_table(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = input_docs = documents(spark, TEXTS)
    remaining_ids, dropped_by_stage = {doc_id for doc_id, _ in TEXTS}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        text_by_id = dict(rows(docs.select("doc_id", "text")))
        docs = scratch_table(stage(spark, docs, folder))
        dropped_by_stage[name] = remaining_ids - {
            doc_id for (doc_id,) in rows(docs.select("doc_id"))
        }
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "quality_rules": {*range(0, 300, 4), *range(9001, 9006), -(2**62)},
        "near_duplicates": {400, 401},
        "decontamination": {402},
        "personal_data": set(),
        "packing": set(),
    }
    assert text_by_id == {
        i: text.replace("someone@example.org", "[EMAIL]")
        for i, text in TEXTS
        if i in remaining_ids
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_pass_through_edge_case_rows(spark, folder, name, stage):
    texts = make_edge_case_rows(500)
    result = stage(spark, documents(spark, texts), folder)
    expected = set(texts) if name == "near_duplicates" else texts
    assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id, _ in expected])


def test_empty_input_produces_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
