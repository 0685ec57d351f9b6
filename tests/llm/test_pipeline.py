"""Tests for the corpus pipeline. The low-quality text, toxic text, benchmark and credential are synthetic."""

import pytest

import corpus_pipeline
from flowlens.llm.secret_ledger import SecretLedger
from flowlens.llm.sentence_pieces import decode_pieces
from flowlens.session import local_table
from flowlens.sources.storage import new_scratch_folder
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

CLEAN_TEXTS = [generate_text(n, 150) for n in range(120)]
LOW_QUALITY_TEXTS = [
    generate_text(n, 150).upper().replace(" ", "!! ") for n in range(200, 260)
]
TOXIC_TEXTS = [f"{generate_text(n, 150)} utter nincompoop" for n in range(300, 360)]
BENCHMARK_QUESTION = " ".join(f"riddle{letter}" for letter in "abcdefghijkl")
TEXT_WITH_SECRET = f"{generate_text('secret', 150)} password=made-up-for-tests end"
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} one more",
    f"{generate_text('leak', 150)} {BENCHMARK_QUESTION}",
    None,
    "",
    TEXT_WITH_SECRET,
]


@pytest.fixture(scope="module")
def data_dir(spark) -> str:
    corpus_dir = new_scratch_folder(spark, "corpus")
    labels = [
        (doc_id, int(not 120 <= doc_id < 180), int(doc_id >= 180))
        for doc_id in range(240)
        if doc_id % 3
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(
                spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + TOXIC_TEXTS + INJECTED_TEXTS
            )
        ),
        "labels": local_table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": local_table(
            spark, [(0, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet((corpus_dir / f"{name}.parquet").path)
    return corpus_dir.path


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    redacted_text = TEXT_WITH_SECRET.replace("password=made-up-for-tests", "[assign]")
    actual = decode_pieces(encoded_df).select("doc_id", "text").collect()
    assert sorted(actual) == [*enumerate(CLEAN_TEXTS), (245, redacted_text)]


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "odd"])
@pytest.mark.parametrize("number, staying", list(enumerate([10, 11, 16, 16, 16])))
def test_each_stage_handles_empty_and_edge_case_input(
    spark, data_dir, number, staying, copies
):
    rows = [(None, text, None, None, None) for text in EDGE_CASE_TEXTS * copies]
    docs_df = with_conflicting_columns(local_table(spark, rows, DOCUMENT_SCHEMA))
    _, apply_stage = corpus_pipeline.STAGES[number]
    result_df = apply_stage(spark, docs_df, data_dir)
    assert len(result_df.collect()) == (staying if copies else 0)
    assert (
        result_df.dtypes == docs_df.dtypes or number == len(corpus_pipeline.STAGES) - 1
    )


def test_run_resumes_after_last_completed_stage_unless_input_changed(spark):
    input_dir = new_scratch_folder(spark, "corpus")
    work_dir = new_scratch_folder(spark, "work")
    executed_stages = []
    for table_name in ("documents", "labels", "benchmark"):
        make_documents_df(spark, CLEAN_TEXTS[:4]).coalesce(1).write.parquet(
            (input_dir / f"{table_name}.parquet").path
        )

    def run_pipeline(**conditions: str) -> list[int]:
        def make_filter_stage(name: str) -> corpus_pipeline.Stage:
            def apply_filter(session, docs_df, data_dir):
                executed_stages.append(name)
                return docs_df.where(conditions[name])

            return name, apply_filter

        executed_stages.clear()
        *_, final_df = corpus_pipeline.run_stages(
            spark,
            input_dir.path,
            work_dir.path,
            list(map(make_filter_stage, conditions)),
        ).values()
        return sorted(row.doc_id for row in final_df.collect())

    with pytest.raises(Exception, match="stopped midway"):
        run_pipeline(
            first="doc_id > 0",
            second="assert_true(doc_id < 3, 'stopped midway') IS NULL",
        )
    assert run_pipeline(first="doc_id > 0", second="doc_id <> 2") == [
        1,
        3,
    ] and executed_stages == ["second"]
    assert (
        run_pipeline(first="doc_id > 0", second="doc_id <> 2") == [1, 3]
        and executed_stages == []
    )
    assert run_pipeline(
        stricter="doc_id > 9", second="doc_id <> 2"
    ) == [] and executed_stages == ["stricter", "second"]
    make_documents_df(spark, CLEAN_TEXTS[:1], [7]).write.parquet(
        (input_dir / "documents.parquet").path, mode="append"
    )
    assert run_pipeline(first="doc_id > 0", second="doc_id <> 2") == [
        1,
        3,
        7,
    ] and executed_stages == ["first", "second"]


def test_persisted_ledger_scans_only_new_texts(spark):
    ledger_dir = new_scratch_folder(spark, "ledger")
    redacted_df = corpus_pipeline.redact_secrets(
        spark, make_documents_df(spark, [TEXT_WITH_SECRET]), "", ledger_dir.path
    )
    assert redacted_df.first().text.endswith("[assign] end")
    ledger = SecretLedger(ledger_dir)
    assert ledger.update(
        make_documents_df(spark, [CLEAN_TEXTS[0], TEXT_WITH_SECRET])
    ) == len(ledger.rules)
