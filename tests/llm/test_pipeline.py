"""End-to-end tests for the corpus pipeline."""

import hashlib

import corpus_pipeline
from fleetspan.runtime import get_checkpoint_dir, create_local_df
from fleetspan.sources.files import list_visible_names
from tests.llm import corpus

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    reversed_prose = " ".join(reversed(corpus.PROSE.split()))
    rows = [
        (1, corpus.PROSE, "en", "src1", None),
        (1, corpus.PROSE, "en", "src1", None),
        (2, corpus.PROSE.replace("\n", " "), "en", "src1", 0),
        (3, corpus.PROSE + " Indeed.", "en", "src5", 0),
        (4, reversed_prose, None, None, 0),
        (5, corpus.PROSE * 2000, "en", "src0", 0),
        *(
            (10 + i, text, "en", "src0", 0)
            for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
        ),
    ]
    docs = corpus.with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2)
    )
    columns, ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert ids_by_stage[:3] == [[1, 1, 2, 3, 4], [1, 3, 4], [1, 4]]
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3]) == {1, 4}
    digests = {
        hashlib.sha256(text.encode()).hexdigest()
        for text in (corpus.PROSE, reversed_prose)
    }
    assert {row.decoded_sha256 for row in docs.collect()} == digests


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_retains_only_final_checkpoint(spark, tmp_path):
    rows = [
        (1, corpus.PROSE, "en", "src1", 0),
        (2, "x" + " " * 2_000_000 + "y", "en", "src1", 0),
    ]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    existing_checkpoints = set(list_visible_names(spark, get_checkpoint_dir(spark)))
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == [1]
    (new_checkpoint,) = (
        set(list_visible_names(spark, get_checkpoint_dir(spark))) - existing_checkpoints
    )
    assert "encode_tokens" in new_checkpoint
