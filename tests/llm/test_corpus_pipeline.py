import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import collect_by_key, make_dataframe, values
from tillroll.storage.scratch import materialize


@pytest.fixture
def write_input(spark, tmp_path):
    def write_input(corpus, items):
        corpus.write.parquet(str(tmp_path / "documents.parquet"))
        benchmark = make_dataframe(spark, "item_id long, text string", enumerate(items))
        benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)

    return write_input


def test_each_stage_removes_only_its_target_content(spark, writer, write_input):
    original = writer.line(300)
    passage = writer.text(5)
    unique_text = writer.text()
    item = writer.line(30)
    texts = {
        0: original,
        1: f"{writer.text()}\n{passage}",
        2: "too short",
        3: original,
        4: f"{passage}\n{unique_text}",
        5: " ".join(writer.edited(original.split(), 3)),
        6: f"{writer.text()} {item} {writer.text()}",
    }
    docs = with_clashing_columns(make_documents(spark, list(texts.items())))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    input_dir = write_input(docs, [item])
    expected_dtypes = docs.dtypes
    for (name, stage), removed_id in zip(
        corpus_pipeline.STAGES[:-1], (2, 3, 5, 6), strict=True
    ):
        docs = materialize(stage(spark, docs, input_dir), name)
        del texts[removed_id]
        texts |= {4: unique_text} if name == "line_dedup" else {}
        assert docs.dtypes == expected_dtypes
        assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
            n: (text, len(text)) for n, text in texts.items()
        }


def test_run_packs_only_valid_documents_from_edge_case_input(
    spark, writer, write_input
):
    valid_text = writer.text()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, valid_text),
        (20, valid_text),
        (None, writer.text()),
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_input(make_documents(spark, rows, source=None), [None, writer.line()]),
    )
    chunks = values(packed_df, "doc_id", "piece", "ids")
    ids = np.frombuffer(b"".join(ids for _, _, ids in chunks), "<u2").tolist()
    assert ids == [
        token
        for document in reference_token_ids([EDGE_CASE_TEXTS[-1], valid_text], 0)
        for token in document
    ]


def test_run_returns_no_rows_for_empty_input(spark, write_input):
    assert corpus_pipeline.run(
        spark, write_input(make_documents(spark, []), [])
    ).isEmpty()
