"""End-to-end pipeline test on a synthetic corpus that exercises every stage."""

import random

import corpus_pipeline
from quietshelf.llm import bpe, tables
from tests.llm.support import random_text, with_conflicting_columns, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    article = random_text(rng, 200)
    question = random_text(rng, 20)
    long_text = random_text(rng, 50_000)
    texts = {
        0: f"{article}. You stupid idiot",
        1: article,
        2: f"{article} again",
        3: f"{random_text(rng, 40)} {question.title()}",
        4: f"Born on 1/2/1990, {random_text(rng, 30)}",
        5: None,
        6: "",
        7: long_text,
    }
    rows = [(n, text, None, None, text and len(text) or 0) for n, text in texts.items()]
    benchmark = [(1, question.title())]
    data_dir = write_corpus(tmp_path, documents=rows + rows[-1:], benchmark=benchmark)

    docs = tables.read(spark, data_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, with_conflicting_columns(docs), data_dir).write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.orderBy("doc_id").collect()
        assert docs.columns == tables.DOCUMENT_COLUMNS or name == "tokenization"

    assert [[row.doc_id for row in rows] for rows in stage_outputs.values()] == [
        [1, 2, 3, 4, 5, 6, 7, 7],
        [1, 3, 4, 5, 6, 7],
        *[[1, 4, 5, 6, 7]] * 3,
    ]
    assert [
        row.doc_id for row in stage_outputs["pii"] if row.text != texts[row.doc_id]
    ] == [4]
    tokens = bpe.read_ranks()
    for before, after in zip(stage_outputs["pii"], stage_outputs["tokenization"]):
        assert before.n_chars == len(before.text or "") and after.lossless
        assert b"".join(tokens[rank] for rank in after.token_ids).decode() == (
            before.text or ""
        )
    assert (
        corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
        == stage_outputs["tokenization"]
    )
