"""End-to-end pipeline tests on a corpus with one case per stage. The password is a dummy value."""

from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from lotbook.session import staged
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import collect_dicts, collect_tuples


def write_tables(spark, data_dir, rows) -> None:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": documents(spark, rows)
        .where("doc_id <> 104")
        .selectExpr("doc_id", "1 AS quality"),
        "benchmark": documents(spark, [(1, generate_prose(500, 30))]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rows = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(30)]
    rows += [
        (101, f"{generate_prose(3, 200)} extra"),
        (102, f"{generate_prose(102, 99)} {generate_prose(500, 30)}"),
    ]
    rows += [
        (103, f"{generate_prose(103, 99)} password=hunter22"),
        (104, generate_prose(104, 400).replace(" ", " | ")),
        *EDGE_CASE_ROWS,
    ]
    write_tables(spark, tmp_path, rows)
    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    monkeypatch.setattr(
        corpus_pipeline,
        "staged",
        lambda df: stage_dfs.append(staged(df)) or stage_dfs[-1],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    id_counts = [
        Counter(row["doc_id"] for row in collect_dicts(df.select("doc_id")))
        for df in stage_dfs[:-1]
    ]
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids == [
        {104, 9000, 9001, 9002, 9003, 9004, 9006, None},
        {101, 9007, 9008},
        {102},
        set(),
    ]
    redacted_text = f"{generate_prose(103, 99)} password=[REDACTED]"
    assert collect_tuples(
        stage_dfs[4].exceptAll(stage_dfs[3]).select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    assert (
        Counter(row["doc_id"] for row in collect_dicts(chunks.where("start = 0")))
        == id_counts[-1]
    )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
