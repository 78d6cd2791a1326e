from lotbook.llm.__main__ import main
from tests.llm.corpus import run_corpus_sql
from tests.support import assert_tables_equal


def test_job_writes_output_files_and_result_table(spark, sample_dir, tmp_path):
    main(
        [
            "web_archive",
            sample_dir,
            "--output",
            f"{tmp_path}/archives",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert list((tmp_path / "archives").glob("*.warc.gz.index.jsonl"))
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_corpus_sql("web_archive", sample_dir),
    )
