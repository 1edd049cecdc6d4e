from daytally.llm.__main__ import main
from daytally.llm.tables import read_corpus_table


def test_writes_job_result_to_output_directory(spark, small_dir, tmp_path):
    main(["page_texts", small_dir, str(tmp_path / "texts")])
    assert (
        spark.read.parquet(str(tmp_path / "texts")).count()
        == read_corpus_table(spark, small_dir, "pages").count()
    )
