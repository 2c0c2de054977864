from tideway.llm.__main__ import main


def test_query_writes_output_files_and_result_table(spark, small_data_dir, tmp_path):
    main(
        [
            "archive_round_trip",
            small_data_dir,
            "--output",
            f"{tmp_path}/crawl",
            "--result",
            f"{tmp_path}/index",
        ]
    )
    assert list(tmp_path.glob("crawl/archives/*.warc.gz"))
    index_df, pages_df = map(
        spark.read.parquet, (f"{tmp_path}/index", f"{small_data_dir}/pages.parquet")
    )
    assert index_df.count() == pages_df.count()
