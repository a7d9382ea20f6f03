"""Tests for the corpus operators' CLI."""

from tests.support import get_shared_data_dir
from wearline.llm.__main__ import main
from wearline.session import SESSION_DEFAULTS


def test_command_writes_output_table_and_archives(spark, tmp_path, configure):
    configure(SESSION_DEFAULTS)
    data_dir = get_shared_data_dir("sf0.001")

    main(["archived_pages", "--data", data_dir, "--output", str(tmp_path)])

    output_df = spark.read.parquet(f"{tmp_path}/archived_pages")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert output_df.count() == pages_df.count() and any(
        tmp_path.glob("archives/*.warc.gz")
    )
