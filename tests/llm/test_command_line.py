"""Tests for the corpus query CLI."""

import pytest

from floodmark.llm import __main__ as command_line
from floodmark.llm import queries
from tests.helpers import assert_same_rows


def test_writes_query_result_to_output_directory(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_dir = str(tmp_path / "out")
    command_line.main(["personal_data", "--data", small_data, "--output", output_dir])
    assert_same_rows(
        spark.read.parquet(output_dir), queries.personal_data(spark, small_data)
    )
    with pytest.raises(SystemExit):
        command_line.main(["read_table", "--data", small_data])
