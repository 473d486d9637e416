"""Tests for the corpus operators' command-line interface."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from floodgauge.llm.__main__ import main


def test_writes_result_and_fails_if_output_exists(spark, tiny_dir, tmp_path):
    args = ["url_verdicts", tiny_dir, str(tmp_path / "verdicts")]
    main(args)
    assert "verdict" in spark.read.parquet(args[-1]).columns
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "150%" in capsys.readouterr().out
