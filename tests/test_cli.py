"""The command-line launcher."""

from __future__ import annotations

import os

from lineflow.__main__ import jobs, main
from tests.conftest import data_root


def test_registry_lists_jobs():
    names = jobs()
    assert "ranked_word_count_job" in names and "order_sliding_top_k" in names
    assert "scan_text_files" not in names and "static_lookups" not in names


def test_run_job_to_result_table(spark, tmp_dir, capsys):
    data = os.path.join(data_root(), "sf0.001")
    assert main(["top_provinces_by_revenue", data, "--option", "k=2"], spark=spark) == 0
    assert capsys.readouterr().out.strip() == "top_provinces_by_revenue: 2 rows"
    out = os.path.join(tmp_dir, "result")
    main(["pair_sort_job", data, "--output", os.path.join(tmp_dir, "o"), "--result", out], spark=spark)
    assert spark.read.parquet(out).count() > 0
