"""The command line runs a job and writes its result."""

from __future__ import annotations

from ratewise.__main__ import main


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "top"
    assert main(["run", "top_raters", sf0001, str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert len(rows) == 100 and sorted(r.pos for r in rows) == list(range(100))
