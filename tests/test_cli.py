"""The command-line runner."""

import os
import subprocess
import sys

from ledgerflow.__main__ import available_jobs


def test_lists_jobs():
    names = available_jobs()
    assert "daily_avg_ether_cost" in names and "paced_replay_to_topics" in names
    assert all(not n.startswith("_") for n in names)


def test_runs_a_job(spark, data_dir, tmp_path):
    out = tmp_path / "daily"
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    subprocess.run(
        [sys.executable, "-m", "ledgerflow", "daily_avg_ether_cost", f"{data_dir}/sf0.001", str(out),
         "--master", "local[2]"],
        check=True, env=env, capture_output=True, timeout=600,
    )
    assert spark.read.parquet(str(out)).count() > 0
