"""Smoke tests for the code example and CLI command in the package README."""

import re
import runpy
from pathlib import Path

from lakesync import llm
from lakesync.llm.__main__ import main
from tests.support import sample_dir


def test_readme_example_runs(spark, tmp_path):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    script = tmp_path / "example.py"
    script.write_text(
        re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], encoding="utf-8"
    )
    assert runpy.run_path(str(script))["spark"] is spark


def test_job_runs_from_cli(spark, tmp_path):
    main(["source_mixing", sample_dir("sf0.001"), str(tmp_path / "mix")])
    assert "slot" in spark.read.parquet(str(tmp_path / "mix")).columns
