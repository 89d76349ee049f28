"""Tests that the documentation stays in sync with the code."""

import re
import runpy
from pathlib import Path

from lakesync.jobs.registry import discover_jobs

ROOT = Path(__file__).resolve().parents[1]


def test_readme_examples_run(spark, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```",
        (ROOT / "README.md").read_text(encoding="utf-8"),
        re.DOTALL,
    )
    script = tmp_path / "examples.py"
    script.write_text(
        "\n".join(examples).replace('"lake/', f'"{tmp_path}/'), encoding="utf-8"
    )
    assert runpy.run_path(str(script))["spark"] is spark


def test_all_jobs_are_documented():
    jobs_section = (
        (ROOT / "docs" / "jobs.md")
        .read_text(encoding="utf-8")
        .partition("## `lakesync.jobs")[2]
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", jobs_section, re.MULTILINE)) == sorted(
        discover_jobs()
    )
