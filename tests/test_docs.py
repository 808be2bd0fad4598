"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

from rowgate.queries import get_builtin_queries

ROOT = Path(__file__).parents[1]


def test_query_catalog_matches_builtin_queries():
    documented = re.findall(
        r"^\| \[`(\w+)`\]", (ROOT / "docs/queries.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == list(get_builtin_queries())


@pytest.mark.usefixtures("spark")
def test_readme_python_examples_run(small_dir, tmp_path):
    namespace = {"data_dir": small_dir, "lake_dir": str(tmp_path)}
    for example in re.findall(
        r"```python\n(.*?)```", (ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert (
        namespace["rejected"].count() == 2 and namespace["lake"].last_log()["published"]
    )
