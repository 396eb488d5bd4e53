"""Check that the documentation stays in sync with the code."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

from tailback import cli
from tailback.plans.catalogue import QUERIES

ROOT = Path(__file__).resolve().parents[1]
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_every_command_is_documented():
    assert [name for name in cli.COMMANDS if f"`{name}`" not in README] == []


def test_every_query_is_documented():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []


def test_readme_example_commands_are_valid():
    unwrapped = README.replace("\\\n", "")
    lines = re.findall(
        r"(?:^python -m tailback|__main__\.py) (.*)", unwrapped, re.MULTILINE
    )
    assert lines
    for line in lines:
        cli.build_parser().parse_args(shlex.split(line))
