"""Tests for the command-line interface."""

import pytest

from storelens.catalog import all_queries
from storelens.cli import main


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in entries if description] == list(
        all_queries()
    )
