"""Tests for the corpus CLI."""

from __future__ import annotations

import pytest

from tillcast.llm.cli import COMMANDS, main
from tillcast.llm.queries import read_table


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in COMMANDS)
