import datetime
import inspect
import json

import pytest

from tests.support import parse_date
from tillcast.cli import QUERIES, main
from tillcast.settings import Settings, load_settings, apply_overrides


@pytest.fixture
def run(capsys):
    def run_cli(line):
        exit_code = main(line.split())
        return exit_code, capsys.readouterr().out

    return run_cli


def test_query_defaults_match_default_settings():
    defaults = {"settings": Settings()} | vars(Settings())
    for query in QUERIES.values():
        parameters = inspect.signature(query).parameters
        assert all(
            parameters[name].default == defaults[name]
            for name in defaults
            if name in parameters
        )


def test_list_command_prints_all_queries(run):
    assert [line.split()[0] for line in run("list")[1].splitlines()] == list(QUERIES)


@pytest.mark.parametrize(
    "line",
    [
        "query nothing --data a",
        "stream forecasts --data a --output b",
        "land --data a --output b --settings absent",
    ],
)
def test_invalid_arguments_fail_fast(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_settings_preserve_defaults_and_reject_invalid_overrides(tmp_path):
    (tmp_path / "empty.yaml").write_text("")
    assert load_settings(f"{tmp_path}/empty.yaml") == Settings()
    assert (
        apply_overrides(Settings(), {"split": {"test_size": 0.3}}).split.validation_size
        == 0.1
    )
    with pytest.raises(ValueError, match="lag"):
        apply_overrides(Settings(), {"features": {"lag": [1]}})
    with pytest.raises(ValueError, match="Split sizes"):
        apply_overrides(Settings(), {"split": {"test_size": 0.95}})
