"""Test CLI commands and the exit codes they return to a scheduler."""

from pathlib import Path

import pytest

from tillroll import menu
from tillroll.cli import main
from tillroll.sources.layer import Layer
from tillroll.sources.table import Table

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_list_prints_every_query(capsys):
    assert run_cli("list") == 0
    output = capsys.readouterr().out
    assert all(name in output for name in menu.QUERIES)


def test_documentation_lists_every_query_with_its_description():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in menu.QUERIES.items():
        assert f"`{name}`" in docs_text and menu.describe_query(query) in docs_text


def test_mirror_replicate_and_verify(odd, generated, tmp_path):
    raw = tmp_path / "raw"
    warehouse = tmp_path / "warehouse"
    assert (
        run_cli("mirror", "--source", odd, "--only", "products", "--target", raw) == 0
    )
    assert run_cli("replicate", "--source", f"layer:{raw}", "--target", warehouse) == 0
    assert (
        run_cli("verify", "--source", odd, "--only", "products", "--target", warehouse)
        == 0
    )
    assert (
        run_cli(
            "verify", "--source", generated, "--only", "products", "--target", warehouse
        )
        == 1
    )
    assert (
        run_cli("replicate", "--source", tmp_path / "nothing", "--target", warehouse)
        == 1
    )


def test_failed_key_check_exits_nonzero_but_keeps_marts(spark, odd, tmp_path):
    assert run_cli("marts", "--source", odd, "--target", tmp_path) == 1
    assert len(Layer(spark, str(tmp_path)).tables()) == 4


@pytest.mark.parametrize("name", ["enforce_constraints"])
def test_rejected_publish_writes_report_and_exits_nonzero(
    spark, odd, tmp_path, caplog, name
):
    assert run_cli("run", name, "--source", odd, "--output", tmp_path) == 1
    assert (
        "not published" in caplog.text
        and Table(spark, str(tmp_path)).read().count() > 0
    )
