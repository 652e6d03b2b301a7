"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from crawlweave.cli import main
from crawlweave.sources.store import Store
from tests.brute_force.graph import canonical_aliases
from tests.brute_force.ranks import pagerank
from tests.brute_force.store import ReferenceStore
from tests.comparison import assert_same_rows
from tests.stores import assert_store_matches, create_store

pytestmark = pytest.mark.usefixtures("spark")


def test_exits_when_required_setting_is_missing(monkeypatch, capsys):
    monkeypatch.delenv("CRAWLWEAVE_STORE", raising=False)
    with pytest.raises(SystemExit):
        main(["open"])
    assert "--store" in capsys.readouterr().err


def test_reads_settings_from_arguments_with_environment_fallback(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setenv("CRAWLWEAVE_STORE", str(tmp_path))
    monkeypatch.setenv("CRAWLWEAVE_DAMPING", "0.5")
    monkeypatch.setenv("CRAWLWEAVE_MAX_ITERATIONS", "50")
    assert main(["import", "--data", awkward.path]) == 0
    assert main(["evict", "--updates", f"{awkward.path}/failure_updates.parquet"]) == 0
    assert main(["rank", "--max-iterations", "2"]) == 0
    expected = ReferenceStore(awkward).evict(awkward)
    expected.ranks, _ = pagerank(expected, damping=0.5, limit=2)
    assert_store_matches(Store.open(spark, tmp_path), expected)


def test_check_fails_on_constraint_violation(spark, awkward, tmp_path, capsys):
    store = create_store(spark, awkward, tmp_path)
    store.publish(
        store.state.replace(ranks=store.state.ranks.union(store.state.ranks.limit(2)))
    )
    assert main(["check", "--store", str(tmp_path)]) == 1
    assert capsys.readouterr().out == "ranks: 2 rows break primary_key\n"


def test_query_writes_results_to_parquet(awkward, tmp_path):
    output_path = tmp_path / "aliases"
    main(
        [
            "query",
            "--name",
            "canonical_aliases",
            "--data",
            awkward.path,
            "--output",
            str(output_path),
        ]
    )
    output_rows = [row.values() for row in pq.read_table(output_path).to_pylist()]
    assert_same_rows(output_rows, canonical_aliases(awkward))
