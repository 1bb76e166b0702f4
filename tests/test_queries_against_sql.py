"""Tests for queries expressible in SQL, with DuckDB as the reference implementation."""

from __future__ import annotations

from pathlib import Path
from yardlake.queries import entry_points


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in entry_points() if f"`{name}`" not in docs] == []
