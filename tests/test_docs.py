from pathlib import Path

from fluebook.queries.registry import discover_queries


def test_every_registered_query_is_documented_with_its_summary():
    docs_text = (Path(__file__).parents[1] / "docs" / "runs.md").read_text("utf-8")
    for name, query in discover_queries().items():
        assert f"| `{name}` | {query.__doc__.splitlines()[0]} |" in docs_text
