"""Independent DuckDB reference SQL defining the expected results of the predefined queries.

The statements in ``sql/`` reference the input tables by name and favour clarity over performance.
A ``${name}`` placeholder refers to the statement with that name.
"""

import re
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` with all placeholders expanded."""
    return expand_subqueries(
        files("fluebook.queries").joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def expand_subqueries(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the corresponding subquery."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
