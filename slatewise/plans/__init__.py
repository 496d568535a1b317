"""Predefined jobs over the operator's raw tables.

Each job takes a SparkSession and a data directory, and returns a DataFrame. Jobs that also write tables or reports
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Most jobs have an independent DuckDB SQL reference implementation in ``sql/``, which the tests compare results against.
"""

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the reference SQL for each job that has it, keyed by job name."""
    paths = sorted(
        files(__name__).joinpath("sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text()
        for path in paths
        if path.name.endswith(".sql")
    }
