"""Jobs over an archive's tables.

Each function takes a Spark session and the folder holding the archive's
tables (``<folder>/<table>.parquet``), binds the operators to those tables
and to the job's parameters, and returns the result as a DataFrame.  Jobs
that write (manifests, ledger runs, quarantine tables) write under the
folder they are given and return what they read back.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def statement_sql() -> dict[str, str]:
    """DuckDB statements of what some jobs return, keyed by job name.

    Each ``<job>.sql`` file beside the jobs restates one result in plain
    SQL over views named after the tables; the test suite runs it on DuckDB
    and compares it with the Spark job.
    """
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
