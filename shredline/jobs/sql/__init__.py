"""Independent reference implementations of selected jobs, in DuckDB SQL over the landed tables.

Each file is named after its job. The tests compare the SQL results with the job's output.
"""

from importlib.resources import files


def load_job_sql(job_name: str) -> str:
    """Load a job's reference SQL, replacing each ``-- with NAME`` line with that shared fragment."""
    lines = files(__name__).joinpath(f"{job_name}.sql").read_text("utf-8").splitlines()
    return "\n".join(
        load_job_sql(line[8:]) if line.startswith("-- with ") else line
        for line in lines
    )
