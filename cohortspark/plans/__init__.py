"""End-to-end jobs. Each public function takes a session and the folder holding the
raw sheets, builds one lazy plan (training jobs also fit models), and returns a DataFrame."""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what some jobs return, keyed by job name (``<name>.sql`` files
    beside the job modules). Tests run them over the same sheets, registered as views."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
