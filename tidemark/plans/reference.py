"""Reference SQL shipped beside the jobs, stating their results over the raw tables.

Each ``<job>.sql`` file is DuckDB SQL over views named after the raw tables.
A placeholder inside a file stands for the whole statement of another job:
``__ARCHIVE__`` for the stored-archive rows of the full load,
``__STREAM_STATS__`` for the per-stream statistics, ``__MISALIGNED__`` for the
variables that files carry in another shape than the stored one and ``__DAILY__`` for the
daily summaries.
"""

from __future__ import annotations

from importlib import resources

# Placeholder -> job whose statement it stands for, in substitution order.
PLACEHOLDERS = {"__ARCHIVE__": "harvest_stream_archive", "__STREAM_STATS__": "stream_stats",
                "__MISALIGNED__": "conform_misaligned_variables", "__DAILY__": "summarize_daily_values"}


def _body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql() -> dict[str, str]:
    files = {e.name[:-4]: e.read_text() for e in resources.files(__package__).iterdir() if e.name.endswith(".sql")}
    for placeholder, job in PLACEHOLDERS.items():
        body = _body(files[job])
        files = {name: text.replace(placeholder, body) for name, text in files.items()}
    return files
