"""Reference SQL (DuckDB dialect) stating what jobs return.

Each ``<name>.sql`` file beside this module computes, over the raw tables
registered as views under their own names, the rows the job of the same name
in ``sitelab.jobs`` returns.  Files whose name starts with ``_`` are shared
fragments: ``{{_name}}`` in a query is replaced by the fragment's text.  The
tests run both sides and compare them.
"""

from __future__ import annotations

from importlib import resources


def _strip_comment(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql() -> dict[str, str]:
    """Job name to SQL text for every ``.sql`` query file in this package."""
    files = {e.name[:-4]: e.read_text() for e in resources.files(__name__).iterdir() if e.name.endswith(".sql")}
    fragments = {name: _strip_comment(text) for name, text in files.items() if name.startswith("_")}
    out = {}
    for name, text in files.items():
        if name.startswith("_"):
            continue
        for frag, body in fragments.items():
            text = text.replace("{{" + frag + "}}", body)
        out[name] = text
    return dict(sorted(out.items()))
