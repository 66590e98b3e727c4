"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` file beside the job modules is a DuckDB query over the
tables registered as views under their names. Tests run both and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql"):
            with open(os.path.join(_HERE, f)) as fh:
                out[f[:-4]] = fh.read()
    return out
