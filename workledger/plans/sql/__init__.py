"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is a plain statement over the tables registered as
views under their names; tests run it on DuckDB and compare it with the
Spark job of the same name.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def statements() -> dict[str, str]:
    """Map each job name to its reference SQL."""
    out = {}
    for fname in sorted(os.listdir(_HERE)):
        if fname.endswith(".sql"):
            with open(os.path.join(_HERE, fname), encoding="utf-8") as fh:
                out[fname[:-4]] = fh.read()
    return out
