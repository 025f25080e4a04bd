"""DuckDB SQL stating what some datasets return, used to test them.

Each ``<dataset>.sql`` file in this folder is a query over the source tables registered as
views under their names (``companies``, ``market_data``, ...). Decimals are cast as the reads
cast them: scale 0 to FLOAT, other scales to DOUBLE.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Dataset name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
