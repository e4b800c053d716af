"""DuckDB SQL stating what each query returns, keyed by query name.

The statements live next to the query code (the ``*_SQL`` constants of
each plans module); this module only gathers them.
"""

from tally.plans import graph, numbers, shared, text

ORACLE_SQL: dict[str, str] = {}
for _module in (numbers, graph, text, shared):
    ORACLE_SQL.update(getattr(_module, "ORACLE_SQL", {}))
