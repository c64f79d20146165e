"""Plain-SQL statements of the graph results, used to check the Spark jobs.

They are written for a single-node SQL engine over small tables: PageRank as
one common table expression per round, components as a recursive query.
They state what the Spark operators compute; they are not how the Spark
operators compute it.
"""

from __future__ import annotations


def graph_ctes(table: str, src: str, dst: str) -> str:
    """CTEs ``v(id)`` (non-NULL ends) and ``e(src, dst)`` (distinct pairs with both ends)."""
    return f"""v AS (
  SELECT DISTINCT id FROM (
    SELECT {src} AS id FROM {table} UNION ALL SELECT {dst} AS id FROM {table}) ends
  WHERE id IS NOT NULL),
e AS (
  SELECT DISTINCT {src} AS src, {dst} AS dst FROM {table}
  WHERE {src} IS NOT NULL AND {dst} IS NOT NULL)"""


def pagerank_ctes(rounds: int, reset: float = 0.15) -> str:
    """CTEs ``r0`` to ``r<rounds>`` of unscaled ranks, and ``pr(id, pagerank)`` scaled to sum N."""
    parts = [
        "od AS (SELECT src, COUNT(*) AS outdeg FROM e GROUP BY src)",
        "we AS (SELECT e.src, e.dst, CAST(1 AS DOUBLE) / od.outdeg AS w FROM e JOIN od ON e.src = od.src)",
        "r0 AS (SELECT id, CAST(1 AS DOUBLE) AS r FROM v)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT v.id, {reset} + {1 - reset} * COALESCE(c.s, 0) AS r FROM v LEFT JOIN ("
            f"SELECT we.dst, SUM(p.r * we.w) AS s FROM we JOIN r{i - 1} p ON we.src = p.id "
            f"GROUP BY we.dst) c ON v.id = c.dst)")
    parts.append(f"pr AS (SELECT id, r * (SELECT COUNT(*) FROM v) / (SELECT SUM(r) FROM r{rounds}) "
                 f"AS pagerank FROM r{rounds})")
    return ",\n".join(parts)


def components_ctes() -> str:
    """CTEs ``und`` (both directions, no self-loops), ``reach`` and ``cc(id, component)``."""
    return """und AS (
  SELECT src AS a, dst AS b FROM e WHERE src <> dst
  UNION SELECT dst AS a, src AS b FROM e WHERE src <> dst),
reach(id, comp) AS (
  SELECT id, id FROM v
  UNION
  SELECT u.b, r.comp FROM reach r JOIN und u ON r.id = u.a WHERE r.comp < u.b),
cc AS (SELECT id, MIN(comp) AS component FROM reach GROUP BY id)"""


def degree_ctes() -> str:
    """CTE ``deg(id, degree)``: distinct edges out plus in; a self-loop counts twice."""
    return """deg AS (
  SELECT id, COUNT(*) AS degree FROM (
    SELECT src AS id FROM e UNION ALL SELECT dst AS id FROM e) ends
  GROUP BY id)"""


def with_graph(table: str, src: str, dst: str, *ctes: str, recursive: bool = False) -> str:
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join([graph_ctes(table, src, dst), *ctes])
