"""DuckDB SQL fragments used to state, independently of the Spark plans, what
the jobs return. The statements built from them run over views named after
the tables and serve as test oracles; they favour plain joins over speed."""

from __future__ import annotations


def trim_ws(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def norm_label(x: str) -> str:
    return f"lower({trim_ws(x)})"


def parsed_day(x: str) -> str:
    """Day of a text date of the form YYYY-MM-DD or YYYY-MM-DD HH:MM:SS (24-hour), else NULL."""
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({t} AS DATE) "
        f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"AND CAST(substr({t}, 12, 2) AS INT) < 24 AND CAST(substr({t}, 15, 2) AS INT) < 60 "
        f"AND CAST(substr({t}, 18, 2) AS INT) < 60 THEN CAST(try_cast({t} AS TIMESTAMP) AS DATE) END)"
    )


def _ok(a: str, b: str) -> str:
    return f"len({a}) = len({b}) AND list_count({a}) = len({a}) AND list_count({b}) = len({b})"


def euclid(a: str, b: str) -> str:
    return (f"(CASE WHEN {_ok(a, b)} THEN sqrt(list_sum(list_transform(CAST({a} AS DOUBLE[]), "
            f"lambda x, i: (x - CAST({b}[i] AS DOUBLE)) * (x - CAST({b}[i] AS DOUBLE))))) END)")


def manhattan(a: str, b: str) -> str:
    return (f"(CASE WHEN {_ok(a, b)} THEN list_sum(list_transform(CAST({a} AS DOUBLE[]), "
            f"lambda x, i: abs(x - CAST({b}[i] AS DOUBLE)))) END)")


def _sq(a: str) -> str:
    return f"sqrt(list_sum(list_transform(CAST({a} AS DOUBLE[]), lambda x: x * x)))"


def cosine(a: str, b: str) -> str:
    dot = f"list_sum(list_transform(CAST({a} AS DOUBLE[]), lambda x, i: x * CAST({b}[i] AS DOUBLE)))"
    return (f"(CASE WHEN {_ok(a, b)} AND {_sq(a)} * {_sq(b)} <> 0 "
            f"THEN 1.0 - {dot} / ({_sq(a)} * {_sq(b)}) END)")


def encoder_ctes(name: str, source: str) -> str:
    """CTEs computing the hashing encoder: ``source`` yields (k, text); ``name`` yields (k, vec)."""
    return f"""
{name}_tok AS (SELECT k, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS tok FROM ({source})),
{name}_dig AS (SELECT k, j, sum(CAST(('0x' || substr(sha256(tok), j, 1)) AS INTEGER) - 7.5) AS v
               FROM {name}_tok, range(1, 65) r(j) GROUP BY k, j),
{name}_norm AS (SELECT k, sqrt(sum(v * v)) AS n FROM {name}_dig GROUP BY k),
{name} AS (SELECT d.k, list(CAST(d.v / nn.n AS FLOAT) ORDER BY d.j) AS vec
           FROM {name}_dig d JOIN {name}_norm nn USING (k) WHERE nn.n > 0 GROUP BY d.k)"""


def label_score_ctes(name: str, table: str, column: str, phrases: dict[str, str]) -> str:
    """CTEs ending in ``name`` with (label, <out>...) distances of each distinct label to each phrase."""
    phrase_rows = " UNION ALL ".join(f"SELECT '{p}' AS k, '{p}' AS text" for p in phrases.values())
    cols = ", ".join(
        f"(SELECT {euclid('lv.vec', 'pv.vec')} FROM {name}_pv pv WHERE pv.k = '{p}') AS {out}"
        for out, p in phrases.items())
    return (
        encoder_ctes(f"{name}_lv", f"SELECT DISTINCT {column} AS k, {column} AS text FROM {table} "
                                  f"WHERE {column} IS NOT NULL") + ",\n"
        + encoder_ctes(f"{name}_pv", phrase_rows) + ",\n"
        + f"{name} AS (SELECT lv.k AS label, {cols} FROM {name}_lv lv)"
    )
