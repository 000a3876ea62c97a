"""DuckDB SQL fragments shared by the reference queries that test the jobs.

Each job module keeps, beside its DataFrame code, a SQL statement stating the same
result over the raw tables registered as views under their own names. These are
the cleaning rules written once in SQL, so every statement parses the same way.
"""

# Unicode white space as a RE2 class (ASCII controls, NEL and every separator).
WS = r"[\s\x{0B}\x{85}\p{Z}]"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def norm_id(expr: str) -> str:
    return f"regexp_replace({trim(expr)}, 'T-{WS}*0*', 'T-', 'g')"


def norm_name(expr: str) -> str:
    return f"upper({trim(expr)})"


def integral(expr: str, dtype: str = "INTEGER") -> str:
    t = trim(expr)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {dtype}) END)")


def money(expr: str) -> str:
    t = trim(f"replace(replace({expr}, '$', ''), ',', '')")
    return (f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END)")


def count(expr: str) -> str:
    return integral(f"replace({expr}, ',', '')", "BIGINT")


PARSED_LEDGER = f"""parsed AS (
  SELECT record_id AS row_id,
         {norm_id('tif_number')} AS district_id,
         {integral('report_year')} AS year,
         {money('total_expenditure')} AS expenditure,
         {money('property_tax_increment_cumulative')} AS increment_cum,
         {money('property_tax_revenue')} AS revenue,
         filed_at
  FROM tif_ledger)"""

ROLLUP = f"""{PARSED_LEDGER},
rollup AS (
  SELECT district_id,
         CAST(coalesce(sum(expenditure), 0) AS DECIMAL(18,2)) AS cumulative_expenditure,
         arg_max(increment_cum, (year IS NULL, coalesce(year, 0), row_id))
           FILTER (WHERE increment_cum IS NOT NULL) AS cumulative_increment
  FROM parsed WHERE district_id IS NOT NULL GROUP BY district_id),
rollup_ratio AS (
  SELECT *, CAST(cumulative_expenditure AS DOUBLE) / nullif(CAST(cumulative_increment AS DOUBLE), 0) AS ratio
  FROM rollup)"""

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"


def wkt_json(expr: str) -> str:
    body = (f"regexp_replace(translate(regexp_replace(regexp_replace({expr}, '(?i)^\\s*(MULTI)?POLYGON\\s*', ''), "
            f"'({_NUM})\\s+({_NUM})', '[\\1,\\2]', 'g'), '()', '[]'), '\\s+', '', 'g')")
    return (f"(CASE WHEN regexp_matches({expr}, '(?i)^\\s*MULTIPOLYGON\\s*\\(') THEN {body} "
            f"WHEN regexp_matches({expr}, '(?i)^\\s*POLYGON\\s*\\(') THEN '[' || {body} || ']' END)")


def wkt_geometry(expr: str) -> str:
    j = wkt_json(expr)
    return f"(CASE WHEN regexp_matches({j}, '^[\\[\\]0-9eE.,+-]+$') THEN TRY_CAST({j} AS DOUBLE[][][][]) END)"


def geometry_ok(g: str) -> str:
    ring = ("len(r) > 0 AND r[1] = r[-1] AND coalesce(list_bool_and(list_transform(r, lambda v: "
            "v IS NOT NULL AND len(v) = 2 AND v[1] IS NOT NULL AND v[2] IS NOT NULL)), false)")
    part = f"len(p) > 0 AND coalesce(list_bool_and(list_transform(p, lambda r: {ring})), false)"
    return (f"coalesce({g} IS NOT NULL AND len({g}) > 0 AND "
            f"coalesce(list_bool_and(list_transform({g}, lambda p: {part})), false), false)")


def _ring_sum(term: str) -> str:
    return f"coalesce(list_sum(list_transform(range(1, len(r)), lambda i: {term})), 0.0)"


def centroid_xy(g: str) -> tuple[str, str]:
    ox, oy = f"{g}[1][1][1][1]", f"{g}[1][1][1][2]"
    x1, y1 = f"(r[i][1] - {ox})", f"(r[i][2] - {oy})"
    x2, y2 = f"(r[i + 1][1] - {ox})", f"(r[i + 1][2] - {oy})"
    c = f"({x1} * {y2} - {x2} * {y1})"
    a = _ring_sum(c)
    sign = f"(CASE WHEN j = 1 THEN sign({a}) ELSE -sign({a}) END)"

    def total(term):
        return (f"coalesce(list_sum(flatten(list_transform({g}, lambda p: "
                f"list_transform(p, lambda r, j: {sign} * {term})))), 0.0)")

    ta = total(a)
    tx = total(_ring_sum(f"({x1} + {x2}) * {c}"))
    ty = total(_ring_sum(f"({y1} + {y2}) * {c}"))
    cx = f"(CASE WHEN {ta} <> 0 THEN {tx} / (3 * {ta}) + {ox} END)"
    cy = f"(CASE WHEN {ta} <> 0 THEN {ty} / (3 * {ta}) + {oy} END)"
    return cx, cy


def contains(g: str, px: str, py: str) -> str:
    x1, y1, x2, y2 = "r[i][1]", "r[i][2]", "r[i + 1][1]", "r[i + 1][2]"
    d = f"(({x2} - {x1}) * ({py} - {y1}) - ({px} - {x1}) * ({y2} - {y1}))"
    cross = f"((({y1} > {py}) <> ({y2} > {py})) AND (({d} > 0) = ({y2} > {y1})))"
    on = (f"({d} = 0 AND {px} BETWEEN least({x1}, {x2}) AND greatest({x1}, {x2}) "
          f"AND {py} BETWEEN least({y1}, {y2}) AND greatest({y1}, {y2}))")
    odd = f"(len(list_filter(range(1, len(r)), lambda i: {cross})) % 2 = 1)"
    on_ring = f"coalesce(list_bool_or(list_transform(range(1, len(r)), lambda i: {on})), false)"
    on_any = (f"coalesce(list_bool_or(flatten(list_transform({g}, lambda p: "
              f"list_transform(p, lambda r: {on_ring})))), false)")
    inside = (f"coalesce(list_bool_or(list_transform({g}, lambda p: "
              f"list_bool_or(list_transform(p, lambda r, j: j = 1 AND {odd})) AND "
              f"NOT coalesce(list_bool_or(list_transform(p, lambda r, j: j > 1 AND {odd})), false))), false)")
    return f"(NOT {on_any} AND {inside})"


def quantiles(name: str, source: str, value: str, probs, by: tuple = ()) -> str:
    """CTEs ``<name>(by..., i, value)``: exact quantiles by integer rank arithmetic.

    ``probs`` are (numerator, denominator) pairs; position ``p(n-1)`` is split into
    its integral part and remainder exactly, then interpolated linearly.
    """
    gb = ", ".join(by)
    part = f"PARTITION BY {gb}" if by else ""
    sel_by = "".join(f"{b}, " for b in by)
    on_by = "".join(f" AND r.{b} = p.{b}" for b in by)
    targets = ", ".join(f"({i}, {n}, {d})" for i, (n, d) in enumerate(probs))
    return f"""{name}_ranked AS (
  SELECT {sel_by}CAST({value} AS DOUBLE) AS v,
         row_number() OVER ({part} ORDER BY CAST({value} AS DOUBLE)) - 1 AS k,
         count(*) OVER ({part}) AS n
  FROM {source} WHERE {value} IS NOT NULL),
{name}_pos AS (
  SELECT DISTINCT {sel_by}t.i, (t.num * (r.n - 1)) // t.den AS lo, (t.num * (r.n - 1)) % t.den AS rem, t.den
  FROM {name}_ranked r, (VALUES {targets}) t(i, num, den)),
{name} AS (
  SELECT {''.join(f'p.{b}, ' for b in by)}p.i,
         CASE WHEN p.rem = 0 THEN max(CASE WHEN r.k = p.lo THEN r.v END)
              ELSE max(CASE WHEN r.k = p.lo THEN r.v END)
                   + (max(CASE WHEN r.k = p.lo + 1 THEN r.v END) - max(CASE WHEN r.k = p.lo THEN r.v END))
                     * p.rem / p.den END AS value
  FROM {name}_pos p JOIN {name}_ranked r ON r.k IN (p.lo, p.lo + 1){on_by}
  GROUP BY {''.join(f'p.{b}, ' for b in by)}p.i, p.rem, p.den, p.lo)"""


QUINTILES = [(0, 1), (1, 5), (2, 5), (3, 5), (4, 5), (1, 1)]
TERCILES = [(0, 1), (1, 3), (2, 3), (1, 1)]


def edges_array(name: str, by: tuple = ()) -> str:
    """CTE ``<name>_edges(by..., e)`` with the quantiles of ``name`` as an ordered list."""
    gb = "".join(f"{b}, " for b in by)
    group = f"GROUP BY {', '.join(by)}" if by else ""
    return f"{name}_edges AS (SELECT {gb}list(value ORDER BY i) AS e FROM {name} {group})"


def cut(value: str, edges: str) -> str:
    """Right-closed bin of ``value`` in list ``edges``; lowest edge in bin 1; outside null."""
    return (f"(CASE WHEN {value} >= {edges}[1] AND {value} <= {edges}[-1] THEN "
            f"CAST(greatest(1, len(list_filter({edges}, lambda x: x < {value}))) AS INTEGER) END)")
