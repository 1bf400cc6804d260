"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each ``sql/<query>.sql`` file is the body of one query over the views
``charger_register``, ``ev_catalog`` and ``readiness_requests``; the shared
definitions in ``sql/_common.sql`` restate the parsing and scoring rules in
plain SQL. Parameters (keywords, tokens, weights, patterns) are filled in from
the same constants the Spark code uses, so the two cannot drift apart. Tests
run these statements in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

import re
from importlib import resources

from chargeready.functions import scoring, text

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# The register restricted to each workbook's newest version.
CURRENT_REGISTER = """(
  SELECT DISTINCT r.* FROM charger_register r
  JOIN (SELECT workbook, max(received_at) AS received_at FROM charger_register GROUP BY workbook) l
    ON r.workbook = l.workbook AND r.received_at = l.received_at
)"""


def _read(name: str) -> str:
    return resources.files("chargeready.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _title(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '([{_CASED}]+|[^{_CASED}]+)'), "
        f"lambda p: CASE WHEN regexp_matches(p, '^[{_CASED}]') THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def _fill(sql: str, register: str) -> str:
    values = {
        "register": register,
        "missing_tokens": ", ".join(_quote(t) for t in text.MISSING_CELL_TOKENS),
        "digits_from": text._DIGITS_FROM,
        "digits_to": text._DIGITS_TO,
        "keyword_cases": " ".join(f"WHEN contains(a, {_quote(k)}) THEN {_quote(c)}" for k, c in text.CITY_KEYWORDS),
        "prefix_pattern": text.ADMIN_PREFIX_PATTERN,
        "strip_pattern": text._STRIP_PATTERN,
        "space": text.PY_SPACE,
        "weight_cases": " ".join(f"WHEN {_quote(k)} THEN {w}" for k, w in scoring.CATEGORY_WEIGHTS.items()),
    }
    sql = re.sub(r"\{\{title:(.+?)\}\}", lambda m: _title(m.group(1)), sql)
    return re.sub(r"\{\{(\w+)\}\}", lambda m: values[m.group(1)], sql)


def reference_sql(name: str, current_register: bool = False) -> str:
    """The full DuckDB statement of query ``name``.

    With ``current_register`` the register is first cut to each workbook's
    newest version (what the current-scores query reads).
    """
    register = CURRENT_REGISTER if current_register else "charger_register"
    return _fill(_read("_common") + "\n" + _read(name), register)


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("chargeready.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
