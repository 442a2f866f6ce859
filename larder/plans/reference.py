"""Reference SQL kept beside the plans it states, for checking them.

Each ``sql/<name>.sql`` file states, in DuckDB SQL over tables registered
under their own names, what one plan returns.  They are specifications
for tests, not a second engine: the library never runs them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every reference SQL file."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def standalone_sql(name: str) -> str:
    """``sql/<name>.sql`` made runnable over the core tables alone.

    Files that read the views ``orders_mart`` or ``items_mart`` get those
    marts' own reference SQL inlined as common table expressions.
    """
    body = reference_sql(name).strip().rstrip(";")
    marts = [m for m in ("orders_mart", "items_mart") if m != name and m in body]
    if not marts:
        return body
    ctes = ",\n".join(f"{m} AS (\n{reference_sql(m).strip().rstrip(';')}\n)" for m in marts)
    lines = body.splitlines()
    head = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if rest[:5].upper() == "WITH ":
        return "\n".join(head + [f"WITH {ctes},\n{rest[5:]}"])
    return "\n".join(head + [f"WITH {ctes}\n{rest}"])
