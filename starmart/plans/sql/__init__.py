"""DuckDB SQL that states what a job returns, used to test the Spark jobs.

Each ``<job>.sql`` file is one SELECT over the raw tables registered as views
under their own names.  ``with_marts`` prefixes the shared definitions of the
customer dimension and the order fact (``marts_cte.sql``) so that KPI queries
can name them.  Division of decimals is done in integers, because DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

from importlib.resources import files


SHARED = ("marts_cte", "latest_cte")


def sql_text(name: str) -> str:
    """The SQL of job ``name``, with the shared definitions it names in front.

    A first line ``-- uses latest_cte, marts_cte`` puts those files' common
    table expressions before the query, in that order.
    """
    body = files(__name__).joinpath(f"{name}.sql").read_text().lstrip()
    first, _, rest = body.partition("\n")
    if not first.lower().startswith("-- uses"):
        return body
    ctes = []
    for shared in first[len("-- uses"):].split(","):
        text = files(__name__).joinpath(f"{shared.strip()}.sql").read_text().strip()
        ctes.append(text[len("with"):].strip() if text.lower().startswith("with") else text)
    rest = rest.lstrip()
    if rest.lower().startswith("with"):
        ctes.append(rest[len("with"):].strip())
        return "with " + ",\n".join(ctes)
    return "with " + ",\n".join(ctes) + "\n" + rest


def available() -> list[str]:
    return sorted(p.name[:-4] for p in files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in SHARED)
