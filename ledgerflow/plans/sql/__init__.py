"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file reads the delivered tables registered as views under their own names.
Quantities convert from doubles through their shortest decimal text, as the jobs do.
A token @name@ stands for the statement of name.sql as a subquery; @name|a=b@ does the
same with every token @a@ inside it read as @b@. A token without a binding uses the
default below.
"""

import re
from importlib import resources

# The transfers that cancellation statements net unless a caller binds another input.
DEFAULTS = {"netting_input": "edge_transfers", "cycle_list": "triangle_list"}
TOKEN = re.compile(r"@([a-z0-9_]+)((?:\|[a-z0-9_]+=[a-z0-9_]+)*)@")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str, bindings: dict | None = None) -> str:
    """The statement of name.sql with every token replaced by the statement it names."""
    bindings = {**DEFAULTS, **(bindings or {})}
    name = bindings.get(name, name) if name in DEFAULTS else name

    def expand(m):
        inner = dict(pair.split("=") for pair in m.group(2).split("|") if pair)
        target = m.group(1)
        target = bindings.get(target, target) if target in DEFAULTS else target
        return "(" + load(target, {**bindings, **inner}) + ")"

    return TOKEN.sub(expand, _text(name))
