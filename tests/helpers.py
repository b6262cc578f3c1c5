"""Small builders for test inputs."""

from decimal import Decimal, localcontext


EDGE_SCHEMA = "product_id string, acc_from string, acc_to string, quantity double"


def edges(spark, rows, product="P"):
    """Transfers from (from, to, quantity) triples, or (product, from, to, quantity) rows."""
    full = [r if len(r) == 4 else (product, *r) for r in rows]
    return spark.createDataFrame([(p, a, b, None if q is None else float(q)) for p, a, b, q in full], EDGE_SCHEMA)


def plain(quantity):
    """A quantity, as collected, as one Decimal: an exact amount, a decimal or a double; null stays."""
    if not isinstance(quantity, tuple):
        return None if quantity is None else Decimal(str(quantity))
    with localcontext(prec=80):
        return quantity["whole"] + quantity["part"]


def as_set(df, digits=12):
    """Rows of a transfer result as a sorted list of (product, from, to, rounded quantity)."""
    out = []
    for r in df.collect():
        q = plain(r["quantity"])
        out.append((r["product_id"], r["acc_from"], r["acc_to"], None if q is None else round(float(q), digits)))
    return sorted(out, key=lambda x: tuple("" if v is None else str(v) for v in x))


def dec(x):
    return Decimal(str(x))


__all__ = ["edges", "as_set", "dec", "plain", "EDGE_SCHEMA"]
