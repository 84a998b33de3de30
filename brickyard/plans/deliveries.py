"""Deliveries merged into stored tables: customers under stable keys, sales by order.

Customers: each merge writes a whole new version of the table.  Known customers keep their
surrogate key.

Sales: a merge writes the delivery's lines and nothing else, however large the stored table is.
Readers take each order from the newest delivery that holds it; :func:`compact_sales` makes one
delivery of all when there are many.

Either way a table changes when one folder is complete, so readers see it as it was before or as
it is afterwards.  Merging a delivery again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.joins import hashed
from brickyard.operators.surrogate import assign_surrogate_key
from brickyard.plans.silver import clean_sales_columns, silver_customers
from brickyard.sources.store import TableStore, new_run_id

LAYER, TABLE = "master", "customers"
SALES, UNNUMBERED = "sales", "sales_without_order"
COMPACTED = "-all"
COLUMNS = {
    "customer_id": "cst_id", "customer_number": "cst_key", "first_name": "cst_firstname",
    "last_name": "cst_lastname", "marital_status": "cst_marital_status", "gender": "cst_gndr",
    "create_date": "cst_create_date",
}


def merge_customers(stored: DataFrame | None, delivery: DataFrame, checkpoint_root: str | None = None) -> DataFrame:
    """``stored`` customers with those of a cleaned ``delivery`` updated or added.

    Known customers keep their ``customer_key`` and take the delivery's values; new ones get
    the next keys in the order of their ids.  ``delivery`` has one row per ``customer_id``.
    """
    if stored is None:
        return assign_surrogate_key(delivery, ["customer_id"], "customer_key", checkpoint_root=checkpoint_root)
    values = F.struct(*COLUMNS).alias("_new")
    known = (stored.join(delivery.select(F.col("customer_id").alias("_id"), values),
                         F.col("customer_id") == F.col("_id"), "left")
             .select("customer_key", *[F.when(F.col("_id").isNotNull(), F.col(f"_new.{c}"))
                                       .otherwise(F.col(c)).alias(c) for c in COLUMNS]))
    added = delivery.join(stored.select("customer_id"), "customer_id", "left_anti").select(*COLUMNS)
    last = stored.agg(F.max("customer_key")).first()[0] or 0
    keyed = assign_surrogate_key(added, ["customer_id"], "customer_key", checkpoint_root=checkpoint_root)
    return known.unionByName(keyed.withColumn("customer_key", F.col("customer_key") + last))


def load_customer_delivery(store: TableStore, raw: DataFrame) -> str:
    """Clean raw customer records and merge them into the stored table; returns its new version."""
    now = dt.datetime.now(dt.timezone.utc)
    cleaned = silver_customers(raw, now).select(*[F.col(old).alias(new) for new, old in COLUMNS.items()])
    version = store.current_version(LAYER, TABLE)
    stored = store.read(LAYER, TABLE, version) if version else None
    run_id = new_run_id()
    store.write(merge_customers(stored, cleaned, store.root), LAYER, TABLE, run_id)
    return run_id


def load_sales_delivery(store: TableStore, raw: DataFrame, delivery: int) -> str:
    """Clean raw sales lines and merge them; each order in them replaces all its stored lines.

    Lines without an order number replace nothing and are written to a table of their own.
    ``delivery`` is kept with every line.  Returns the version written.
    """
    lines = raw.select(*clean_sales_columns(), F.lit(delivery).alias("delivery"))
    numbered = F.col("sls_ord_num").isNotNull()
    run_id = new_run_id()
    # Readers look for the numbered lines, so these are written last.
    store.write(lines.filter(~numbered), LAYER, UNNUMBERED, run_id)
    store.write(lines.filter(numbered), LAYER, SALES, run_id)
    return run_id


def stored_sales(store: TableStore, versions: Sequence[str] | None = None) -> DataFrame:
    """The sales lines of all deliveries, each order from the newest one that holds it.

    The first delivery is read as it is but for the orders that later ones replace, so only the
    order numbers of later deliveries are compared.
    """
    versions = store.versions(LAYER, SALES) if versions is None else versions
    whole = [v for v in versions if v.endswith(COMPACTED)]
    versions = [v for v in versions if not whole or v >= whole[-1]]
    if not versions:
        raise FileNotFoundError(f"no sales delivery under {store.root}")
    parts = [store.read(LAYER, SALES, version).withColumn("_at", F.lit(at)) for at, version in enumerate(versions)]
    lines = functools.reduce(DataFrame.unionByName, parts)
    if len(parts) > 1:
        newest = (functools.reduce(DataFrame.unionByName, parts[1:])
                  .groupBy(F.col("sls_ord_num").alias("_order")).agg(F.max("_at").alias("_newest")))
        lines = (lines.join(hashed(newest), F.col("sls_ord_num") == F.col("_order"), "left")
                 .filter(F.col("_at") == F.coalesce("_newest", F.lit(0))).drop("_order", "_newest"))
    return lines.drop("_at")


def compact_sales(store: TableStore) -> str:
    """Write the stored sales as one delivery that stands for all before it; returns its version."""
    versions = store.versions(LAYER, SALES)
    # Named after the newest delivery it holds, so one that arrives meanwhile comes after it.
    run_id = f"{versions[-1]}{COMPACTED}"
    store.write(stored_sales(store, versions), LAYER, SALES, run_id)
    return run_id
