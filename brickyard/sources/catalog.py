"""SQL access to the stored layers through the session catalog.

Each layer is a namespace (``bronze``, ``silver``, ``gold``) of views, so

    spark.sql("SELECT country, sum(sales_amount) FROM gold.fact_sales f "
              "JOIN gold.dim_customers c USING (customer_key) GROUP BY country")

reads the published tables.  Which version a view shows is decided in one place:

* ``stored.<table>`` holds a table's versions as partitions by run, each at its own folder;
* ``stored.versions`` is a view that names the current run of every table;
* the views of the layers read the partition that ``stored.versions`` names.

Publishing first registers the new partitions, which no reader sees, and then replaces
``stored.versions``: all readers move to the new tables in that one step, and a publish that
stops before it changes nothing.  A single table is published in the same way.  A table whose columns
change gets its own entry in ``stored`` and its view is replaced last, also in one step.

Tables are external: dropping one never deletes its files.  ``gold.sales_star`` is a view over
the gold tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from brickyard.schemas import LAYER_SCHEMAS
from brickyard.sources.store import LAYERS, TableStore

STORED = "stored"
VERSIONS = f"{STORED}.versions"
SALES_STAR_VIEW = """
CREATE OR REPLACE VIEW gold.sales_star AS
SELECT f.order_number, f.order_date, f.sales_amount, f.quantity, f.price,
       c.customer_number, c.country, c.gender,
       p.product_number, p.product_name, p.category, p.subcategory
FROM gold.fact_sales f
LEFT JOIN gold.dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN gold.dim_products p ON f.product_key = p.product_key
"""


def create_layers(spark: SparkSession, layers=LAYERS) -> None:
    """Create the layer namespaces if missing."""
    for layer in (*layers, STORED):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")


def _entry(layer: str, table: str, schema: StructType) -> str:
    """Name below ``stored`` of a table with these columns."""
    columns = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return f"{layer}_{table}_{hashlib.sha1(columns.encode()).hexdigest()[:8]}"


def _register_version(spark: SparkSession, store: TableStore, layer: str, table: str, run_id: str,
                      schema: StructType) -> str:
    """Make a version readable as a partition of its table; no view shows it yet."""
    entry = _entry(layer, table, schema)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {STORED}.{entry} ({columns}, run_id string) USING parquet "
              f"PARTITIONED BY (run_id) LOCATION '{store.root}/_catalog/{entry}'")
    spark.sql(f"ALTER TABLE {STORED}.{entry} ADD IF NOT EXISTS PARTITION (run_id = '{run_id}') "
              f"LOCATION '{store.version_dir(layer, table, run_id)}'")
    return entry


def current_versions(spark: SparkSession) -> dict[str, str]:
    """The published run of every entry of ``stored``."""
    if not spark.catalog.tableExists(VERSIONS):
        return {}
    return {r.entry: r.run_id for r in spark.table(VERSIONS).collect()}


def publish_versions(spark: SparkSession, store: TableStore, runs: Mapping[tuple[str, str], str],
                     schemas: Mapping[tuple[str, str], StructType] | None = None) -> list[str]:
    """Show readers the given run of each (layer, table), all at once.

    ``schemas`` are those of tables whose columns differ from the declared ones.  Returns the
    names of the views.  One publisher at a time: a second one would bring back the versions it read.
    """
    create_layers(spark)
    schemas = {name: (schemas or {}).get(name) or LAYER_SCHEMAS[name[0]][name[1]] for name in runs}
    entries = {name: _register_version(spark, store, *name, run_id, schemas[name]) for name, run_id in runs.items()}
    versions = current_versions(spark) | {entries[name]: run_id for name, run_id in runs.items()}
    rows = ", ".join(f"('{entry}', '{run_id}')" for entry, run_id in sorted(versions.items()))
    spark.sql(f"CREATE OR REPLACE VIEW {VERSIONS} AS SELECT * FROM VALUES {rows} AS v(entry, run_id)")
    for (layer, table), entry in entries.items():
        _show(spark, f"{layer}.{table}", entry, schemas[layer, table])
    return [f"{layer}.{table}" for layer, table in runs]


def _show(spark: SparkSession, view: str, entry: str, schema: StructType) -> None:
    """Let ``view`` read an entry's current version, unless it does already."""
    if spark.catalog.tableExists(view):
        text = spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
        if f"{STORED}.{entry}" in text:
            return
    columns = ", ".join(f"`{name}`" for name in schema.names)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM {STORED}.{entry} "
              f"WHERE run_id = (SELECT max(run_id) FROM {VERSIONS} WHERE entry = '{entry}')")


def publish_catalog(spark: SparkSession, store: TableStore, run_id: str) -> list[str]:
    """Show readers all tables of a run; returns the names registered."""
    tables = [(layer, table) for layer in LAYERS for table in LAYER_SCHEMAS[layer]
              if store.is_committed(layer, table, run_id)]
    registered = publish_versions(spark, store, dict.fromkeys(tables, run_id))
    if all(("gold", t) in tables for t in ("fact_sales", "dim_customers", "dim_products")) \
            and not spark.catalog.tableExists("gold.sales_star"):
        spark.sql(SALES_STAR_VIEW)
    return registered
