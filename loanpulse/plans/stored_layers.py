"""Layers as they are stored: views over the raw tables, and marts as tables.

Staging and intermediate models are views. Their definition, which is the reporting
date, is kept beside the tables, so any later session sees them over the raw tables of
that moment. Marts are tables and stay as they were built until they are replaced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from loanpulse import schemas
from loanpulse.config import as_date
from loanpulse.operators import layers, quality
from loanpulse.sinks.publish import TableStore, list_names, new_version_name, read_marker, write_marker
from loanpulse.sources.tables import LendingTables, conform

RAW_TABLES = ["customers", "loan_products", "credit_score_bands", "loan_applications", "account_transactions"]
VIEW_LAYERS = ("staging", "intermediate")


def store_raw(store: TableStore, tables: LendingTables) -> None:
    """Replace all raw tables."""
    store.publish_all({f"raw_{name}": getattr(tables, name) for name in RAW_TABLES})


def stored_raw(store: TableStore) -> LendingTables:
    return LendingTables(**{name: conform(store.read(f"raw_{name}"), schemas.TABLE_SCHEMAS[name]) for name in RAW_TABLES})


def define_views(store: TableStore, layer: str, as_of: _dt.date | str | None = None) -> None:
    """Store the definition of a layer's views; the newest definition counts."""
    write_marker(store.spark, f"{store.root}/{store.namespace}/_views/{layer}/{new_version_name()}", as_date(as_of).isoformat())


def store_layers(store: TableStore, as_of: _dt.date | str | None = None) -> None:
    """Define the views and build the marts over the stored raw tables."""
    for layer in VIEW_LAYERS:
        define_views(store, layer, as_of)
    store.publish_all(layers.build_marts(stored_raw(store), as_of))


def stored_models(store: TableStore, layer: str) -> dict[str, DataFrame]:
    """The models of a layer as they are stored; LookupError if it never was."""
    if layer == "mart":
        missing = [name for name in quality.MART_CHECKS if not store.exists(name)]
        if missing:
            raise LookupError(f"layer 'mart' was never stored below {store.root}: no {', '.join(missing)}")
        return {name: store.read(name) for name in quality.MART_CHECKS}
    if layer not in VIEW_LAYERS:
        raise ValueError(f"layer must be one of {[*VIEW_LAYERS, 'mart']}")
    folder = f"{store.root}/{store.namespace}/_views/{layer}"
    definitions = list_names(store.spark, folder)
    if not definitions:
        raise LookupError(f"layer {layer!r} was never stored below {store.root}")
    as_of = read_marker(store.spark, f"{folder}/{definitions[-1]}")
    build = layers.build_staging if layer == "staging" else layers.build_intermediate
    return layers.public(build(stored_raw(store), as_of))


def check_stored_layers(store: TableStore, layer: str | None = None) -> DataFrame:
    """The report of all declared checks on one layer, or on all, without building or storing anything."""
    wanted = [layer] if layer else list(quality.LAYER_CHECKS)
    models, checks = {}, {}
    for name in wanted:
        models |= stored_models(store, name)
        checks |= quality.LAYER_CHECKS[name]
    return quality.run_suite(store.spark, models, checks)
