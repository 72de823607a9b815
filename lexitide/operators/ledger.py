"""Idempotent ingestion using a ledger of processed inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexitide.operators.joins import Lookup
from lexitide.sources.store import TableStore


def stage_new_entries(
    store: TableStore,
    ledger_table: str,
    incoming: DataFrame,
    key_columns: Sequence[str],
) -> Lookup | None:
    """Return the incoming entries, such as books or deliveries, whose keys are not yet in ``ledger_table``.

    New entries are deduplicated on ``key_columns`` and staged for the ledger, so they are recorded in
    the same commit as their data. Returns ``None`` if there are no new entries.
    """
    existing_keys = store.read(ledger_table, incoming.select(*key_columns).schema)
    new_entries = Lookup.of(
        incoming.dropDuplicates(list(key_columns)).join(
            existing_keys, list(key_columns), "left_anti"
        )
    )
    if new_entries.table.isEmpty():
        return None
    store.stage_append(ledger_table, new_entries.table)
    return new_entries
