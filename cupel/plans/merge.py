"""Incremental updates to the cleaned orders table using change data capture (CDC)."""

from pyspark.sql import DataFrame

from cupel.models.silver import clean_orders
from cupel.operators.changes import apply_changes, compute_net_changes
from cupel.operators.skew import skew_aware_lookup
from cupel.run import compute_rows_digest
from cupel.scratch import checkpoint_to_parquet
from cupel.sources.tables import KeyedTable, SnapshotTable


class StartStateMismatchError(ValueError):
    """Raised when the table's current state doesn't match the change set's start state."""


def get_change_label(table: SnapshotTable, start_state: str, end_state: str) -> str:
    """Return the label for a state transition, reusing the latest label on a retry.

    Only the latest transition can be retried. Repeating an earlier one gets a new label.
    """
    labels = table.labels()
    suffix = f"-{start_state}-to-{end_state}"
    return (
        labels[-1]
        if labels and labels[-1].endswith(suffix)
        else f"{table.writes()}{suffix}"
    )


def merge_snapshots(
    table: KeyedTable, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Merge the changes between two bronze order snapshots and return the changed order IDs.

    The table must be at the `before_df` state or never have been written. Snapshots are identified
    by a digest of their rows, regardless of location. Retrying the latest merge is a no-op.
    """
    start_state, end_state = (
        compute_rows_digest({"orders": snapshot}) for snapshot in (before_df, after_df)
    )
    if not table.labels():
        table.replace(clean_orders(before_df), f"nothing-to-{start_state}")
    latest_label = table.labels()[-1]
    change_label = get_change_label(table, start_state, end_state)
    if latest_label != change_label and not latest_label.endswith(f"-to-{start_state}"):
        raise StartStateMismatchError(
            f"the table stands at {latest_label}, but the changes start at {start_state}"
        )
    return merge_orders(
        table, compute_net_changes(before_df, after_df, "order_id"), change_label
    )


def merge_orders(
    table: KeyedTable, changes_df: DataFrame, change_label: str
) -> DataFrame:
    """Apply net bronze order changes once per `change_label` and return the changed order IDs.

    Changes are cleaned with the same rules as the stored rows, so an update can add an order to
    the table or remove it. Only rows for the changed orders are shuffled and written.
    """
    changed_ids = checkpoint_to_parquet(
        changes_df.select("order_id").distinct(), "changed-orders"
    )
    if not table.has(change_label):
        affected_df = skew_aware_lookup(
            table.read(), "order_id", changed_ids, how="left_semi"
        )
        table.upsert(
            apply_changes(affected_df, clean_orders(changes_df)),
            change_label,
            cleared=changed_ids,
        )
    return changed_ids
