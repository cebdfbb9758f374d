"""Deduplicate, upsert and reconcile change feeds of full rows that may be late, duplicated or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshield.functions.ciphers import Cipher, try_decrypt_any
from colshield.functions.columns import (
    any_null,
    column,
    names_where,
    require_new_columns,
)
from colshield.spec import TableSpec


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with nulls sorting first. Rows with a null key are dropped.

    Partial aggregation means each task shuffles only one row per key, however often the key changed.
    """
    payload = F.struct(*[column(name) for name in df.columns if name not in keys])
    latest = (
        df.filter(~any_null(keys))
        .groupBy(*keys)
        .agg(F.max_by(payload, F.struct(*order_by)).alias("_row"))
    )
    return latest.select(*keys, "_row.*").select(*map(column, df.columns))


def merge(
    table: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    edited_at: str,
    sequence: str,
) -> DataFrame:
    """Upsert a change feed into a table and add ``action``: ``INSERTED``, ``UPDATED`` or ``KEPT``.

    The row with the latest ``edited_at`` is taken in full, with null treated as oldest. On a tie the feed
    takes precedence over the table, and ties within the feed go to the highest ``sequence``.

    Unlike a full join, the left join lets Spark broadcast a small feed; inserts come from an anti join on the keys.
    """
    require_new_columns(table, "action")
    value_columns = [name for name in table.columns if name not in keys]
    changes = _pack_columns(
        latest_per_key(feed, keys, edited_at, sequence), keys, value_columns, "_fed"
    )
    existing = _pack_columns(table, keys, value_columns, "_stored").join(
        changes, list(keys), "left"
    )
    joined = existing.unionByName(
        changes.join(table.select(*keys), list(keys), "left_anti"),
        allowMissingColumns=True,
    )

    table_row = F.col("_stored")
    feed_row = F.col("_fed")
    use_feed = feed_row.isNotNull() & (
        table_row[edited_at].isNull() | (feed_row[edited_at] >= table_row[edited_at])
    )
    action = (
        F.when(table_row.isNull(), "INSERTED")
        .when(use_feed, "UPDATED")
        .otherwise("KEPT")
    )
    merged = joined.select(
        *keys,
        F.when(use_feed, feed_row).otherwise(table_row).alias("_row"),
        action.alias("action"),
    )
    return merged.select("*", "_row.*").select(*map(column, table.columns), "action")


def reconcile(
    table: DataFrame,
    feed: DataFrame,
    spec: TableSpec,
    compare_columns: Sequence[str],
    *ciphers: Cipher,
) -> DataFrame:
    """Compare two copies of a table by value, removing one layer of encryption with any of ``ciphers``.

    Returns a ``verdict`` (``ONLY_TABLE``, ``ONLY_FEED``, ``DIFFERENT`` or ``SAME``) and the
    ``differing_columns`` for each key. Targets are decrypted after the join and only where the stored
    values differ, so no decrypted value is shuffled and most rows need no decryption.
    """
    table_row = F.col("_stored")
    feed_row = F.col("_fed")
    joined = _pack_columns(table, spec.keys, compare_columns, "_stored").join(
        _pack_columns(feed, spec.keys, compare_columns, "_fed"), list(spec.keys), "full"
    )

    def column_differs(name: str) -> Column:
        raw_differs = ~table_row[name].eqNullSafe(feed_row[name])
        if name not in spec.targets:
            return raw_differs
        left, right = (
            F.coalesce(try_decrypt_any(row[name], *ciphers), row[name])
            for row in (table_row, feed_row)
        )
        return F.when(raw_differs, ~left.eqNullSafe(right))

    missing_verdict = F.when(feed_row.isNull(), "ONLY_TABLE").when(
        table_row.isNull(), "ONLY_FEED"
    )
    flag_columns = {
        name: f"_differs_{index}" for index, name in enumerate(compare_columns)
    }
    flagged = joined.withColumn("_missing", missing_verdict).withColumns(
        {
            flag: F.when(F.col("_missing").isNull(), column_differs(name))
            for name, flag in flag_columns.items()
        }
    )
    differing_columns = names_where(
        {name: F.col(flag) for name, flag in flag_columns.items()}
    )
    verdict = F.coalesce(
        "_missing", F.when(F.size(differing_columns) > 0, "DIFFERENT").otherwise("SAME")
    )
    return flagged.select(
        *spec.keys,
        verdict.alias("verdict"),
        differing_columns.alias("differing_columns"),
    )


def _pack_columns(
    df: DataFrame, keys: Sequence[str], column_names: Sequence[str], alias: str
) -> DataFrame:
    """Select the keys and a struct of the given columns. After an outer join, a null struct means a missing row."""
    return df.select(*keys, F.struct(*map(column, column_names)).alias(alias))
