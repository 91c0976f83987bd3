"""Decode raw messages once into a typed table for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.operators import orders
from tillstream.sources.store import REJECTS_TABLE, Store

DECODED_TABLE = "decoded"


def decode_messages(
    messages_df: DataFrame, store: Store, strict: bool = False
) -> DataFrame:
    """Decode and store all messages, also writing rejected ones to a rejects table with their raw `value`.

    Returns the decoded rows. With `strict`, a rejected message fails the job and nothing is published.
    """
    decoded_df = orders.decode(messages_df)
    if strict:
        decoded_df = orders.fail_on_reject(decoded_df)
    with store.commit() as commit:
        commit.replace(DECODED_TABLE, decoded_df)
        commit.replace(REJECTS_TABLE, orders.rejected(commit.added(DECODED_TABLE)))
    return store.read(DECODED_TABLE).drop("value")
