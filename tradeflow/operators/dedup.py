"""Removing resent copies of rows.

Feeds resend some rows unchanged. A resent copy equals the first delivery in every column, so keying
the de-duplication on the row id alone is enough and cheaper than comparing whole rows. Spark runs it
as a partial aggregation before the shuffle, so copies within one input split never cross the network,
and the id is near-unique, so no task receives a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_resent(df: DataFrame, id_col: str) -> DataFrame:
    """One row per ``id_col`` value, for tables whose rows with one id are identical copies."""
    return df.dropDuplicates([id_col])
