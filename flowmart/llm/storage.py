"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowmart.sources.store import new_run_dir, write_table


def stored_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later jobs then read the files, so a lost executor costs a reread and never
    the work behind them, and values made in tasks stay the same for every reader.
    """
    return write_table(df, new_run_dir(df.sparkSession, label))
