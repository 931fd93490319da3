"""Per-factory row counts, computed from the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions import times
from runledger.functions.basics import alias_all
from runledger.operators.rows import union_by_name
from runledger.plans.refresh import Loaded, served_tables
from runledger.plans.snapshots import get_rejects_table
from runledger.warehouse.store import Warehouse
from runledger.warehouse.tables import RunTable

_FACTORY_TABLE_KEY = ["factory_name", "table_name"]


def summarize_factory_loads(
    warehouse: Warehouse, loads: Mapping[str, Loaded], now: datetime
) -> DataFrame:
    """Summarize the loads run at ``now``, with one row per factory and target table.

    Includes ``api_name``, ``outcome`` and three counts: rows last supplied by the factory
    (``rows_after``), those ``refreshed`` at ``now``, and records newly ``rejected`` at ``now``.
    """
    outcome_dfs, row_dfs = [], []
    for api_name, load_result in loads.items():
        tables = served_tables(api_name)
        table_names = F.explode(F.lit([table.name for table in tables]))
        label_cols = alias_all(api_name=F.lit(api_name), table_name=table_names)
        outcome_dfs.append(
            load_result.factories.select("factory_name", "outcome", *label_cols)
        )
        for table in tables:
            key_cols = ["factory_name", F.lit(table.name).alias("table_name")]
            row_dfs.append(warehouse.read(table).select(*key_cols, "etl_update_ts"))
            if isinstance(table, RunTable):
                row_dfs.append(
                    warehouse.read(table.rejects).select(*key_cols, "quarantined_at")
                )
            elif table is tables[0]:
                row_dfs.append(
                    warehouse.read(get_rejects_table(table)).select(
                        *_FACTORY_TABLE_KEY, "quarantined_at"
                    )
                )

    count_exprs = {
        "rows_after": F.count("etl_update_ts"),
        "refreshed": F.count_if(F.col("etl_update_ts") == times.timestamp_lit(now)),
        "rejected": F.count_if(F.col("quarantined_at") == times.timestamp_lit(now)),
    }
    counts_df = (
        union_by_name(row_dfs)
        .groupBy(_FACTORY_TABLE_KEY)
        .agg(*alias_all(**count_exprs))
    )
    return (
        union_by_name(outcome_dfs)
        .join(counts_df, _FACTORY_TABLE_KEY, "left")
        .fillna(0, list(count_exprs))
    )
