"""A warehouse of Parquet tables under one root, with bronze, silver, gold and audit layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from macrotrade.operators.loads import read_if_written
from macrotrade.session import new_work_dir

LAYERS = {
    "fx_daily": "bronze", "inflation_monthly": "bronze", "policy_rate_daily": "bronze",
    "trade_raw": "bronze", "product_dict_raw": "bronze",
    "countries": "seeds", "country_aliases": "seeds",
    "fx_monthly": "silver", "trade_country_monthly": "silver", "trade_product_monthly": "silver",
    "product_groups": "silver", "product_subgroups": "silver",
    "trade_summary": "gold", "trade_product_location": "gold",
    "load_log": "audit",
    "trade_file_rejects": "rejects", "trade_value_rejects": "rejects",
    "rate_payload_rejects": "rejects", "inflation_rejects": "rejects",
    "policy_rate_rejects": "rejects", "dict_file_rejects": "rejects",
    "dict_missing_files": "rejects", "link_rejects": "rejects",
}


@dataclass
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{LAYERS.get(name, 'other')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame | None:
        """The table, or None when it has never been written."""
        return read_if_written(spark, self.path(name))

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint root."""
        return cls(new_work_dir(spark, purpose))
