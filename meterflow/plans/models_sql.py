"""DuckDB reference SQL for the model queries that have exact results."""

from meterflow.plans.shared_sql import tariff

FARE_TARIFF_FIT = f"""
select fitted as vendor_id, * exclude (fitted) from {tariff("vendor_id", 10)}
"""
