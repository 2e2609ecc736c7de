"""crateledger: sales-pricing and freight profitability analytics on Spark.

Raw order-line, truck-load and contract exports of a produce distributor are
typed, quality-checked and shaped into a star schema; each sale is matched to
its contract price, freight margin is allocated to customers, truck fill is
measured, exceptions are collected in one log and monthly reports and customer
scorecards are produced. Every step is a DataFrame transform, so Catalyst and
AQE plan the physical work.
"""

from crateledger.config import WarehouseConfig

__all__ = ["WarehouseConfig"]
