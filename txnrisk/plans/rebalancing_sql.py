"""Brute-force DuckDB reference query for the exact nearest-neighbour search. Only suitable for small tables."""

from txnrisk.plans.cleaning_sql import CARDS
from txnrisk.sources.schemas import MEASUREMENTS

FRAUD_NEAREST_NEIGHBOURS = f"""
WITH frauds AS MATERIALIZED (SELECT * FROM ({CARDS}) WHERE class = 1 AND {" + ".join(MEASUREMENTS)} IS NOT NULL)
SELECT txn_id, row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM (SELECT a.txn_id, b.txn_id AS neighbor_id,
             sqrt({" + ".join(f"pow(a.{name} - b.{name}, 2)" for name in MEASUREMENTS)}) AS distance
      FROM frauds AS a JOIN frauds AS b ON a.txn_id <> b.txn_id)
QUALIFY rank <= 5"""
