"""Check SQL (DuckDB dialect) for the final tables of the streaming jobs.

A stream over the whole bill table must end with the same rows as the batch
computation, so these restate the batch result.
"""

from freightlens.plans.audit_sql import EXCLUSIVE_CTE, FINDINGS_LEDGER_SQL
from freightlens.plans.checks_sql import BILL_INTAKE_VALIDATION_SQL

STREAM_PRE_AUDIT_SQL = "WITH " + EXCLUSIVE_CTE + """
SELECT line_id, awb_number, carrier, weight_slab_overbilling, zone_overbilling,
  weight_and_zone_overbilling, cod_overbilling, rto_overbilling, misc_overbilling,
  (cod_overbilling > 0 OR rto_overbilling > 0) AS blocked,
  CAST(cod_overbilling + rto_overbilling AS DECIMAL(18,2)) AS disputed_amount,
  NULLIF(CONCAT_WS('; ', CASE WHEN cod_overbilling > 0 THEN 'prepaid COD fee' END,
                   CASE WHEN rto_overbilling > 0 THEN 'delivered RTO fee' END), '') AS reasons
FROM excl"""

STREAM_BILL_INTAKE_SQL = BILL_INTAKE_VALIDATION_SQL

STREAM_FINDINGS_LEDGER_SQL = FINDINGS_LEDGER_SQL

STREAM_CARRIER_OVERBILLING_TOTALS_SQL = "WITH " + EXCLUSIVE_CTE + """
SELECT carrier,
  CAST(SUM(weight_slab_overbilling) AS DECIMAL(38,2)) AS weight_slab_overbilling,
  CAST(SUM(zone_overbilling) AS DECIMAL(38,2)) AS zone_overbilling,
  CAST(SUM(weight_and_zone_overbilling) AS DECIMAL(38,2)) AS weight_and_zone_overbilling,
  CAST(SUM(cod_overbilling) AS DECIMAL(38,2)) AS cod_overbilling,
  CAST(SUM(rto_overbilling) AS DECIMAL(38,2)) AS rto_overbilling,
  CAST(SUM(misc_overbilling) AS DECIMAL(38,2)) AS misc_overbilling,
  CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
FROM excl GROUP BY carrier"""

STREAM_DAILY_OVERBILLING_SQL = "WITH " + EXCLUSIVE_CTE + """
SELECT carrier, CAST(billed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
FROM excl GROUP BY 1, 2"""

STREAM_INVOICE_HOLDS_SQL = """
WITH g AS (
  SELECT invoice_id,
    CASE WHEN payment_mode = 'Prepaid' AND cod_charge > 0 THEN cod_charge ELSE 0 END
    + CASE WHEN delivered AND rto_charge > 0 THEN rto_charge ELSE 0 END AS disputed
  FROM freight_bills WHERE invoice_id IS NOT NULL
)
SELECT invoice_id, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(CASE WHEN disputed > 0 THEN 1 END) AS BIGINT) AS blocked_lines,
  CAST(SUM(disputed) AS DECIMAL(38,2)) AS disputed_amount,
  COUNT(CASE WHEN disputed > 0 THEN 1 END) > 0 AS hold
FROM g GROUP BY invoice_id"""

STREAM_DUPLICATE_AWB_ALERTS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT awb_number, line_id, ingested_at FROM freight_bills
  WHERE awb_number IS NOT NULL AND regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, FIRST_VALUE(line_id) OVER (PARTITION BY awb_number ORDER BY ingested_at, line_id)
         AS first_line_id
  FROM lines
)
SELECT awb_number, line_id, first_line_id, ingested_at FROM ranked WHERE line_id <> first_line_id"""
