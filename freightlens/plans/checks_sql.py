"""Check SQL (DuckDB dialect) for the quality, weight, invoice and card jobs."""

from freightlens.plans.audit_sql import CARRIER_OVERBILLING_REPORT_SQL, EXCLUSIVE_CTE, SPLIT_CTE

RATE_CARD_COVERAGE_GAPS_SQL = """
WITH lookups AS (
  SELECT 'actual' AS lookup, carrier, destination_zone AS zone, actual_weight_slab AS weight_slab
  FROM freight_bills
  UNION ALL
  SELECT 'billed', carrier, billed_zone, actual_weight_slab FROM freight_bills
)
SELECT lookup, carrier, zone, weight_slab, CAST(COUNT(*) AS BIGINT) AS lines
FROM lookups l
WHERE carrier IS NOT NULL AND zone IS NOT NULL AND weight_slab IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM rate_cards r
    WHERE r.carrier_name = l.carrier AND r.zone = l.zone AND r.weight_slab = l.weight_slab
      AND r.rate IS NOT NULL)
GROUP BY 1, 2, 3, 4"""

CARRIER_NAME_VARIANTS_SQL = r"""
WITH names AS (SELECT DISTINCT carrier_name FROM rate_cards),
texts AS (SELECT carrier, COUNT(*) AS lines FROM freight_bills GROUP BY carrier)
SELECT t.carrier, MIN(n.carrier_name) AS canonical, CAST(ANY_VALUE(t.lines) AS BIGINT) AS lines
FROM texts t JOIN names n
  ON lower(regexp_replace(t.carrier, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(n.carrier_name, '^\s+|\s+$', '', 'g'))
WHERE t.carrier NOT IN (SELECT carrier_name FROM names)
GROUP BY t.carrier"""

RATE_CARD_VALIDATION_SQL = r"""
SELECT rate_id,
  COUNT(*) OVER (PARTITION BY carrier_name, zone, weight_slab) > 1 AS duplicate_key,
  rate IS NULL AS missing_rate,
  (carrier_name <> regexp_replace(carrier_name, '^\s+|\s+$', '', 'g')
   OR zone <> regexp_replace(zone, '^\s+|\s+$', '', 'g')
   OR weight_slab <> regexp_replace(weight_slab, '^\s+|\s+$', '', 'g')) AS padded_text,
  NOT (COUNT(*) OVER (PARTITION BY carrier_name, zone, weight_slab) > 1 OR rate IS NULL
   OR carrier_name <> regexp_replace(carrier_name, '^\s+|\s+$', '', 'g')
   OR zone <> regexp_replace(zone, '^\s+|\s+$', '', 'g')
   OR weight_slab <> regexp_replace(weight_slab, '^\s+|\s+$', '', 'g')) AS ok
FROM rate_cards"""

DEDUP_BILL_LINES_SQL = "SELECT DISTINCT * FROM freight_bills"

DUPLICATE_AWB_BILLING_SQL = r"""
WITH lines AS (
  SELECT DISTINCT awb_number, line_id, carrier, billed_rate, billed_at FROM freight_bills
  WHERE awb_number IS NOT NULL AND regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> ''
)
SELECT awb_number, CAST(COUNT(DISTINCT line_id) AS BIGINT) AS lines,
  CAST(COUNT(DISTINCT carrier) AS BIGINT) AS carriers,
  CAST(SUM(billed_rate) AS DECIMAL(38,2)) AS billed_total,
  MIN(billed_at) AS first_billed_at, MAX(billed_at) AS last_billed_at
FROM lines GROUP BY awb_number HAVING COUNT(DISTINCT line_id) >= 2"""

LATE_BILL_ARRIVALS_SQL = """
SELECT carrier, CAST(date_trunc('month', billed_at AT TIME ZONE 'UTC') AS DATE) AS month,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COUNT(CASE WHEN epoch_us(ingested_at) - epoch_us(billed_at) > 604800000000 THEN 1 END)
       AS BIGINT) AS late_lines,
  MAX(epoch_us(ingested_at) - epoch_us(billed_at)) / 3600000000.0 AS max_delay_hours
FROM freight_bills GROUP BY 1, 2"""

ORPHAN_INVOICE_LINES_SQL = """
SELECT carrier,
  CASE WHEN invoice_id IS NULL THEN 'no_invoice_id' ELSE 'unknown_invoice' END AS reason,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COALESCE(SUM(billed_rate), 0) AS DECIMAL(38,2)) AS billed_total
FROM freight_bills b
WHERE invoice_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM carrier_invoices i WHERE i.invoice_id = b.invoice_id)
GROUP BY 1, 2"""

BILL_INTAKE_VALIDATION_SQL = r"""
WITH r AS (
  SELECT line_id, CONCAT_WS('; ',
    CASE WHEN awb_number IS NULL OR regexp_replace(awb_number, '^\s+|\s+$', '', 'g') = ''
         THEN 'missing awb_number' END,
    CASE WHEN billed_rate IS NULL THEN 'missing billed_rate' END,
    CASE WHEN actual_weight_slab IS NULL THEN 'missing actual_weight_slab' END,
    CASE WHEN billed_weight_slab IS NULL THEN 'missing billed_weight_slab' END,
    CASE WHEN destination_zone IS NULL THEN 'missing destination_zone' END,
    CASE WHEN billed_zone IS NULL THEN 'missing billed_zone' END) AS reasons
  FROM freight_bills
)
SELECT line_id, reasons = '' AS valid, NULLIF(reasons, '') AS reasons FROM r"""

ASSIGN_WEIGHT_SLAB_SQL = """
SELECT b.line_id, b.carrier, b.actual_weight_g, b.actual_weight_slab,
       t.weight_slab AS assigned_slab, t.weight_slab = b.actual_weight_slab AS label_agrees
FROM freight_bills b LEFT JOIN weight_tiers t
  ON t.carrier_name = b.carrier AND b.actual_weight_g > t.lower_g AND b.actual_weight_g <= t.upper_g"""

SLAB_LABEL_DISAGREEMENT_SQL = "WITH a AS (" + ASSIGN_WEIGHT_SLAB_SQL + """)
SELECT carrier, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(CASE WHEN assigned_slab IS NULL THEN 1 END) AS BIGINT) AS unassigned,
  CAST(COUNT(CASE WHEN NOT label_agrees THEN 1 END) AS BIGINT) AS disagreeing
FROM a GROUP BY carrier"""

INVOICE_OVERBILLING_SQL = "WITH " + SPLIT_CTE + """,
billed AS (
  SELECT invoice_id, COUNT(*) AS lines,
    SUM(COALESCE(billed_rate, 0) + COALESCE(cod_charge, 0) + COALESCE(rto_charge, 0)
        + COALESCE(misc_charges, 0)) AS billed_total
  FROM freight_bills WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
net AS (
  SELECT invoice_id, SUM(row_over) - SUM(row_under) AS net FROM split2
  WHERE invoice_id IS NOT NULL GROUP BY invoice_id
),
ex AS (
  WITH """ + EXCLUSIVE_CTE + """
  SELECT invoice_id, SUM(total_overbilling) AS overbilling FROM excl
  WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT b.invoice_id, i.carrier, i.status, CAST(b.lines AS BIGINT) AS lines,
  CAST(b.billed_total AS DECIMAL(38,2)) AS billed_total,
  CAST(ex.overbilling AS DECIMAL(38,2)) AS overbilling, CAST(net.net AS DECIMAL(38,2)) AS net
FROM billed b JOIN ex USING (invoice_id) JOIN net USING (invoice_id)
LEFT JOIN carrier_invoices i ON i.invoice_id = b.invoice_id"""

TOP_OVERBILLED_INVOICES_SQL = "WITH inv AS (" + INVOICE_OVERBILLING_SQL + """)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY overbilling DESC NULLS LAST, invoice_id) AS INTEGER) AS position,
  invoice_id, carrier, lines, overbilling
FROM inv ORDER BY overbilling DESC NULLS LAST, invoice_id LIMIT 20"""

INVOICE_PAYOUT_HOLDS_SQL = """
WITH g AS (
  SELECT invoice_id,
    CASE WHEN payment_mode = 'Prepaid' AND cod_charge > 0 THEN cod_charge ELSE 0 END
    + CASE WHEN delivered AND rto_charge > 0 THEN rto_charge ELSE 0 END AS disputed
  FROM freight_bills
),
per AS (
  SELECT invoice_id, COUNT(*) AS lines, COUNT(CASE WHEN disputed > 0 THEN 1 END) AS blocked_lines,
         SUM(disputed) AS disputed_amount
  FROM g WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT i.invoice_id, i.carrier, i.status, CAST(COALESCE(p.lines, 0) AS BIGINT) AS lines,
  CAST(COALESCE(p.blocked_lines, 0) AS BIGINT) AS blocked_lines,
  CAST(COALESCE(p.disputed_amount, 0) AS DECIMAL(38,2)) AS disputed_amount,
  COALESCE(p.blocked_lines, 0) > 0 AS hold,
  CAST(CAST(i.received_at AT TIME ZONE 'UTC' AS DATE) + i.payment_terms_days AS DATE) AS due_date
FROM carrier_invoices i LEFT JOIN per p USING (invoice_id)"""

# Uploaded card documents exploded into their elements, with a loaded flag.
FEED_RECORDS_CTE = """
docs AS (
  SELECT doc_id, carrier_name AS feed_carrier, version, payload FROM rate_card_feed
  WHERE json_valid(payload) AND payload <> '' AND json_type(payload) = 'ARRAY'
),
elements AS (
  SELECT doc_id, feed_carrier, version, unnest(json_extract(payload, '$[*]')) AS el FROM docs
),
records AS (
  SELECT doc_id, feed_carrier, version,
    json_extract_string(el, '$.carrier_name') AS carrier_name,
    json_extract_string(el, '$.zone') AS zone,
    json_extract_string(el, '$.weight_slab') AS weight_slab,
    CAST(json_extract(el, '$.rate') AS DECIMAL(18,2)) AS rate
  FROM elements
  WHERE json_type(el) = 'OBJECT'
    AND json_type(el, '$.rate') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)"""

RATE_CARD_JSON_LOAD_SQL = "WITH " + FEED_RECORDS_CTE + """
SELECT doc_id, version, carrier_name, zone, weight_slab, rate FROM records"""

CURRENT_RATE_CARD_FROM_FEED_SQL = "WITH " + FEED_RECORDS_CTE + """,
newest AS (SELECT feed_carrier, MAX(version) AS version FROM records GROUP BY feed_carrier)
SELECT carrier_name, version, zone, weight_slab, rate FROM records JOIN newest USING (feed_carrier, version)"""

RATE_CARD_VERSION_DIFF_SQL = "WITH " + FEED_RECORDS_CTE + """,
versions AS (SELECT DISTINCT feed_carrier, version FROM records),
pairs AS (
  SELECT feed_carrier, version,
    (SELECT MAX(v2.version) FROM versions v2
     WHERE v2.feed_carrier = v.feed_carrier AND v2.version < v.version) AS prev_version
  FROM versions v
),
p AS (SELECT * FROM pairs WHERE prev_version IS NOT NULL),
new AS (SELECT p.*, r.zone, r.weight_slab, r.rate AS new_rate
        FROM p JOIN records r ON r.feed_carrier = p.feed_carrier AND r.version = p.version),
old AS (SELECT p.*, r.zone, r.weight_slab, r.rate AS old_rate
        FROM p JOIN records r ON r.feed_carrier = p.feed_carrier AND r.version = p.prev_version),
both_sides AS (
  SELECT COALESCE(n.feed_carrier, o.feed_carrier) AS carrier_name,
    COALESCE(n.version, o.version) AS version, COALESCE(n.prev_version, o.prev_version) AS prev_version,
    COALESCE(n.zone, o.zone) AS zone, COALESCE(n.weight_slab, o.weight_slab) AS weight_slab,
    o.old_rate, n.new_rate
  FROM new n FULL OUTER JOIN old o
    ON n.feed_carrier = o.feed_carrier AND n.version = o.version AND n.zone = o.zone
   AND n.weight_slab = o.weight_slab
)
SELECT carrier_name, version, prev_version, zone, weight_slab,
  CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed' ELSE 'changed' END
    AS change,
  old_rate, new_rate
FROM both_sides WHERE old_rate IS NULL OR new_rate IS NULL OR old_rate <> new_rate"""

# The flagship report, priced against the current uploaded card.
AUDIT_WITH_UPLOADED_CARDS_SQL = "WITH " + FEED_RECORDS_CTE + """,
newest AS (SELECT feed_carrier, MAX(version) AS version FROM records GROUP BY feed_carrier),
card AS (SELECT carrier_name, zone, weight_slab, rate FROM records JOIN newest USING (feed_carrier, version)),
""" + EXCLUSIVE_CTE.replace("rate_cards", "card") + """,
agg AS (
  SELECT carrier,
    CAST(SUM(weight_slab_overbilling) AS DECIMAL(38,2)) AS weight_slab_overbilling,
    CAST(SUM(zone_overbilling) AS DECIMAL(38,2)) AS zone_overbilling,
    CAST(SUM(weight_and_zone_overbilling) AS DECIMAL(38,2)) AS weight_and_zone_overbilling,
    CAST(SUM(cod_overbilling) AS DECIMAL(38,2)) AS cod_overbilling,
    CAST(SUM(rto_overbilling) AS DECIMAL(38,2)) AS rto_overbilling,
    CAST(SUM(misc_overbilling) AS DECIMAL(38,2)) AS misc_overbilling,
    CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
  FROM excl GROUP BY carrier
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_overbilling DESC, carrier) AS INTEGER) AS position
FROM agg"""

MERGE_BILL_LEDGER_SQL = r"""
WITH named AS (
  SELECT * FROM freight_bills
  WHERE awb_number IS NOT NULL AND regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY awb_number ORDER BY ingested_at DESC, line_id DESC) AS rn,
         COUNT(DISTINCT line_id) OVER (PARTITION BY awb_number) AS versions
  FROM named
)
SELECT awb_number, line_id, invoice_id, carrier, billed_rate, ingested_at, CAST(versions AS BIGINT) AS versions
FROM ranked WHERE rn = 1"""

WEIGHT_VERIFIED_OVERBILLING_SQL = "WITH verified AS (" + """
  SELECT b.* REPLACE (COALESCE(t.weight_slab, b.actual_weight_slab) AS actual_weight_slab)
  FROM freight_bills b LEFT JOIN weight_tiers t
    ON t.carrier_name = b.carrier AND b.actual_weight_g > t.lower_g AND b.actual_weight_g <= t.upper_g
), """ + EXCLUSIVE_CTE.replace("FROM freight_bills b", "FROM verified b") + """,
agg AS (
  SELECT carrier,
    CAST(SUM(weight_slab_overbilling) AS DECIMAL(38,2)) AS weight_slab_overbilling,
    CAST(SUM(zone_overbilling) AS DECIMAL(38,2)) AS zone_overbilling,
    CAST(SUM(weight_and_zone_overbilling) AS DECIMAL(38,2)) AS weight_and_zone_overbilling,
    CAST(SUM(cod_overbilling) AS DECIMAL(38,2)) AS cod_overbilling,
    CAST(SUM(rto_overbilling) AS DECIMAL(38,2)) AS rto_overbilling,
    CAST(SUM(misc_overbilling) AS DECIMAL(38,2)) AS misc_overbilling,
    CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
  FROM excl GROUP BY carrier
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_overbilling DESC, carrier) AS INTEGER) AS position
FROM agg"""

LEDGER_CURRENT_OVERBILLING_SQL = r"""WITH current_lines AS (
  SELECT * FROM freight_bills
  WHERE awb_number IS NOT NULL AND regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> ''
  QUALIFY ROW_NUMBER() OVER (PARTITION BY awb_number ORDER BY ingested_at DESC, line_id DESC) = 1
), """ + CARRIER_OVERBILLING_REPORT_SQL.removeprefix("WITH ").replace(
    "FROM freight_bills b", "FROM current_lines b"
)
