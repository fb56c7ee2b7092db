"""Check SQL (DuckDB dialect) for the claim, payment and price jobs."""

from freightlens.plans.audit_sql import EXCLUSIVE_CTE, SPLIT_CTE
from freightlens.plans.checks_sql import FEED_RECORDS_CTE

# For each instant at which a card is looked up, only uploads until then exist.
CARD_IN_FORCE_AUDIT_SQL = "WITH " + FEED_RECORDS_CTE + """,
moments AS (SELECT DISTINCT billed_at FROM freight_bills),
known AS (
  SELECT m.billed_at, r.*
  FROM moments m JOIN (SELECT r.*, f.received_at FROM records r JOIN rate_card_feed f USING (doc_id)) r ON r.received_at <= m.billed_at
),
newest AS (SELECT billed_at, feed_carrier, MAX(version) AS version FROM known GROUP BY ALL),
card AS (SELECT k.billed_at AS at, carrier_name, zone, weight_slab, rate FROM known k JOIN newest USING (billed_at, feed_carrier, version)),
""" + EXCLUSIVE_CTE.replace("rate_cards ca\n    ON", "card ca\n    ON b.billed_at = ca.at AND").replace(
    "rate_cards cm\n    ON", "card cm\n    ON b.billed_at = cm.at AND"
) + """,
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
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_overbilling DESC, carrier) AS INTEGER) AS position FROM agg"""

# The whole state of claims at the end of each month, then its change by carrier.
DEBIT_NOTE_RUN_SQL = "WITH " + SPLIT_CTE + r""",
claims AS (
  SELECT awb_number, line_id, ANY_VALUE(carrier) AS carrier, ANY_VALUE(ingested_at) AS ingested_at, MIN(row_over - row_under) AS claim,
    ANY_VALUE(CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE)) AS arrived
  FROM split2 WHERE awb_number IS NOT NULL AND regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> '' GROUP BY awb_number, line_id
),
months AS (
  SELECT CAST(unnest(range(MIN(arrived), MAX(arrived) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month FROM claims
),
state AS (
  SELECT m.month, c.* FROM months m JOIN claims c ON c.arrived <= m.month
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.month, c.awb_number ORDER BY c.ingested_at DESC, c.line_id DESC) = 1
),
sums AS (
  SELECT k.carrier, m.month, COALESCE(SUM(s.claim), 0) AS claimed
  FROM (SELECT DISTINCT carrier FROM claims) k CROSS JOIN months m LEFT JOIN state s ON s.carrier = k.carrier AND s.month = m.month
  GROUP BY ALL
),
changes AS (SELECT *, claimed - COALESCE(LAG(claimed) OVER (PARTITION BY carrier ORDER BY month), 0) AS amount FROM sums)
SELECT carrier, month, CAST(amount AS DECIMAL(38,2)) AS amount, CAST(claimed AS DECIMAL(38,2)) AS claimed_to_date FROM changes WHERE amount <> 0"""

# One row per priced line and category: its amount, and whether the rule applies to it.
RULE_ROWS_CTE = EXCLUSIVE_CTE + """,
rule_rows AS (
  SELECT *, unnest([
    {'overbilling_type': 'Weight Slab Mismatch', 'amount': weight_slab_overbilling, 'applies': TRUE},
    {'overbilling_type': 'Zone Discrepancy', 'amount': zone_overbilling, 'applies': TRUE},
    {'overbilling_type': 'Weight + Zone Both Overcharged', 'amount': weight_and_zone_overbilling, 'applies': TRUE},
    {'overbilling_type': 'Prepaid COD Charges', 'amount': cod_overbilling, 'applies': COALESCE(payment_mode = 'Prepaid', FALSE)},
    {'overbilling_type': 'Delivered RTO Charges', 'amount': rto_overbilling, 'applies': COALESCE(delivered, FALSE)},
    {'overbilling_type': 'Uncontracted Misc Charges', 'amount': misc_overbilling, 'applies': TRUE}
  ], recursive := true) FROM excl
)"""

VIOLATION_CONTROL_CHART_SQL = "WITH " + RULE_ROWS_CTE + """,
weekly AS (
  SELECT carrier, overbilling_type, CAST(date_trunc('week', billed_at AT TIME ZONE 'UTC') AS DATE) AS week,
    COUNT(*) FILTER (amount > 0) AS flagged, COUNT(*) FILTER (applies) AS eligible
  FROM rule_rows GROUP BY ALL HAVING COUNT(*) FILTER (applies) > 0
),
rates AS (
  SELECT *, flagged / eligible AS rate,
    SUM(flagged) OVER (PARTITION BY carrier, overbilling_type) / SUM(eligible) OVER (PARTITION BY carrier, overbilling_type) AS usual_rate
  FROM weekly
),
limits AS (SELECT *, usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / eligible) AS upper_limit FROM rates)
SELECT *, rate - upper_limit > 0.000000001 AS alarm FROM limits"""

SYSTEMIC_ERROR_SEGMENTS_SQL = "WITH " + RULE_ROWS_CTE + """,
lines AS (
  SELECT line_id, carrier, overbilling_type, payment_mode, delivered, destination_zone, actual_weight_slab,
    MAX(amount) > 0 AS hit, ANY_VALUE(applies) AS applies
  FROM rule_rows GROUP BY ALL
),
segments AS (
  SELECT carrier, overbilling_type, payment_mode, delivered, destination_zone, actual_weight_slab,
    GROUPING(payment_mode) AS g1, GROUPING(delivered) AS g2, GROUPING(destination_zone) AS g3, GROUPING(actual_weight_slab) AS g4,
    COUNT(*) FILTER (hit) AS flagged, COUNT(*) FILTER (applies) AS eligible
  FROM lines GROUP BY carrier, overbilling_type, CUBE (payment_mode, delivered, destination_zone, actual_weight_slab)
),
rates AS (
  SELECT s.*, w.flagged AS f, w.eligible AS e, s.flagged / s.eligible AS rate, w.flagged / w.eligible AS usual_rate
  FROM segments s JOIN segments w ON s.carrier = w.carrier AND s.overbilling_type = w.overbilling_type AND w.g1 + w.g2 + w.g3 + w.g4 = 4
  WHERE s.g1 + s.g2 + s.g3 + s.g4 < 4 AND s.eligible > 0 AND s.eligible * w.flagged >= 5 * w.eligible
),
limits AS (SELECT *, usual_rate + 3 * sqrt(usual_rate * (1 - usual_rate) / eligible) AS upper_limit FROM rates)
SELECT carrier, overbilling_type,
  concat_ws(',', CASE g1 WHEN 0 THEN 'payment_mode' END, CASE g2 WHEN 0 THEN 'delivered' END,
    CASE g3 WHEN 0 THEN 'destination_zone' END, CASE g4 WHEN 0 THEN 'actual_weight_slab' END) AS attributes,
  payment_mode, delivered, destination_zone, actual_weight_slab, flagged, eligible, rate, usual_rate, upper_limit,
  rate - upper_limit > 0.000000001 AS alarm
FROM limits"""

# Lines on invoices, copies once: whole bill, smallest net and payout block.
SETTLED_LINES_CTE = SPLIT_CTE + """,
settled AS (
  SELECT line_id, ANY_VALUE(invoice_id) AS invoice_id, ANY_VALUE(awb_number) AS awb_number, MIN(row_over - row_under) AS net,
    ANY_VALUE(COALESCE(billed_rate, 0) + COALESCE(cod_charge, 0) + COALESCE(rto_charge, 0) + COALESCE(misc_charges, 0)) AS bill,
    ANY_VALUE(cod_overcharge > 0 OR rto_overcharge > 0) AS blocked
  FROM split2 WHERE invoice_id IS NOT NULL GROUP BY line_id
),
proposal AS (
  SELECT i.invoice_id, i.carrier, i.status, CAST(i.received_at AT TIME ZONE 'UTC' AS DATE) + i.payment_terms_days AS due_date,
    COALESCE(SUM(bill), 0) AS billed_total, COALESCE(SUM(bill) FILTER (blocked), 0) AS withheld,
    GREATEST(COALESCE(SUM(net) FILTER (NOT blocked), 0), 0) AS deducted
  FROM carrier_invoices i LEFT JOIN settled USING (invoice_id) WHERE i.status <> 'PAID' GROUP BY ALL
)"""

PAYMENT_PROPOSAL_SQL = "WITH " + SETTLED_LINES_CTE + """
SELECT *, billed_total - withheld - deducted AS pay_now FROM proposal"""

OVERCHARGE_SET_OFF_SQL = "WITH " + SETTLED_LINES_CTE + r""",
kept AS (
  SELECT awb_number, arg_max(line_id, (ingested_at, line_id)) AS kept_line FROM freight_bills
  WHERE regexp_replace(awb_number, '^\s+|\s+$', '', 'g') <> '' GROUP BY awb_number
),
owed AS (
  SELECT i.carrier, GREATEST(SUM(CASE WHEN kept_line <> line_id THEN bill ELSE net END), 0) AS claim
  FROM settled JOIN carrier_invoices i USING (invoice_id) LEFT JOIN kept USING (awb_number) WHERE i.status = 'PAID' GROUP BY i.carrier
),
due AS (
  SELECT p.*, billed_total - withheld - deducted AS pay_now, COALESCE(claim, 0) AS claim,
    SUM(GREATEST(billed_total - withheld - deducted, 0)) OVER (PARTITION BY carrier ORDER BY due_date, invoice_id) AS room
  FROM proposal p LEFT JOIN owed USING (carrier)
),
taken AS (SELECT *, LEAST(claim, room) - LEAST(claim, room - GREATEST(pay_now, 0)) AS set_off FROM due)
SELECT invoice_id, carrier, due_date, pay_now, set_off, pay_now - set_off AS to_pay, claim - LEAST(claim, room) AS claim_left FROM taken"""

LOWEST_PRICES_CTE = """
prices AS (SELECT carrier_name, zone, weight_slab, MIN(rate) AS price FROM rate_cards WHERE rate IS NOT NULL GROUP BY ALL),
lines AS (SELECT DISTINCT * FROM freight_bills)"""

# Line by line: each line meets every other carrier's price.
CARRIER_SWITCH_COSTS_SQL = "WITH " + LOWEST_PRICES_CTE + """
SELECT l.carrier, o.carrier_name AS other_carrier, COUNT(*) AS lines, COALESCE(SUM(billed_rate), 0) AS billed,
  SUM(own.price) AS own_cost, SUM(o.price) AS other_cost, SUM(own.price) - SUM(o.price) AS saving
FROM lines l
JOIN prices own ON own.carrier_name = l.carrier AND own.zone = l.destination_zone AND own.weight_slab = l.actual_weight_slab
JOIN prices o ON o.carrier_name <> l.carrier AND o.zone = l.destination_zone AND o.weight_slab = l.actual_weight_slab
GROUP BY ALL"""

BILLED_PRICE_LIST_SQL = "WITH " + LOWEST_PRICES_CTE + """,
rates AS (
  SELECT carrier, billed_zone, billed_weight_slab, billed_rate, COUNT(*) AS n, SUM(COUNT(*)) OVER (PARTITION BY carrier, billed_zone, billed_weight_slab) AS lines
  FROM lines WHERE billed_zone IS NOT NULL AND billed_weight_slab IS NOT NULL AND billed_rate IS NOT NULL
  GROUP BY carrier, billed_zone, billed_weight_slab, billed_rate
  QUALIFY ROW_NUMBER() OVER (PARTITION BY carrier, billed_zone, billed_weight_slab ORDER BY COUNT(*) DESC, billed_rate) = 1
)
SELECT carrier, billed_zone, billed_weight_slab, lines, billed_rate AS usual_rate, n AS usual_lines, price AS card_rate, billed_rate - price AS markup
FROM rates LEFT JOIN prices ON carrier_name = carrier AND zone = billed_zone AND weight_slab = billed_weight_slab"""

CARD_CHANGE_IMPACT_SQL = "WITH " + FEED_RECORDS_CTE + """,
prices AS (SELECT feed_carrier, version, zone, weight_slab, MIN(rate) AS price FROM records GROUP BY ALL),
pairs AS (
  SELECT a.feed_carrier, a.version, MAX(b.version) AS prev_version
  FROM records a JOIN records b ON a.feed_carrier = b.feed_carrier AND b.version < a.version GROUP BY ALL
),
lines AS (SELECT DISTINCT * FROM freight_bills),
priced AS (
  SELECT p.*, o.price AS old, n.price AS new
  FROM pairs p LEFT JOIN lines l ON l.carrier = p.feed_carrier
  LEFT JOIN prices o ON o.feed_carrier = p.feed_carrier AND o.version = prev_version AND o.zone = destination_zone AND o.weight_slab = actual_weight_slab
  LEFT JOIN prices n ON n.feed_carrier = p.feed_carrier AND n.version = p.version AND n.zone = destination_zone AND n.weight_slab = actual_weight_slab
)
SELECT feed_carrier AS carrier_name, version, prev_version, COUNT(old + new) AS lines,
  COALESCE(SUM(old) FILTER (new IS NOT NULL), 0) AS old_cost, COALESCE(SUM(new) FILTER (old IS NOT NULL), 0) AS new_cost,
  COALESCE(SUM(new - old), 0) AS change, COUNT(old) - COUNT(old + new) AS lost_lines, COUNT(new) - COUNT(old + new) AS gained_lines
FROM priced GROUP BY ALL"""
