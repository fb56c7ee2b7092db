"""Check SQL (DuckDB dialect) for the dashboard, upload and insight jobs."""

from freightlens.plans.audit_sql import EXCLUSIVE_CTE, SPLIT_CTE

# Findings summed by (label, carrier as billed).
CELLS_CTE = EXCLUSIVE_CTE + """,
findings AS (
  SELECT line_id, carrier, 'Weight Slab Mismatch' AS overbilling_type,
         weight_slab_overbilling AS amount FROM excl
  UNION ALL SELECT line_id, carrier, 'Zone Discrepancy', zone_overbilling FROM excl
  UNION ALL SELECT line_id, carrier, 'Weight + Zone Both Overcharged', weight_and_zone_overbilling FROM excl
  UNION ALL SELECT line_id, carrier, 'Prepaid COD Charges', cod_overbilling FROM excl
  UNION ALL SELECT line_id, carrier, 'Delivered RTO Charges', rto_overbilling FROM excl
  UNION ALL SELECT line_id, carrier, 'Uncontracted Misc Charges', misc_overbilling FROM excl
),
found AS (SELECT * FROM findings WHERE amount > 0),
cells AS (
  SELECT overbilling_type, carrier, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
  FROM found GROUP BY 1, 2
),
labels(overbilling_type, label_pos) AS (VALUES
  ('Weight Slab Mismatch', 1), ('Zone Discrepancy', 2), ('Weight + Zone Both Overcharged', 3),
  ('Prepaid COD Charges', 4), ('Delivered RTO Charges', 5), ('Uncontracted Misc Charges', 6)
)"""

# The drill-down selection: three carriers, every label but misc, search "zone".
DRILLDOWN_CTE = CELLS_CTE + """,
chosen(carrier, position) AS (VALUES ('Brisklane', 1), ('Dunmore', 2), ('Fynbolt Express', 3)),
picked AS (
  SELECT * FROM cells
  WHERE overbilling_type <> 'Uncontracted Misc Charges'
    AND strpos(lower(overbilling_type), 'zone') > 0
)"""

SELECTED_CELLS_SQL = "WITH " + DRILLDOWN_CTE + """
SELECT overbilling_type, carrier, amount FROM picked
WHERE carrier IN (SELECT carrier FROM chosen)"""

SELECTED_CARRIER_TOTALS_SQL = "WITH " + DRILLDOWN_CTE + """
SELECT c.carrier, CAST(COALESCE(SUM(p.amount), 0) AS DECIMAL(38,2)) AS amount,
       CAST(c.position AS INTEGER) AS position
FROM chosen c LEFT JOIN picked p ON p.carrier = c.carrier
GROUP BY c.carrier, c.position"""

SELECTED_CATEGORY_TOTALS_SQL = "WITH " + DRILLDOWN_CTE + """
SELECT p.overbilling_type,
       CAST(COALESCE(SUM(CASE WHEN p.carrier IN (SELECT carrier FROM chosen) THEN p.amount END), 0)
            AS DECIMAL(38,2)) AS amount,
       CAST(l.label_pos AS INTEGER) AS position
FROM picked p LEFT JOIN labels l USING (overbilling_type)
GROUP BY p.overbilling_type, l.label_pos"""

TOP_CARRIER_SQL = "WITH " + DRILLDOWN_CTE + """,
totals AS (
  SELECT c.carrier, COALESCE(SUM(p.amount), 0) AS amount, c.position
  FROM chosen c LEFT JOIN picked p ON p.carrier = c.carrier GROUP BY c.carrier, c.position
),
best AS (SELECT * FROM totals ORDER BY amount DESC, position DESC LIMIT 1)
SELECT CASE WHEN amount > 0 THEN carrier ELSE 'N/A' END AS carrier,
       CAST(CASE WHEN amount > 0 THEN amount ELSE 0 END AS DECIMAL(38,2)) AS amount
FROM best"""

DASHBOARD_KPIS_SQL = "WITH " + CELLS_CTE + """,
carriers(carrier, position) AS (VALUES ('Aravel', 1), ('Brisklane', 2), ('Corvid Cargo', 3),
  ('Dunmore', 4), ('Everfleet', 5), ('Fynbolt Express', 6)),
picked AS (
  SELECT * FROM cells WHERE strpos(lower(overbilling_type), 'weight') > 0
    AND carrier IN (SELECT carrier FROM carriers)
),
totals AS (
  SELECT c.carrier, c.position, COALESCE(SUM(p.amount), 0) AS amount
  FROM carriers c LEFT JOIN picked p USING (carrier) GROUP BY c.carrier, c.position
),
best AS (SELECT * FROM totals ORDER BY amount DESC, position DESC LIMIT 1),
under AS (
  WITH """ + SPLIT_CTE + """
  SELECT COALESCE(SUM(row_under), 0) AS undercharge FROM split2
),
gross AS (SELECT COALESCE(SUM(amount), 0) AS gross FROM picked)
SELECT CAST(gross AS DECIMAL(38,2)) AS gross, CAST(undercharge AS DECIMAL(38,2)) AS undercharge,
       CAST(gross - undercharge AS DECIMAL(38,2)) AS net,
       CASE WHEN best.amount > 0 THEN best.carrier ELSE 'N/A' END AS top_carrier,
       CAST(CASE WHEN best.amount > 0 THEN best.amount ELSE 0 END AS DECIMAL(38,2)) AS top_amount
FROM gross, under, best"""

CATEGORY_SHARE_SQL = "WITH " + CELLS_CTE + """,
per_type AS (SELECT overbilling_type, SUM(amount) AS amount FROM found GROUP BY 1)
SELECT p.overbilling_type, CAST(p.amount AS DECIMAL(38,2)) AS amount,
       CAST(ROUND(100 * p.amount / SUM(p.amount) OVER (), 1) AS DECIMAL(5,1)) AS share_pct,
       CAST(ROW_NUMBER() OVER (ORDER BY p.amount DESC, l.label_pos) AS INTEGER) AS position
FROM per_type p LEFT JOIN labels l USING (overbilling_type)"""

CARRIER_PRIMARY_DRIVER_SQL = "WITH " + CELLS_CTE + """,
ranked AS (
  SELECT c.*, ROW_NUMBER() OVER (PARTITION BY carrier ORDER BY amount DESC, l.label_pos) AS rn
  FROM cells c LEFT JOIN labels l USING (overbilling_type)
)
SELECT carrier, overbilling_type, amount FROM ranked WHERE rn = 1"""

OVERBILLING_ROLLUP_SQL = "WITH " + CELLS_CTE + """
SELECT 'cell' AS level, carrier, overbilling_type, CAST(COUNT(*) AS BIGINT) AS findings,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM found GROUP BY carrier, overbilling_type
UNION ALL
SELECT 'carrier', carrier, NULL, COUNT(*), SUM(amount) FROM found GROUP BY carrier
UNION ALL
SELECT 'all', NULL, NULL, COUNT(*), SUM(amount) FROM found"""

VIOLATION_INCIDENCE_SQL = "WITH " + EXCLUSIVE_CTE + """,
labels(overbilling_type, label_pos) AS (VALUES
  ('Weight Slab Mismatch', 1), ('Zone Discrepancy', 2), ('Weight + Zone Both Overcharged', 3),
  ('Prepaid COD Charges', 4), ('Delivered RTO Charges', 5), ('Uncontracted Misc Charges', 6)
),
per_line AS (
  SELECT e.carrier, l.overbilling_type,
    CASE l.label_pos WHEN 1 THEN weight_slab_overbilling WHEN 2 THEN zone_overbilling
      WHEN 3 THEN weight_and_zone_overbilling WHEN 4 THEN cod_overbilling
      WHEN 5 THEN rto_overbilling ELSE misc_overbilling END AS amount,
    CASE l.label_pos WHEN 4 THEN payment_mode = 'Prepaid' WHEN 5 THEN delivered ELSE TRUE END AS eligible
  FROM excl e, labels l
)
SELECT carrier, overbilling_type,
  CAST(COUNT(CASE WHEN amount > 0 THEN 1 END) AS BIGINT) AS flagged,
  CAST(COUNT(CASE WHEN eligible THEN 1 END) AS BIGINT) AS eligible,
  CAST(COUNT(CASE WHEN amount > 0 THEN 1 END) AS DOUBLE)
    / NULLIF(COUNT(CASE WHEN eligible THEN 1 END), 0) AS rate
FROM per_line GROUP BY 1, 2"""

MISC_CAP_SAVINGS_SQL = """
SELECT carrier,
  CAST(COALESCE(SUM(misc_charges), 0) AS DECIMAL(38,2)) AS billed,
  CAST(COALESCE(SUM(CASE WHEN misc_charges > 0 THEN 0 ELSE misc_charges END), 0) AS DECIMAL(38,2))
    AS allowed,
  CAST(COALESCE(SUM(misc_charges), 0)
       - COALESCE(SUM(CASE WHEN misc_charges > 0 THEN 0 ELSE misc_charges END), 0) AS DECIMAL(38,2))
    AS saving
FROM freight_bills GROUP BY carrier"""

ZONE_LANE_OVERBILLING_SQL = "WITH " + EXCLUSIVE_CTE + """
SELECT destination_zone, billed_zone, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(zone_overbilling) AS DECIMAL(38,2)) AS zone_overbilling,
  CAST(SUM(weight_and_zone_overbilling) AS DECIMAL(38,2)) AS weight_and_zone_overbilling,
  CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
FROM excl WHERE destination_zone IS NOT NULL AND billed_zone IS NOT NULL GROUP BY 1, 2"""

WEIGHT_SLAB_TRANSITIONS_SQL = "WITH " + EXCLUSIVE_CTE + """
SELECT actual_weight_slab, billed_weight_slab, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(weight_slab_overbilling) AS DECIMAL(38,2)) AS weight_slab_overbilling,
  CAST(SUM(weight_and_zone_overbilling) AS DECIMAL(38,2)) AS weight_and_zone_overbilling,
  CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
FROM excl WHERE actual_weight_slab IS NOT NULL AND billed_weight_slab IS NOT NULL GROUP BY 1, 2"""

PAYMENT_MODE_FEE_AUDIT_SQL = """
SELECT carrier, payment_mode, delivered, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(COALESCE(SUM(cod_charge), 0) AS DECIMAL(38,2)) AS cod_total,
  CAST(SUM(CASE WHEN payment_mode = 'Prepaid' AND cod_charge > 0 THEN cod_charge ELSE 0 END)
       AS DECIMAL(38,2)) AS cod_flagged,
  CAST(COALESCE(SUM(rto_charge), 0) AS DECIMAL(38,2)) AS rto_total,
  CAST(SUM(CASE WHEN delivered AND rto_charge > 0 THEN rto_charge ELSE 0 END) AS DECIMAL(38,2))
    AS rto_flagged
FROM freight_bills GROUP BY 1, 2, 3"""

# Uploaded matrices as long cells, carrier columns in their fixed order.
UPLOAD_CELLS_CTE = """
upload_cells AS (
  SELECT upload_id, overbilling_type, 'Aravel' AS carrier, 1 AS carrier_pos, aravel AS amount
  FROM matrix_uploads
  UNION ALL SELECT upload_id, overbilling_type, 'Brisklane', 2, brisklane FROM matrix_uploads
  UNION ALL SELECT upload_id, overbilling_type, 'Corvid Cargo', 3, corvid_cargo FROM matrix_uploads
  UNION ALL SELECT upload_id, overbilling_type, 'Dunmore', 4, dunmore FROM matrix_uploads
  UNION ALL SELECT upload_id, overbilling_type, 'Everfleet', 5, everfleet FROM matrix_uploads
  UNION ALL SELECT upload_id, overbilling_type, 'Fynbolt Express', 6, fynbolt_express FROM matrix_uploads
)"""

MATRIX_UPLOAD_CELLS_SQL = "WITH " + UPLOAD_CELLS_CTE + """
SELECT upload_id, overbilling_type, carrier, amount FROM upload_cells"""

UPLOAD_KPIS_SQL = "WITH " + UPLOAD_CELLS_CTE + """,
per_carrier AS (
  SELECT upload_id, carrier, carrier_pos, SUM(amount) AS total FROM upload_cells GROUP BY 1, 2, 3
),
best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY upload_id ORDER BY total DESC NULLS LAST,
                               carrier_pos DESC) AS rn
  FROM per_carrier
),
gross AS (SELECT upload_id, COALESCE(SUM(amount), 0) AS gross FROM upload_cells GROUP BY 1)
SELECT g.upload_id, CAST(g.gross AS DECIMAL(38,2)) AS gross,
  CASE WHEN b.total > 0 THEN b.carrier ELSE 'N/A' END AS top_carrier,
  CAST(CASE WHEN b.total > 0 THEN b.total ELSE 0 END AS DECIMAL(38,2)) AS top_amount
FROM gross g JOIN best b ON b.upload_id = g.upload_id AND b.rn = 1"""

UPLOAD_CATEGORY_SHARES_SQL = "WITH " + UPLOAD_CELLS_CTE + """,
per_type AS (
  SELECT upload_id, overbilling_type, COALESCE(SUM(amount), 0) AS amount
  FROM upload_cells GROUP BY 1, 2
)
SELECT upload_id, overbilling_type, CAST(amount AS DECIMAL(38,2)) AS amount,
  CAST(ROUND(100 * amount / NULLIF(SUM(amount) OVER (PARTITION BY upload_id), 0), 1)
       AS DECIMAL(5,1)) AS share_pct,
  CAST(ROW_NUMBER() OVER (PARTITION BY upload_id ORDER BY amount DESC, overbilling_type)
       AS INTEGER) AS position
FROM per_type"""

UPLOAD_CARRIER_DRIVERS_SQL = "WITH " + UPLOAD_CELLS_CTE + """,
labels(overbilling_type, label_pos) AS (VALUES
  ('Weight Slab Mismatch', 1), ('Zone Discrepancy', 2), ('Weight + Zone Both Overcharged', 3),
  ('Prepaid COD Charges', 4), ('Delivered RTO Charges', 5), ('Uncontracted Misc Charges', 6)
),
ranked AS (
  SELECT u.*, ROW_NUMBER() OVER (PARTITION BY upload_id, carrier
           ORDER BY amount DESC, COALESCE(l.label_pos, 7), u.overbilling_type) AS rn
  FROM upload_cells u LEFT JOIN labels l USING (overbilling_type)
  WHERE amount IS NOT NULL
)
SELECT upload_id, carrier, overbilling_type, amount FROM ranked WHERE rn = 1"""

OVERBILLING_MATRIX_SQL = "WITH " + CELLS_CTE + """
SELECT c.overbilling_type,
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Aravel' THEN amount END), 0) AS DECIMAL(38,2)) AS "Aravel",
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Brisklane' THEN amount END), 0) AS DECIMAL(38,2)) AS "Brisklane",
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Corvid Cargo' THEN amount END), 0) AS DECIMAL(38,2))
    AS "Corvid Cargo",
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Dunmore' THEN amount END), 0) AS DECIMAL(38,2)) AS "Dunmore",
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Everfleet' THEN amount END), 0) AS DECIMAL(38,2)) AS "Everfleet",
  CAST(COALESCE(SUM(CASE WHEN carrier = 'Fynbolt Express' THEN amount END), 0) AS DECIMAL(38,2))
    AS "Fynbolt Express",
  CAST(SUM(amount) AS DECIMAL(38,2)) AS "Total Overbilling",
  CAST(l.label_pos AS INTEGER) AS position
FROM cells c LEFT JOIN labels l USING (overbilling_type)
GROUP BY c.overbilling_type, l.label_pos"""

FILTERED_MATRIX_SQL = "WITH " + DRILLDOWN_CTE + """,
sel AS (SELECT * FROM picked WHERE carrier IN (SELECT carrier FROM chosen)),
body AS (
  SELECT s.overbilling_type,
    COALESCE(SUM(CASE WHEN carrier = 'Brisklane' THEN amount END), 0) AS "Brisklane",
    COALESCE(SUM(CASE WHEN carrier = 'Dunmore' THEN amount END), 0) AS "Dunmore",
    COALESCE(SUM(CASE WHEN carrier = 'Fynbolt Express' THEN amount END), 0) AS "Fynbolt Express",
    COALESCE(SUM(CASE WHEN carrier IN (SELECT carrier FROM chosen) THEN amount END), 0) AS "Total",
    l.label_pos AS position
  FROM picked s LEFT JOIN labels l USING (overbilling_type)
  GROUP BY s.overbilling_type, l.label_pos
),
footer AS (
  SELECT 'Total Overbilling' AS overbilling_type,
    COALESCE(SUM(CASE WHEN carrier = 'Brisklane' THEN amount END), 0) AS "Brisklane",
    COALESCE(SUM(CASE WHEN carrier = 'Dunmore' THEN amount END), 0) AS "Dunmore",
    COALESCE(SUM(CASE WHEN carrier = 'Fynbolt Express' THEN amount END), 0) AS "Fynbolt Express",
    COALESCE(SUM(amount), 0) AS "Total", 7 AS position
  FROM sel
)
SELECT overbilling_type, CAST("Brisklane" AS DECIMAL(38,2)) AS "Brisklane",
  CAST("Dunmore" AS DECIMAL(38,2)) AS "Dunmore",
  CAST("Fynbolt Express" AS DECIMAL(38,2)) AS "Fynbolt Express",
  CAST("Total" AS DECIMAL(38,2)) AS "Total", CAST(position AS INTEGER) AS position
FROM (SELECT * FROM body UNION ALL SELECT * FROM footer)"""

FORMATTED_CARRIER_STATEMENT_SQL = "WITH " + EXCLUSIVE_CTE + r""",
agg AS (SELECT carrier, CAST(SUM(total_overbilling) AS DECIMAL(38,2)) AS total_overbilling
        FROM excl GROUP BY carrier),
parts AS (
  SELECT carrier, total_overbilling,
    CAST(abs(total_overbilling) AS VARCHAR) AS txt
  FROM agg
),
split_txt AS (
  SELECT *, split_part(txt, '.', 1) AS ip, split_part(txt, '.', 2) AS fp FROM parts
),
grouped AS (
  SELECT *,
    CASE WHEN length(ip) <= 3 THEN ip
      ELSE ltrim(reverse(regexp_replace(reverse(left(ip, length(ip) - 3)), '(\d\d)', '\1,', 'g')), ',')
           || ',' || right(ip, 3) END AS gi
  FROM split_txt
)
SELECT carrier, total_overbilling,
  '₹' || CASE WHEN total_overbilling < 0 THEN '-' ELSE '' END || gi || '.' || fp AS total_text,
  carrier || ' (' || '₹' || CASE WHEN total_overbilling < 0 THEN '-' ELSE '' END || gi || '.' || fp || ')'
    AS label
FROM grouped"""
