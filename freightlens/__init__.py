"""freightlens: freight-bill auditing and reconciliation on Apache Spark.

Bills from parcel carriers are re-priced against contracted rate cards; every
difference is attributed to a cause (weight slab, zone, prepaid COD fee,
delivered RTO fee, uncontracted surcharge) and rolled up into carrier reports,
category-by-carrier matrices, reconciliation totals, debit notes, invoice holds
and dashboard views. Everything is expressed with built-in DataFrame and
Structured Streaming operations over exact decimals.

Layout:

* ``sources``   – declared schemas, table readers, JSON card loading, sinks
* ``functions`` – audit rules as named ``Column`` expressions, money formatting
* ``operators`` – DataFrame → DataFrame building blocks (pricing, line items,
  reports, views, quality checks, invoices, ledgers)
* ``plans``     – named jobs that read the tables of a folder and run a report
* ``streaming`` – the same rules applied to bills as they arrive
"""

__version__ = "0.1.0"
