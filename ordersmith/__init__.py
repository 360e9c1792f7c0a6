"""Order intake and sales analytics on Spark.

The package turns order-form exports into purchase-order (PO) lines for an
ERP importer, keeps a ledger of POs the importer already loaded, reconciles
exported POs against the ERP order interface and reports monthly sales in
loose units and cartons.  Every job is a composition of DataFrame operators,
so Catalyst plans the scans, joins and shuffles.

Layout:

* ``functions``  - ``Column -> Column`` parsers (items, outlets, headers, logs)
* ``operators``  - reusable ``DataFrame -> DataFrame`` building blocks
* ``sources``    - table, log, workbook, JDBC readers and batch sinks
* ``plans``      - the jobs: intake, ledger, sales, interface, analytics
* ``streaming``  - incremental versions of the intake, ledger and reports

``python -m ordersmith list`` names every job; ``python -m ordersmith JOB
DATA_DIR OUT_DIR`` runs one and writes its result as Parquet.
"""

__version__ = "0.1.0"
