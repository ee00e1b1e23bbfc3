"""Jobs: each published table or report as a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per stored table (``order_lines``,
``product_catalog``, ``stock_snapshots``, the landed page tables,
``sheet_rows``, ``forecast_runs``, ``forecast_results``, ``sync_log``).
Date-bound jobs take ``as_of`` and default to ``REPORT_DATE``, the closing day
of the sales book these reports describe.
"""

import datetime as dt

REPORT_DATE = dt.date(2025, 12, 31)
