"""DataFrame operators: ingest, packing, serial ids, crawl selection, series and quality checks."""
