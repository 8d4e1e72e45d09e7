"""WARC (ISO 28500) web archive support: ``writing`` writes pages to archives, ``reading`` reads them in parallel."""
