"""tensio — capacity-pressure analytics for student housing on Spark.

The library turns raw yearly allocation-request exports, capacity sheets,
housing-stock sheets and renewal applications into one enriched wish table,
and computes demand, capacity and pressure ("tension") measures from it by
year, sector and residence.

Every job is a plain DataFrame transform:

* ``tensio.sources``   typed readers for the input tables, GeoJSON boundaries, sinks
* ``tensio.functions`` column helpers with explicit null, division and rounding rules
* ``tensio.operators`` reusable transforms (scalable fill-down, null-safe joins,
                       recoding, top-k, reshaping, key reconciliation)
* ``tensio.plans``     the batch ETL, the measures, and the report datasets
* ``tensio.streaming`` incremental maintenance of the fact table from arriving exports
"""

__version__ = "0.1.0"
