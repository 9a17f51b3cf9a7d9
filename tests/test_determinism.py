"""Results do not depend on how the input rows are split or ordered: the fact
build gives every row the same id, and a report the same rows, when the
inputs arrive in other partitions and orders."""

import os

from pyspark.sql import functions as F

from tensio.plans import etl, reports
from tensio.sources.tables import SCHEMAS, Tables


class Shuffled:
    """The tables of a folder, each split into a few partitions in random order."""

    def __init__(self, tables: Tables, seed: int):
        self.tables = tables
        self.seed = seed

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = getattr(self.tables, name)
        return df.orderBy(F.rand(self.seed)).repartition(3 + self.seed % 4)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fact_ids_and_rows_do_not_depend_on_input_order(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    base = rows(etl.build_facts(t, chunk_rows=97))
    for seed in (1, 2):
        assert rows(etl.build_facts(Shuffled(t, seed), chunk_rows=97)) == base


def test_report_does_not_depend_on_input_order(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    base = rows(reports.sector_table_report(t.allocation_facts))
    assert rows(reports.sector_table_report(Shuffled(t, 3).allocation_facts)) == base
