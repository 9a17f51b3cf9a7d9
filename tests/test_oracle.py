"""Every job with reference SQL returns the same rows as the SQL, on a sample
folder and on the folder of odd rows (nulls, repeated rows, repeated keys)."""

import os

import pytest

from compare import compare, duck
from tensio import jobs
from tensio.oracle import sql_files

SQL = sql_files()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    problems = compare(getattr(jobs, name)(spark, root), duck(root), SQL[name])
    assert not problems, problems
