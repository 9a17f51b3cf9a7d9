"""Every job with reference SQL, on small literal tables built for the odd cases."""

import pytest

from compare import compare, duck
from fixtures import write_fixture
from tensio import jobs
from tensio.oracle import sql_files

SQL = sql_files()


@pytest.fixture(scope="module")
def fixture_dir(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("tables")))


@pytest.mark.parametrize("name", sorted(SQL))
def test_fixture_matches_reference_sql(spark, fixture_dir, name):
    problems = compare(getattr(jobs, name)(spark, fixture_dir), duck(fixture_dir), SQL[name])
    assert not problems, problems
