"""Every query that has result SQL returns exactly the SQL's rows, on the
regular tables and on a small copy full of NULLs, repeated rows and keys."""

import pytest

from tests.compare import assert_same, duck
from tillroll.plans import runs
from tillroll.operators.result_sql import result_sql

SQL = result_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(runs, name)(spark, folder)
    assert_same(df, con, SQL[name], name)
