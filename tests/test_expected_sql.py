"""Each named query with result SQL returns exactly what the SQL states."""

import pytest

from feedlens.plans import queries
from feedlens.plans import sql as result_sql
from tests.helpers import assert_same_rows, duck, rows_of_spark, rows_of_sql

NAMES = result_sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_result_sql(spark, name, folder, request):
    base = request.getfixturevalue(folder)
    df = getattr(queries, name)(spark, base)
    got = rows_of_spark(df)
    con = duck(base)
    want_rel = con.execute(result_sql.load(name))
    want_cols = [d[0] for d in want_rel.description]
    assert want_cols == df.columns, f"{name}: columns {df.columns} vs {want_cols}"
    want = rows_of_sql(con, result_sql.load(name))
    assert_same_rows(got, want, name)
