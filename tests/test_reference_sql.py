"""Each query with a plain-SQL statement of its result matches DuckDB on the sample tables."""

import pytest

from posrent import jobs
from posrent.reference_sql import sql_files, reference_sql
from tests.compare import assert_same

NAMES = sorted(sql_files())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, name, scale):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, data_dir, reference_sql(name))
