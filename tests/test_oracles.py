"""Every job that has a DuckDB statement returns exactly its rows.

Run on the smallest folder and on the folder of odd rows (nulls, repeated
rows, repeated keys).
"""

import pytest

from conftest import data_dir
from compare import assert_same, duck
from curdflow import jobs
from curdflow.operators.merge import MergeCardinalityError
from curdflow.oracles import ORACLE_SQL


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, sf, name):
    folder = data_dir(sf)
    con = duck(folder)
    try:
        df = getattr(jobs, name)(spark, folder)
    except MergeCardinalityError:
        violations = con.execute(ORACLE_SQL["merge_cardinality_check"]).fetchall()
        assert violations, "merge refused although no sale_id is ambiguous"
        return
    assert_same(df, con, ORACLE_SQL[name])
