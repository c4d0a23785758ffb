"""Product checks, balanced bands, very sparse generated pairs and fingerprints against plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tessera.plans import planning
from tests.conftest import data_root, duck

VERIFIED_SQL = """
WITH e AS (SELECT matrix_id, i, j, v FROM entries WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL),
d AS (SELECT unnest(arg_min({'m': matrix_id, 'i': i, 'j': j, 'v': dv}, (arrived_at, matrix_id, i, j, dv))) FROM entry_deltas GROUP BY delta_id),
n AS (SELECT * FROM e UNION ALL SELECT m, i, j, v FROM d),
old AS (SELECT job_id, a.i, b.j, a.v::HUGEINT * b.v AS v FROM product_jobs p JOIN e a ON a.matrix_id = left_id JOIN e b ON b.matrix_id = right_id AND b.i = a.j
        UNION ALL SELECT job_id, i, j, v FROM product_jobs JOIN e ON matrix_id = base_id),
new AS (SELECT job_id, a.i, b.j, a.v::HUGEINT * b.v AS v FROM product_jobs p JOIN n a ON a.matrix_id = left_id JOIN n b ON b.matrix_id = right_id AND b.i = a.j
        UNION ALL SELECT job_id, i, j, v FROM product_jobs JOIN n ON matrix_id = base_id),
x AS (SELECT job_id, i, j FROM (SELECT * FROM old UNION ALL SELECT job_id, i, j, -v FROM new) GROUP BY 1, 2, 3 HAVING sum(v) <> 0)
SELECT job_id, job_id NOT IN (SELECT job_id FROM x) AS holds FROM product_jobs
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bands_hold_nearly_equal_work(spark, scale):
    con = duck(data_root(scale))
    terms = f"""{planning.JOB_OPERANDS_SQL.format(extra='')},
    t AS (SELECT a.job_id, a.i, b.j, a.grid_rows, a.grid_cols, count(*) AS n FROM a JOIN b ON a.job_id = b.job_id AND a.j = b.i GROUP BY ALL)
    SELECT job_id, 'row', i, sum(n), any_value(grid_rows) FROM t GROUP BY 1, 3 UNION ALL SELECT job_id, 'column', j, sum(n), any_value(grid_cols) FROM t GROUP BY 1, 3"""
    work = defaultdict(dict)
    for job, axis, index, n, bands in con.execute(terms).fetchall():
        work[job, axis, bands][index] = int(n)
    found = defaultdict(list)
    for row in planning.balanced_bands(spark, data_root(scale)).collect():
        found[row.job_id, row.axis].append(row[2:])
    assert set(found) == {key[:2] for key in work}
    for (job, axis, bands), load in work.items():
        cut = sorted(found[job, axis])
        assert [band[0] for band in cut] == list(range(len(cut))) and len(cut) <= bands
        assert sum(band[3] for band in cut) == sum(load.values())
        for _, first, last, n in cut:
            assert first in load and last in load and n == sum(m for index, m in load.items() if first <= index <= last)
            assert n <= 1.1 * sum(load.values()) / bands + max(load.values())
