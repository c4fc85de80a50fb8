"""Every job that has DuckDB SQL beside it (``NAME_SQL`` next to ``name``) returns the same rows."""

import os

import pytest

from marquee.plans import pages, recommender, shop, text, viewing
from tests.conftest import assert_same_rows, data_root, duck, rows_of, sql_rows

MODULES = (pages, recommender, shop, text, viewing)
CASES = sorted(
    (m.__name__.rsplit(".", 1)[1], name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
)


def test_cases_found():
    assert len(CASES) >= 40


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job", CASES)
def test_job_matches_sql(spark, module, job, folder):
    mod = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}[module]
    d = os.path.join(data_root(), folder)
    sql = getattr(mod, f"{job.upper()}_SQL")
    assert_same_rows(rows_of(getattr(mod, job)(spark, d)), sql_rows(duck(d), sql))
