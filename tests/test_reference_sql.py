"""Every job with a reference statement agrees with DuckDB on the small tables."""

import os

import pytest

from keyline.plans import article_jobs, comparison_jobs, eval_jobs, export_jobs
from keyline.testing import compare

JOBS = []
for module in (article_jobs, comparison_jobs, export_jobs, eval_jobs):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower()):
            JOBS.append((module, name[:-4].lower()))


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, data_dir, module, name):
    folder = os.path.join(data_dir, "sf0.001")
    problems = compare(getattr(module, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)
    assert not problems, problems
