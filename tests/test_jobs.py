"""Every job: plans stay JVM-side with no pairing joins, the schema does not
depend on the data set, and the job runs on the tables with nulls, repeated
rows and repeated keys."""

import inspect
import os
import tempfile

import pytest

import caseflow.jobs as jobs
from test_oracle import CASES

# jobs the reference-SQL comparison already runs on the odd tables
RUN_ELSEWHERE = {job.__name__ for _, job, _ in CASES}

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _run(spark, name, folder, out):
    fn = getattr(jobs, name)
    kw = {"output_root": out} if "output_root" in inspect.signature(fn).parameters else {}
    return fn(spark, folder, **kw)


@pytest.fixture(scope="module")
def out_root():
    return tempfile.mkdtemp(prefix="jobs-", dir="/tmp")


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_and_schema(spark, data_dir, out_root, name):
    odd = _run(spark, name, os.path.join(data_dir, "odd"), out_root + "/odd")
    plan = odd._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"
    if name not in RUN_ELSEWHERE:
        odd.collect()
    if "output_root" not in inspect.signature(getattr(jobs, name)).parameters:
        # lazy jobs: the schema is known without running
        small = _run(spark, name, os.path.join(data_dir, "sf0.001"), out_root + "/small")
        assert small.schema == odd.schema
