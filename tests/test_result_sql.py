"""Each job that reads the Parquet tables, against the DuckDB query stating its result."""

import os

import pytest

from estuary.plans import event_log_runs, event_logs, listings, products, registry, registry_contacts, registry_versions, typed_rows
from tests.support import assert_same

MODULES = [event_log_runs, event_logs, listings, products, registry, registry_contacts, registry_versions, typed_rows]

CASES = []
for module in MODULES:
    for attr in dir(module):
        if not attr.endswith("_SQL"):
            continue
        job = getattr(module, attr[: -len("_SQL")].lower(), None)
        if job is not None:
            CASES.append(pytest.param(job, getattr(module, attr), id=attr[: -len("_SQL")].lower()))


def test_every_module_has_cases():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_counts_over_the_table(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = registry.state_counts(registry.establishments(spark, data_dir), "SP")
    assert_same(df, data_dir, registry.REGISTRY_STATE_COUNTS_SQL)
