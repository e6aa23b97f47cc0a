"""Jobs without reference SQL run on the small tables and on the odd rows (nulls, repeats, shared keys)."""

import pytest

from stockwise.plans import catalog, duplicates, estimates, stores, tables_check

JOBS = [
    duplicates.product_duplicate_groups_job,
    duplicates.supplier_duplicate_groups_job,
    stores.add_stores_job,
    stores.ingest_store_item_forms_job,
    stores.store_items_job,
    estimates.approx_monthly_customers_job,
    estimates.invoice_value_quantiles_job,
    estimates.audit_invoice_sample_job,
    estimates.product_demand_forecast_job,
    catalog.product_batches_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_runs(spark, data_root, folder, job):
    df = job(spark, f"{data_root}/{folder}")
    df.collect()


def test_load_check_counts_repeated_keys(spark, data_root):
    rows = {r.table_name: r for r in tables_check.load_inventory_tables_job(spark, f"{data_root}/odd").collect()}
    assert set(rows) == set(tables_check.POSTED_TABLES)
    assert all(r.missing_columns == [] for r in rows.values())
    assert rows["inventory_movements"].duplicate_keys == 0
