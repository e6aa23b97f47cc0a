"""JSON document readers feed the posting and ingest jobs; malformed lines are kept aside."""

import datetime as dt
import json
import os
import tempfile

from stockwise.plans import sales, stores
from stockwise.sources import documents
from stockwise.sources.tables import read_table


def _write(lines):
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "docs.json"), "w") as f:
        for line in lines:
            f.write(line if isinstance(line, str) else json.dumps(line))
            f.write("\n")
    return folder


def test_sale_docs_from_json(spark, sf0001):
    # Made-up sale documents; numbers arrive as text or as JSON numbers, one line is broken.
    b = read_table(spark, sf0001, "stock_batches").where("qty_available > 5").first()
    lines = [
        {"doc_id": 1, "received_at": "2024-12-30 10:00:00", "sale_type": "pos", "customer_name": "A", "payment_mode": "Cash",
         "items": [{"product_id": str(b.product_id), "batch_id": b.batch_id, "quantity": "1", "rate": 5, "gst_percent": "12"}]},
        {"doc_id": 2, "received_at": "2024-12-30 10:01:00", "sale_type": "pos", "customer_name": " ", "payment_mode": "Cash",
         "items": []},
        '{"doc_id": 3, "received_at": ',
    ]
    docs = documents.read_sale_docs(spark, _write(lines))
    assert len(documents.corrupt_lines(docs).collect()) == 1
    good = docs.where("_corrupt_record IS NULL").drop("_corrupt_record")
    out = sales.post_sale_docs(good, read_table(spark, sf0001, "stock_batches"), read_table(spark, sf0001, "sales_headers"),
                               read_table(spark, sf0001, "invoice_items"), dt.datetime(2024, 12, 31, 9))
    got = {r.doc_id: (r.status, r.reason, r.total_amount) for r in out["outcomes"].collect()}
    assert got == {1: ("posted", None, 5.6), 2: ("rejected", "missing_field", None)}


def test_store_forms_from_json(spark):
    # Made-up store-item form: one item with a photo, a note key that does not count.
    lines = [{"request_id": 5, "received_at": "2024-12-30 10:00:00",
              "body": {"item_1": json.dumps({"store": 3, "productName": "Syrup", "price": 12.5}), "note": "hi"},
              "files": [{"fieldname": "photo_1", "filename": "a.jpg"}, {"fieldname": "photo_1", "filename": "b.jpg"}]}]
    forms = documents.read_store_item_forms(spark, _write(lines)).drop("_corrupt_record")
    items = stores.ingest_store_item_forms(forms).collect()
    assert [(r.item_key, r.store, r.item, r.price, r.image) for r in items] == [("item_1", 3, "Syrup", 12.5, "a.jpg")]


def test_product_docs_from_json(spark):
    lines = [{"request_id": 1, "received_at": "2024-12-30 10:00:00", "action": "create", "product_name": "Zinc 50mg", "unit": "strip",
              "tax_percent": 12, "salt_composition": [{"salt": "zinc", "strength": "50mg", "form": "oxide"}]}]
    reqs = documents.read_product_docs(spark, _write(lines))
    body = json.loads(reqs.first().body)
    assert body["product_name"] == "Zinc 50mg" and body["tax_percent"] == 12
    assert body["salt_composition"] == lines[0]["salt_composition"]
