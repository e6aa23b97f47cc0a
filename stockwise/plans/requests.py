"""Catalogue change requests (categories, suppliers, products) applied in arrival order.

Requests interact only through the keys they touch: the target id and the
unique name (and, for products, the barcode).  Requests and existing records
are linked through those keys and split into connected components; each
component is replayed on its own, in (received_at, request_id) order, by a
small pandas state machine (``applyInPandas``), so an earlier accepted request
counts as applied for later ones while unrelated requests run in parallel.
Every create has an id reserved before the replay, the current maximum plus its
rank among the creates, so later requests can change or delete what it made.
Ids of rejected creates stay unused.  Requests that break a rule of their own
change nothing for others and take no part in the replay; nor do requests for a
name that is certain to be taken, so a name that very many ask for is settled by
grouping, not by one long replay.
"""

from __future__ import annotations

import datetime as _dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.codes import internal_barcode
from stockwise.functions.text import leading_int, name_key
from stockwise.operators.components import connected_components
from stockwise.operators.ordered import ranked_within
from stockwise.plans.snapshot import highest_id, max_id
from stockwise.session import job_folder, materialise
from stockwise.sources.sinks import publish_all, read_published
from stockwise.sources.state import PostedState, posted_state
from stockwise.sources.tables import read_table

# The replay function travels to the Python workers by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLAY_IN = (
    "comp bigint, kind string, ts timestamp_ntz, rid bigint, action string, target bigint, nkey string, "
    "bkey string, usage bigint"
)
REPLAY_OUT = "rid bigint, outcome string, reason string"


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component's requests in arrival order against its existing records.

    Names and barcodes map to the *set* of records holding them, because the
    stored records may already share one; a key is free for a record when no
    other record holds it.
    """
    def key(v):
        return v if isinstance(v, str) and v else None

    rows = pdf[pdf["kind"] == "row"]
    ids, names, barcodes = {}, {}, {}
    for r in rows.itertuples():
        rid = int(r.target)
        ids[rid] = (key(r.nkey), key(r.bkey))
        if key(r.nkey):
            names.setdefault(r.nkey, set()).add(rid)
        if key(r.bkey):
            barcodes.setdefault(r.bkey, set()).add(rid)

    def taken(index, k, me):
        return bool(k) and bool(index.get(k, set()) - {me})

    def move(index, old, new, me):
        if old:
            index.get(old, set()).discard(me)
        if new:
            index.setdefault(new, set()).add(me)

    out = []
    for r in pdf[pdf["kind"] == "req"].sort_values(["ts", "rid"]).itertuples():
        nkey, bkey = key(r.nkey), key(r.bkey)
        target = None if pd.isna(r.target) else int(r.target)
        known = target in ids
        reason = None
        if r.action == "delete":
            if not known:
                reason = "not_found"
            elif not pd.isna(r.usage) and r.usage > 0:
                reason = "in_use"
            else:
                old_n, old_b = ids.pop(target)
                move(names, old_n, None, target)
                move(barcodes, old_b, None, target)
        elif r.action == "update" and not known:
            reason = "not_found"
        elif taken(names, nkey, target):
            reason = "duplicate_name"
        elif taken(barcodes, bkey, target):
            reason = "duplicate_barcode"
        else:
            old_n, old_b = ids.get(target, (None, None))
            move(names, old_n, nkey, target)
            if bkey:
                move(barcodes, old_b, bkey, target)
            ids[target] = (nkey, bkey or old_b)
        out.append((int(r.rid), "applied" if reason is None else "rejected", reason))
    return pd.DataFrame(out, columns=["rid", "outcome", "reason"])


def surely_taken(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """``rid`` of requests that must fail because another record holds their name, whatever else happens in this run.

    A stored record that no request changes or deletes keeps its name.  Creates for that name fail, and so do updates of
    stored records that stay.  A name that is only asked for by creates, and whose holders nobody changes, is taken from
    the first create without a barcode on: that one fails only if the name was taken already.
    """
    named = F.coalesce("nkey", F.lit("")) != ""
    changes = requests.where(F.col("action") != "create")
    changed = changes.select("target").distinct().withColumn("changed", F.lit(True))
    claims = requests.where(named & (F.col("action") != "delete")).unionByName(existing.where(named)).join(changed, "target", "left")
    changed_later = F.coalesce("changed", F.lit(False))
    names = claims.groupBy("nkey").agg(
        F.max((F.col("kind") == "row") & ~changed_later).alias("kept"), F.max(changed_later).alias("may_fall_free"),
        F.min(F.when((F.col("action") == "create") & (F.coalesce("bkey", F.lit("")) == ""), F.struct("ts", "rid"))).alias("first"),
    )
    asked = requests.join(names, "nkey")
    after_first = ~F.col("may_fall_free") & (F.struct("ts", "rid") > F.col("first"))
    creates = asked.where((F.col("action") == "create") & (F.col("kept") | F.coalesce(after_first, F.lit(False))))
    updates = asked.where((F.col("action") == "update") & F.col("kept")).join(existing.select("target"), "target", "left_semi")
    updates = updates.join(changes.where(F.col("action") == "delete").select("target"), "target", "left_anti")
    return creates.select("rid").unionByName(updates.select("rid"))


def replay_requests(requests: DataFrame, existing: DataFrame) -> DataFrame:
    """Outcome of every request; both inputs in the replay layout (``REPLAY_IN`` without ``comp``).

    ``target`` is the id of the record: stored, asked for, or reserved for a create.  Existing rows get negative
    node ids so they never clash with request ids.
    """
    settled = materialise(surely_taken(requests, existing), "settled-requests")
    req = requests.join(settled, "rid", "left_anti").select(*requests.columns, F.col("rid").alias("node"))
    rows = existing.withColumn("node", -F.col("target") - 1)
    both = req.unionByName(rows)
    named = F.when((F.col("kind") == "row") | F.col("action").isin("create", "update"), F.col("nkey"))
    edges = (
        both.select("node", F.concat(F.lit("id:"), F.col("target").cast("string")).alias("key"))
        .unionByName(both.select("node", F.concat(F.lit("name:"), F.nullif(named, F.lit(""))).alias("key")))
        .unionByName(both.select("node", F.concat(F.lit("barcode:"), F.nullif(F.col("bkey"), F.lit(""))).alias("key")))
    )
    comp = connected_components(edges)
    with_req = comp.join(req.select("node"), "node", "left_semi").select("component").distinct()
    grouped = both.join(comp, "node").join(with_req, "component", "left_semi").select(
        F.col("component").alias("comp"), "kind", "ts", "rid", "action", "target", "nkey", "bkey", "usage"
    )
    failed = settled.select("rid", F.lit("rejected").alias("outcome"), F.lit("duplicate_name").alias("reason"))
    return grouped.groupBy("comp").applyInPandas(_replay, REPLAY_OUT).unionByName(failed)


def _request_rows(catalog_requests: DataFrame, entity: str, last_id, target=None) -> DataFrame:
    """Requests of one entity with ``record_id``: the target, or an id reserved for a create."""
    r = catalog_requests.where(F.col("entity") == entity).select(
        "request_id", "received_at", "action", "target_id", (leading_int("target_id") if target is None else target).alias("target"), "body"
    )
    creates = r.where(F.col("action") == "create").select("request_id", "received_at")
    rank = ranked_within(creates, keys=[], order=[F.asc("received_at"), F.asc("request_id")], out="_rank")
    return r.join(rank.select("request_id", (last_id + F.col("_rank")).alias("_new")), "request_id", "left").select(
        "*", F.when(F.col("action") == "create", F.col("_new")).otherwise(F.col("target")).alias("record_id")
    ).drop("_new")


def _field(name: str) -> F.Column:
    return F.get_json_object(F.col("body"), f"$.{name}")


def _decide(r: DataFrame, rows: DataFrame, faults: F.Column, nkey: F.Column, bkey=None, usage: DataFrame | None = None) -> DataFrame:
    """Requests with outcome and reason.

    ``faults`` is the first rule that a request breaks by itself.  ``rows`` holds id, nkey and bkey of the stored
    records, ``usage`` (record_id, usage) the records that must not be deleted.
    """
    none = F.lit(None).cast("string")
    known = F.when(~F.col("action").isin("create", "update", "delete"), "unknown_action").otherwise(faults)
    r = r.withColumns({"fault": known, "nkey": nkey, "bkey": none if bkey is None else bkey})
    r = materialise(r.withColumn("usage", F.lit(0).cast("bigint")) if usage is None else r.join(usage, "record_id", "left"), "requests")
    reqs = r.where("fault IS NULL").select(
        F.lit("req").alias("kind"), F.col("received_at").alias("ts"), F.col("request_id").alias("rid"), "action",
        F.col("record_id").alias("target"), "nkey", "bkey", "usage",
    )
    stored = rows.select(
        F.lit("row").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("rid"),
        none.alias("action"), F.col("id").cast("bigint").alias("target"), "nkey", "bkey", F.lit(0).cast("bigint").alias("usage"),
    )
    found = replay_requests(reqs, stored).withColumnRenamed("rid", "request_id")
    decided = r.join(found, "request_id", "left").withColumns({
        "outcome": F.coalesce("outcome", F.lit("rejected")), "reason": F.coalesce("fault", "reason"),
    })
    return materialise(decided, "decided-requests")


def _decided_categories(catalog_requests: DataFrame, categories: DataFrame, products: DataFrame, last_id: int | None = None) -> DataFrame:
    whole_number = F.col("target_id").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    number = F.trim("target_id").try_cast("decimal(38,10)")
    target = F.when(whole_number & (number.try_cast("bigint") == number), number.try_cast("bigint"))
    r = _request_rows(catalog_requests, "category", max_id(categories if last_id is None else last_id, "category_id"), target).withColumn("name", F.trim(_field("category_name")))
    faults = (
        F.when((F.col("action") != "create") & ~F.coalesce(whole_number, F.lit(False)), "invalid_id")
        .when((F.col("action") != "delete") & (F.coalesce("name", F.lit("")) == ""), "missing_name")
    )
    rows = categories.select(F.col("category_id").alias("id"), name_key("category_name").alias("nkey"), F.lit(None).cast("string").alias("bkey"))
    usage = products.groupBy(F.col("category_id").cast("bigint").alias("record_id")).agg(F.count(F.lit(1)).alias("usage"))
    return _decide(r, rows, faults, name_key("name"), usage=usage)


def _applied(j: DataFrame) -> DataFrame:
    return j.where(F.col("outcome") == "applied")


def _snapshot(existing: DataFrame, j: DataFrame, key: str, fields: dict[str, F.Column], created: dict[str, F.Column], kept_unless_given=()) -> DataFrame:
    """The table after all accepted requests.

    ``fields`` are replaced by the last accepted create or update of a record.  Those ``kept_unless_given`` take
    the last value that any of them gave, else the stored one.  ``created`` fills what a new record has besides.
    """
    order = F.struct("received_at", "request_id")
    given = _applied(j).select("record_id", "received_at", "request_id", "action", *[e.alias(f"_f_{c}") for c, e in fields.items()])
    last = given.groupBy("record_id").agg(
        F.max_by(F.struct("action", *[f"_f_{c}" for c in fields if c not in kept_unless_given]), order).alias("_last"),
        *[F.max_by(f"_f_{c}", F.when(F.col(f"_f_{c}").isNotNull(), order)).alias(f"_f_{c}") for c in kept_unless_given],
    )
    both = existing.join(last.withColumnRenamed("record_id", "_id"), existing[key] == F.col("_id"), "full_outer")
    both = both.where(F.coalesce(F.col("_last.action") != "delete", F.lit(True)))

    def value(c):
        stored = F.col(c)
        if c == key:
            return F.coalesce(stored, "_id")
        if c in kept_unless_given:
            return F.coalesce(f"_f_{c}", stored, created.get(c, F.lit(None)))
        if c in fields:
            return F.when(F.col("_last").isNotNull(), F.col(f"_last._f_{c}")).otherwise(stored)
        return F.when(F.col(key).isNotNull(), stored).otherwise(created.get(c, F.lit(None)))

    return both.select(*[value(c).cast(existing.schema[c].dataType).alias(c) for c in existing.columns])


def apply_category_requests(catalog_requests: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """One row per category request: applied or rejected with a reason, with the new or target id.

    Reasons, first failing: invalid_id (a target that is no number), missing_name, not_found, then duplicate_name or,
    for deletes, in_use.
    """
    return _category_outcomes(_decided_categories(catalog_requests, categories, products))


def _category_outcomes(j: DataFrame) -> DataFrame:
    applied = F.col("outcome") == "applied"
    nameless = ~applied & ((F.col("action") == "create") | F.col("reason").isin("invalid_id", "not_found"))
    return j.select(
        "request_id", "outcome", "reason", F.when(~nameless, F.col("record_id").try_cast("int")).alias("category_id"),
        F.when(applied & (F.col("action") != "delete"), F.col("name")).alias("category_name"),
    )


def category_changes(catalog_requests: DataFrame, categories: DataFrame, products: DataFrame, run_at, last_id: int | None = None) -> dict[str, DataFrame]:
    """Outcomes, the new categories snapshot ('' descriptions stored as NULL) and the rejects."""
    ts = _ts(run_at)
    j = _decided_categories(catalog_requests, categories, products, last_id)
    fields = {"category_name": F.col("name"), "description": F.nullif(F.trim(_field("description")), F.lit("")), "updated_at": ts}
    snap = _snapshot(categories, j, "category_id", fields, {"created_at": ts})
    return {"outcomes": _category_outcomes(j), "categories": snap, "category_rejects": _rejects(j)}


def _ts(run_at):
    run_at = run_at or _dt.datetime.now().replace(microsecond=0)
    return F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz")


def _rejects(j: DataFrame) -> DataFrame:
    return j.where(F.col("outcome") == "rejected").select("request_id", "action", "target", "reason")


def _decided_suppliers(catalog_requests: DataFrame, suppliers: DataFrame, last_id: int | None = None) -> DataFrame:
    r = _request_rows(catalog_requests, "supplier", max_id(suppliers if last_id is None else last_id, "supplier_id")).withColumn("name", F.trim(_field("name")))
    faults = F.when((F.col("action") != "delete") & (F.coalesce("name", F.lit("")) == ""), "missing_name")
    rows = suppliers.select(F.col("supplier_id").alias("id"), name_key("name").alias("nkey"), F.lit(None).cast("string").alias("bkey"))
    return _decide(r, rows, faults, name_key("name"))


SUPPLIER_FIELDS = ("phone", "email", "gstin", "address")


def _optional(field: str) -> F.Column:
    v = _field(field)
    return F.when(v != "", v)


def _known_id() -> F.Column:
    """The target's id, or that of an accepted create."""
    return F.when((F.col("action") != "create") | (F.col("outcome") == "applied"), F.col("record_id"))


def _supplier_outcomes(j: DataFrame) -> DataFrame:
    kept = (F.col("outcome") == "applied") & (F.col("action") != "delete")
    return j.select(
        "request_id", "outcome", "reason", _known_id().alias("supplier_id"),
        F.when(kept, F.col("name")).alias("name"), *[F.when(kept, _optional(f)).alias(f) for f in SUPPLIER_FIELDS],
    )


def apply_supplier_requests(catalog_requests: DataFrame, suppliers: DataFrame) -> DataFrame:
    """One row per supplier request; optional fields '' become NULL; no delete guard.

    Reasons, first failing: missing_name, not_found, duplicate_name.
    """
    return _supplier_outcomes(_decided_suppliers(catalog_requests, suppliers))


def supplier_changes(catalog_requests: DataFrame, suppliers: DataFrame, run_at, last_id: int | None = None) -> dict[str, DataFrame]:
    """Outcomes, the new suppliers snapshot (updates keep created_at) and the rejects."""
    ts = _ts(run_at)
    j = _decided_suppliers(catalog_requests, suppliers, last_id)
    fields = {"name": F.col("name"), **{f: _optional(f) for f in SUPPLIER_FIELDS}}
    snap = _snapshot(suppliers, j, "supplier_id", fields, {"created_at": ts})
    return {"outcomes": _supplier_outcomes(j), "suppliers": snap, "supplier_rejects": _rejects(j)}


PRODUCT_TEXTS = {
    "product_name": 150, "sku": 100, "barcode": 100, "unit": 50, "base_unit": 20, "hsn_code": 20, "schedule_category": 50,
    "manufacturer": 150,
}
# Fields that may be left out but, if given, need a value.
NEVER_NULL = ("base_unit", "unit_per_pack", "min_stock_alert", "is_batch_tracked", "batch_mandatory", "default_batch_allocation")


def _number(name: str) -> F.Column:
    return _field(name).try_cast("decimal(38,18)")


def _product_errors() -> F.Column:
    """Field rule violations of a product body, all of them, as messages."""
    body = F.try_parse_json("body")

    def kind(of, f):
        """Type of a value: NULL if the field is absent, VOID if its value is null."""
        return F.schema_of_variant(F.try_variant_get(of, f"$.{f}", "variant"))

    def broken(f, rule):
        return _field(f).isNotNull() & ~F.coalesce(rule, F.lit(False))

    def whole(f):
        return _number(f).try_cast("int") == _number(f)

    def money(f):
        return F.round(_number(f), 2)

    def complete(salt):
        filled = [(kind(salt, f) == "STRING") & (F.try_variant_get(salt, f"$.{f}", "string") != "") for f in ("salt", "strength")]
        return F.coalesce(filled[0] & filled[1], F.lit(False))

    salts = F.try_variant_get(body, "$.salt_composition", "array<variant>")
    name = _field("product_name")
    unit = _field("unit")
    checks = [
        (F.col("body").isNotNull() & ~F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False)), "body must be a JSON object without repeated keys"),
        (name.isNull() | (name == ""), "product_name is required"),
        (unit.isNull() | (unit == ""), "unit is required"),
        *[(F.length(_field(f)) > most, f"{f} is longer than {most}") for f, most in PRODUCT_TEXTS.items()],
        *[(~kind(body, f).isin("STRING", "VOID"), f"{f} must be text") for f in PRODUCT_TEXTS],
        *[(kind(body, f) == "VOID", f"{f} must not be null") for f in NEVER_NULL],
        (_field("base_unit") == "", "base_unit must not be empty"),
        (broken("tax_percent", money("tax_percent").between(0, 28)), "tax_percent must be 0 to 28"),
        (broken("purchase_price", money("purchase_price") >= 0), "purchase_price must be >= 0"),
        (broken("selling_price", money("selling_price") >= 0), "selling_price must be >= 0"),
        (broken("min_stock_alert", whole("min_stock_alert") & (_number("min_stock_alert") >= 0)), "min_stock_alert must be an integer >= 0"),
        (broken("unit_per_pack", whole("unit_per_pack") & (_number("unit_per_pack") >= 1)), "unit_per_pack must be an integer >= 1"),
        *[(broken(f, _number(f).isin(0, 1)), f"{f} must be 0 or 1") for f in ("is_batch_tracked", "batch_mandatory")],
        (broken("default_batch_allocation", _field("default_batch_allocation").isin("FIFO", "FEFO", "LIFO")), "default_batch_allocation must be FIFO, FEFO or LIFO"),
        (broken("category_id", whole("category_id")), "category_id must be an integer"),
        (broken("salt_composition", F.forall(salts, complete)), "salt_composition must be a list of entries with salt and strength"),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(m)) for c, m in checks]))


def _decided_products(catalog_requests: DataFrame, products: DataFrame, last_id: int | None = None) -> DataFrame:
    r = _request_rows(catalog_requests, "product", max_id(products if last_id is None else last_id, "product_id")).withColumn("name", _field("product_name")).withColumn(
        "errors", _product_errors()
    )
    barcode = F.nullif(_field("barcode"), F.lit(""))
    faults = (
        F.when((F.col("action") == "create") & (F.size("errors") > 0), "invalid_fields")
        .when((F.col("action") != "delete") & (F.coalesce(F.trim("name"), F.lit("")) == ""), "missing_name")
    )
    rows = products.select(F.col("product_id").alias("id"), name_key("product_name").alias("nkey"), F.nullif("barcode", F.lit("")).alias("bkey"))
    return _decide(r, rows, faults, name_key("name"), barcode)


def _product_outcomes(j: DataFrame) -> DataFrame:
    kept = (F.col("outcome") == "applied") & (F.col("action") != "delete")
    return j.select(
        "request_id", "action", "outcome", "reason", _known_id().alias("product_id"),
        F.when(kept, F.col("name")).alias("product_name"),
        F.when(F.col("reason") == "invalid_fields", F.col("errors")).alias("errors"),
    )


def apply_product_requests(catalog_requests: DataFrame, products: DataFrame) -> DataFrame:
    """One row per product request: field rules (all messages kept), unique names and barcodes, existence.

    Updates need only a name (they replace the stored fields), creates must pass every field rule; an
    empty barcode on update keeps the stored one.
    """
    return _product_outcomes(_decided_products(catalog_requests, products))


def _product_fields(ts) -> dict[str, F.Column]:
    """Stored product columns from a request body; omitted fields fall back to their defaults."""
    def num(f, t):
        return _field(f).try_cast(t)

    def whole(f):
        return F.round(_number(f)).try_cast("int")

    return {
        "category_id": whole("category_id"),
        "product_name": F.col("name"),
        "sku": F.nullif(_field("sku"), F.lit("")),
        "pack_unit": _field("unit"),
        "base_unit": F.coalesce(F.nullif(_field("base_unit"), F.lit("")), F.lit("pcs")),
        "unit_per_pack": F.coalesce(whole("unit_per_pack"), F.lit(1)),
        "hsn_code": F.nullif(_field("hsn_code"), F.lit("")),
        "tax_percent": F.round(num("tax_percent", "decimal(10,4)"), 2).try_cast("decimal(4,2)"),
        "purchase_price_pack": F.round(num("purchase_price", "decimal(20,6)"), 2).try_cast("decimal(12,4)"),
        "selling_price_unit": F.round(num("selling_price", "decimal(20,6)"), 2).try_cast("decimal(12,4)"),
        "min_stock_alert": F.coalesce(whole("min_stock_alert"), F.lit(0)),
        "is_batch_tracked": F.coalesce(whole("is_batch_tracked"), F.lit(1)),
        "batch_mandatory": F.coalesce(whole("batch_mandatory"), F.lit(1)),
        "default_batch_allocation": F.coalesce(F.nullif(_field("default_batch_allocation"), F.lit("")), F.lit("FEFO")),
        "schedule_category": F.nullif(_field("schedule_category"), F.lit("")),
        "salt_composition": _field("salt_composition"),
        "updated_at": ts,
    }


def product_changes(catalog_requests: DataFrame, products: DataFrame, run_at, last_id: int | None = None) -> dict[str, DataFrame]:
    """Outcomes, the new products snapshot and the rejects.

    Creates without a barcode get an internal one ('101' + year + id); updates
    replace the stored fields, except that an empty barcode keeps the old one.
    """
    run_at = run_at or _dt.datetime.now().replace(microsecond=0)
    ts = _ts(run_at)
    j = _decided_products(catalog_requests, products, last_id)
    fields = _product_fields(ts) | {"barcode": F.nullif(_field("barcode"), F.lit(""))}
    created = {"created_at": ts, "barcode": internal_barcode(F.col("_id"), F.lit(run_at.year))}
    snap = _snapshot(products, j, "product_id", fields, created, kept_unless_given=("barcode",))
    return {"outcomes": _product_outcomes(j), "products": snap, "product_rejects": _rejects(j)}


def _publish_changes(spark: SparkSession, state: PostedState, parts: dict[str, DataFrame], table: str, key: str) -> DataFrame:
    outcomes = f"{table}_outcomes"
    published = {outcomes if name == "outcomes" else name: rows for name, rows in parts.items()}
    publish_all(published, state.root, writer=table, whole=(table,), ids={table: key}, based_on=state.record)
    return read_published(spark, state.root, outcomes).drop("v")


def _inputs(spark: SparkSession, tables_dir: str, root: str, table: str, key: str):
    """The state in ``root``, requests not yet decided there, the newest snapshot of ``table``, and the highest id it ever held."""
    state = posted_state(spark, tables_dir, root)
    reqs = state.undecided(spark, read_table(spark, tables_dir, "catalog_requests"), "request_id", f"{table}_outcomes")
    return state, reqs, read_table(spark, state, table), highest_id(spark, state, table, key)


def apply_category_requests_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, run_at=None):
    """Apply category requests, publish outcomes, the new snapshot and rejects; return the outcomes.

    With a ``publish_root`` that already holds runs, requests decided before are skipped and the newest
    published snapshot is the starting state.
    """
    root = publish_root or job_folder(spark, "apply_category_requests")
    state, reqs, cats, last = _inputs(spark, tables_dir, root, "categories", "category_id")
    products = read_table(spark, tables_dir, "products")
    return _publish_changes(spark, state, category_changes(reqs, cats, products, run_at, last), "categories", "category_id")


def apply_supplier_requests_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, run_at=None):
    """Apply supplier requests, publish outcomes, the new snapshot and rejects; return the outcomes."""
    root = publish_root or job_folder(spark, "apply_supplier_requests")
    state, reqs, sups, last = _inputs(spark, tables_dir, root, "suppliers", "supplier_id")
    return _publish_changes(spark, state, supplier_changes(reqs, sups, run_at, last), "suppliers", "supplier_id")


def apply_product_requests_job(spark: SparkSession, tables_dir: str, publish_root: str | None = None, run_at=None):
    """Apply product requests, publish outcomes, the new snapshot and rejects; return the outcomes."""
    root = publish_root or job_folder(spark, "apply_product_requests")
    state, reqs, prods, last = _inputs(spark, tables_dir, root, "products", "product_id")
    return _publish_changes(spark, state, product_changes(reqs, prods, run_at, last), "products", "product_id")
