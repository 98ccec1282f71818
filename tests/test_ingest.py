"""Landing folders of real CSV and JSON-lines files: parsing, lineage, incremental restarts."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from strata.plans import ingestion
from strata.plans.layout import Layout
from strata.retail.feeds import FEEDS, export_source, folder_source
from strata.sources.landing import read_landed, unpack_landings
from strata.streaming.streams import await_all, start_batches

# A made-up catalog file for the test: quoted commas, doubled quotes, a quoted line break,
# an unparsable number and a missing key.
PRODUCTS_CSV = (
    "product_id,sku,name,category,weight_kg,price_usd\n"
    'p1,CAT-000001-A,"  Tent, 2-person  ",camping,2.5,199.0\n'
    'p2,,"Stove ""Mini""",cooking,0.4,\n'
    'p3,cat-000003-b,"Multi\nline",CAMPING,heavy,10\n'
    ",CAT-000004-C,Lamp,,1,5\n"
)


def write(path: str, text: str, mtime: int) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def test_csv_is_read_by_position_with_fixed_schema(spark, scratch):
    write(f"{scratch}/products/2026-08-01/catalog-000.csv", PRODUCTS_CSV, 1_780_000_000)
    source = folder_source(scratch, FEEDS["products"], multiline=True)
    df = read_landed(spark, source, FEEDS["products"].schema)
    rows = {r.sku: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["CAT-000001-A"].name == "  Tent, 2-person  "
    assert rows[None].name == 'Stove "Mini"' and rows[None].price_usd is None
    assert rows["cat-000003-b"].name == "Multi\nline" and rows["cat-000003-b"].weight_kg is None
    assert rows["CAT-000004-C"].product_id is None
    assert {r._source_file for r in rows.values()} == {"products/2026-08-01/catalog-000.csv"}
    assert {int(r._landed_at.timestamp()) for r in rows.values()} == {1_780_000_000}


def test_malformed_json_line_becomes_nulls_and_is_quarantined(spark, scratch):
    # Made-up click events; the last line is deliberately broken JSON.
    events = [
        {"event_id": "e1", "event_type": "purchase", "event_timestamp": "2026-08-01T10:00:00", "order_id": "o1"},
        {"event_id": "e2", "event_type": None, "event_timestamp": "2026-08-01T10:00:00"},
    ]
    text = "\n".join(json.dumps(e) for e in events) + "\n{not json\n"
    write(f"{scratch}/web_events/2026-08-01/events-00.json", text, 1_780_000_000)
    layout = Layout(f"{scratch}/lake")
    ingestion.run(spark, {"clickstream": folder_source(scratch, FEEDS["clickstream"])}, layout)
    flagged = {r.event_id: r.is_quarantined for r in ingestion.flagged_table(spark, layout, "clickstream").collect()}
    assert flagged == {"e1": False, "e2": True, None: True}


def test_cdc_envelope_keeps_images_nested(spark, scratch):
    # A made-up customer for the test.
    row = {"customer_id": "c1", "email": "a@example.com", "loyalty_tier": "gold", "is_active": True}
    lines = [
        {"op": "c", "ts_ms": 1000, "before": None, "after": row},
        {"op": "d", "ts_ms": 2000, "before": row, "after": None},
    ]
    write(f"{scratch}/customer_changes/2026-08-01/cdc-0.json", "\n".join(map(json.dumps, lines)), 1_780_000_000)
    feed = FEEDS["customers_cdc"]
    got = {r.op: r for r in read_landed(spark, folder_source(scratch, feed), feed.schema).collect()}
    assert got["c"].before is None and got["c"].after.email == "a@example.com"
    assert got["d"].after is None and got["d"].before.loyalty_tier == "gold"
    assert got["c"].after.first_name is None


def test_rerun_reads_only_new_files(spark, scratch):
    sources = {"products": folder_source(scratch, FEEDS["products"], max_files_per_trigger=1, multiline=True)}
    layout = Layout(f"{scratch}/lake")
    write(f"{scratch}/products/2026-08-01/catalog-000.csv", PRODUCTS_CSV, 1_780_000_000)
    ingestion.run(spark, sources, layout)
    assert ingestion.row_counts(spark, layout, ["products"]) == {"bronze_products": 4}
    ingestion.run(spark, sources, layout)
    assert ingestion.row_counts(spark, layout, ["products"]) == {"bronze_products": 4}
    delta = "product_id,sku,name,category,weight_kg,price_usd\np1,CAT-000001-A,Tent,camping,2.5,149.0\n"
    write(f"{scratch}/products/2026-08-08/delta-001.csv", delta, 1_780_600_000)
    ingestion.run(spark, sources, layout)
    assert ingestion.row_counts(spark, layout, ["products"]) == {"bronze_products": 5}
    summary = {r.dataset: tuple(r)[1:] for r in ingestion.summary(spark, layout, ["products"]).collect()}
    assert summary == {"bronze_products": (5, 3, 2)}


def test_audit_counts_an_unreadable_source_as_zero(spark, data_dir, scratch):
    from strata.retail import feeds
    from strata.retail.queries import landing_audit

    src = f"{data_dir}/sf0.001"
    for name in ("products", "order_headers"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    got = {r.source: (r.format, r.row_count) for r in landing_audit(spark, scratch).collect()}
    assert set(got) == set(feeds.AUDIT_ORDER)
    assert got["products"][1] == spark.read.parquet(f"{src}/products.parquet").count()
    assert got["clickstream"] == ("json", 0)
    assert got["customers_cdc"] == ("json", 0)


def test_audit_counts_a_damaged_source_as_zero(spark, data_dir, scratch, caplog):
    from strata.retail.queries import landing_audit

    src = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{src}/products.parquet").write.parquet(f"{scratch}/products.parquet")
    # A made-up damaged file that landed next to the good ones.
    with open(f"{scratch}/products.parquet/part-99999-damaged.parquet", "wb") as fh:
        fh.write(b"PAR1 not really parquet")
    spark.read.parquet(f"{src}/order_lines.parquet").write.parquet(f"{scratch}/order_lines.parquet")
    got = {r.source: r.row_count for r in landing_audit(spark, scratch).collect()}
    assert got["products"] == 0 and got["order_items"] > 0
    assert "products" in caplog.text


def test_csv_tells_empty_text_from_null(spark, scratch):
    text = "product_id,sku,name,category,weight_kg,price_usd\np1,\"\",,x,\"\",1\n"
    write(f"{scratch}/products/d/one.csv", text, 1_780_000_000)
    row = read_landed(spark, folder_source(scratch, FEEDS["products"]), FEEDS["products"].schema).first()
    assert (row.sku, row.name, row.weight_kg, row.price_usd) == ("", None, None, 1.0)


def test_csv_lines_are_split_across_tasks_by_default(spark, scratch):
    header = "product_id,sku,name,category,weight_kg,price_usd\n"
    body = "".join(f"p{i},S{i},n{i},c,1.0,2.0\n" for i in range(20000))
    write(f"{scratch}/products/d/big.csv", header + body, 1_780_000_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_landed(spark, folder_source(scratch, FEEDS["products"]), FEEDS["products"].schema)
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_unpacked_landings_are_admitted_one_by_one_in_order(spark, data_dir, scratch):
    feed = FEEDS["products"]
    source = unpack_landings(spark, export_source(f"{data_dir}/sf0.001", feed), feed.schema, f"{scratch}/landing")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/products.parquet")
    landed = rows.groupBy("file_name").agg(F.min("landed_at").alias("at")).orderBy("at", "file_name")
    seen = []

    def note(batch, batch_id):
        seen.append([r[0] for r in batch.select("_source_file").distinct().collect()])

    for _ in range(2):  # a restart admits nothing twice
        await_all([start_batches(read_landed(spark, source, feed.schema, stream=True), note, f"{scratch}/checkpoint")])
    assert seen == [[r.file_name] for r in landed.collect()]
    assert read_landed(spark, source, feed.schema).count() == rows.count()
