"""Upsert laws and identity clusters against brute force."""

import datetime as dt
import json

from ledgerlake.operators import identity, upserts

SCHEMA = ("customer_id string, full_name string, email string, city string, signup_date string, "
          "tier string, raw_record string, src_path string, landed_at timestamp_ntz")


def _rows(spark, recs):
    out = []
    for cid, name, email, phone, day in recs:
        raw = {"customer_id": cid, "full_name": name, "email": email, "city": "oslo", "tier": "gold"}
        if phone is not None:
            raw["phone"] = phone
        out.append((cid, name, email, "oslo", None, "gold", json.dumps(raw), f"f{day}",
                    dt.datetime(2024, 1, day)))
    return spark.createDataFrame(out, SCHEMA)


# Made-up customer records for the test: invented names, e-mails and phones.
RECORDS = [
    ("C1", "ann", "a@x.test", None, 1), ("C2", "bob", "A@X.TEST ", None, 2),
    ("C3", "cy", "c@x.test", "+1 555", 2), ("C4", "di", None, "+1555", 3),
    ("C5", "ed", "not-an-email", None, 3), ("C1", "ann b", "a@x.test", None, 4),
    ("C6", "fay", "c@x.test", None, 5), (None, "nobody", "a@x.test", None, 5),
]


def test_file_by_file_merge_equals_one_pass(spark):
    rows = _rows(spark, RECORDS)
    one_pass = upserts.customer_latest_profile(rows).collect()
    state = None
    for day in sorted({r[4] for r in RECORDS}):
        part = upserts.customer_state(rows.where(f"src_path = 'f{day}'"))
        state = part if state is None else upserts.merge_customer_state(state, part)
    state = upserts.merge_customer_state(state, upserts.customer_state(rows.where("src_path = 'f4'")))
    merged = upserts.latest_profiles(state, upserts.customer_versions(rows)).collect()
    assert sorted(one_pass) == sorted(merged)
    latest = {r.customer_id: r for r in one_pass}
    assert latest["C1"].full_name == "Ann B" and latest["C1"].versions == 2


def test_history_current_row_equals_latest(spark):
    rows = _rows(spark, RECORDS)
    hist = upserts.customer_profile_history(rows).where("is_current").collect()
    latest = {r.customer_id: r.full_name for r in upserts.customer_latest_profile(rows).collect()}
    assert {r.customer_id: r.full_name for r in hist} == latest


def _brute_components(recs):
    keys = {}
    for cid, _, email, phone, _ in recs:
        if cid is None:
            continue
        keys.setdefault(cid, set())
        e = (email or "").strip().lower()
        if "@" in e:
            keys[cid].add("e" + e)
        p = "".join((phone or "").split())
        if p:
            keys[cid].add("p" + p)
    parent = {c: c for c in keys}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    ids = sorted(keys)
    for a in ids:
        for b in ids:
            if keys[a] & keys[b]:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    return {c: find(c) for c in ids}


def test_identity_clusters_match_brute_force(spark):
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in identity.customer_identity_clusters(_rows(spark, RECORDS)).collect()}
    want = _brute_components(RECORDS)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {c: (root, sizes[root]) for c, root in want.items()}


PRODUCT_SCHEMA = ("product_id string, product_name string, category string, cost_price string, "
                  "sell_price string, stock_qty string, supplier string, is_active string, "
                  "src_path string, landed_at timestamp_ntz")


def test_product_merges_are_idempotent_and_equal_one_pass(spark):
    # Made-up workbook rows: P1 changes price in a later workbook, one row repeats.
    rows = [("P1", "Lamp", "Home", "5", "9", "3", "S", "Yes", "w1", dt.datetime(2024, 1, 1)),
            ("P1", "Lamp", "Home", "5", "9", "3", "S", "Yes", "w1", dt.datetime(2024, 1, 1)),
            ("P2", "Desk", "Home", "50", "0", "", "S", "No", "w1", dt.datetime(2024, 1, 1)),
            ("P1", "Lamp", "Home", "6", "12", "4", "S", "Yes", "w2", dt.datetime(2024, 2, 1)),
            (" ", "Nothing", "Home", "1", "2", "3", "S", "Yes", "w2", dt.datetime(2024, 2, 1)),
            ("P3", "NULL", "Home", "1", "2", "3", "S", "Yes", "w2", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, PRODUCT_SCHEMA)
    one_pass = sorted(upserts.product_latest_catalog(df).collect())
    state = upserts.product_file_state(df.where("src_path = 'w1'"))
    for wb in ("w2", "w1", "w2"):
        state = upserts.merge_product_state(state, upserts.product_file_state(df.where(f"src_path = '{wb}'")))
    assert sorted(upserts.latest_catalog(state).collect()) == one_pass
    got = {r.product_id: (r.sell_price, r.rows_seen, r.margin_pct) for r in one_pass}
    assert got == {"P1": (12.0, 3, 50.0), "P2": (0.0, 1, None)}


def test_history_merge_of_late_and_repeated_files_equals_one_pass(spark):
    rows = _rows(spark, RECORDS)
    one_pass = sorted(upserts.customer_profile_history(rows).collect())
    days = sorted({r[4] for r in RECORDS})
    landings = upserts.customer_landings(rows.where(f"src_path = 'f{days[-1]}'"))
    for day in [*days, days[0]]:
        landings = upserts.merge_landings(landings, upserts.customer_landings(rows.where(f"src_path = 'f{day}'")))
    assert sorted(upserts.history_of(landings).collect()) == one_pass


def test_stored_upserts_file_by_file(spark):
    from ledgerlake.plans import upsert_store
    from ledgerlake.plans.store import Store, fresh_folder
    rows = _rows(spark, RECORDS)
    store = Store(spark, fresh_folder(spark, "test-upserts"))
    days = sorted({r[4] for r in RECORDS})
    for day in days:
        part = rows.where(f"src_path = 'f{day}'")
        upsert_store.upsert_customer_profiles(store, part)
        history = upsert_store.append_profile_history(store, part)
    # Offering the last file again changes nothing.
    current = upsert_store.upsert_customer_profiles(store, rows.where(f"src_path = 'f{days[-1]}'"))
    want = upserts.customer_latest_profile(rows).drop("raw_record")
    assert sorted(current.collect()) == sorted(want.collect())
    assert sorted(history.collect()) == sorted(upserts.customer_profile_history(rows).collect())
    assert upsert_store.VersionedTable(store, "customer_state").latest_version() == len(days) + 1
