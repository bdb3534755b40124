"""Title normalisation, amount parsing, name splitting and cell recoding."""

from rakbuku.plans import names
from tests.fixtures import make_tables


def test_name_split(spark):
    acc = [{"customer_id": "C1", "area_id": "a", "member_id": " M1 ", "customer_name": "  budi   santoso (Budi) ",
            "cust_group": "R"},
           {"customer_id": "C0", "area_id": "b", "member_id": "M2", "customer_name": "PT. Maju & Co.", "cust_group": "R"},
           {"customer_id": "C2", "area_id": "a", "member_id": "M3", "customer_name": "ana", "cust_group": "R"},
           {"customer_id": "C3", "area_id": "a", "member_id": "", "customer_name": "Nobody", "cust_group": "R"}]
    t = make_tables(spark, member_accounts=acc)
    rows = {r["member_id"]: r for r in names.name_table(t).collect()}
    assert set(rows) == {"M1", "M2", "M3"}
    m1 = rows["M1"]
    assert (m1["name_clean"], m1["first_name"], m1["second_name"], m1["last_name"], m1["valid"]) == \
        ("Budi Santoso", "Budi", "Santoso", "Santoso", True)
    assert rows["M2"]["valid"] is False
    assert rows["M3"]["last_name"] is None and rows["M3"]["first_name"] == "Ana"
