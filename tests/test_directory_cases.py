"""Directory export rows made up for the tests."""

from __future__ import annotations

from spanlake.plans import directory

USERS = "account_name string, display_name string, account_type bigint, account_flags bigint, dn string, member_of array<string>"


def test_memberships(spark):
    users = spark.createDataFrame([
        ("ann", "Ann", 805306368, 512, "CN=Ann,OU=Staff,DC=x", ["CN=Ops,OU=G", "CN=Dev,OU=G", "CN=Ops,OU=G"]),
        ("bob", "Bob", 805306368, 66048, "CN=Bob,OU=Staff,DC=x", ["CN=Ops,OU=G"]),
        ("cy", "Cy", 805306368, 514, "CN=Cy,OU=Disabled Users,DC=x", None),
        ("di", "Di", 805306368, 512, "CN=Di,OU=Old,OU=Disabled Users,DC=x", []),
        ("ed", "Ed", 805306368, 512, "CN=Ed,OU=disabled users,DC=x", []),
        ("svc", "Svc", 805306369, 0, "CN=Svc,OU=Machines,DC=x", ["CN=Ops,OU=G"]),
        ("", "Empty", 805306368, 0, "CN=E,OU=Staff,DC=x", ["CN=Ops,OU=G"]),
        ("fay", "Fay", 805306368, 0, "CN=Fay,OU=Staff,DC=x", ["CN=Smith\\, Jones,OU=G"]),
    ], USERS)
    got = sorted((r.account_name, r.group_name) for r in directory.directory_memberships(users).collect())
    assert got == [("ann", "Dev"), ("ann", "Ops"), ("ann", "Ops"), ("cy", "Disabled Users"), ("di", "Old"),
                   ("fay", "Smith\\, Jones")]


def test_dn_components_keep_escapes(spark):
    users = spark.createDataFrame([("fay", None, 805306368, 0, "CN=Smith\\, Jones,OU=G,,DC=x", None)], USERS)
    got = [(r.position, r.component, r.value) for r in directory.dn_component_rows(users).orderBy("position").collect()]
    assert got == [(0, "CN=Smith\\, Jones", "Smith\\, Jones"), (1, "OU=G", "G"), (2, "", ""), (3, "DC=x", "x")]
