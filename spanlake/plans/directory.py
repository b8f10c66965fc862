"""Directory membership flattening from a directory export.

The export has one row per account with its distinguished name and the
list of group distinguished names it belongs to.  Person accounts expand to
one row per group; a person account with no groups whose own name lies
under the disabled-users unit is filed under its organisational unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.text import dn_components, without_prefix
from spanlake.session import scratch_path
from spanlake.sources.publish import PublishedTable
from spanlake.sources.tables import read_table

# Account type of a normal user account.
NORMAL_ACCOUNT = 805306368
# Account-control bits: the account is disabled; the password never expires.
DISABLED = 2
PASSWORD_NEVER_EXPIRES = 65536
DISABLED_UNIT = "OU=Disabled Users"


def is_person_account(account_type="account_type", flags="account_flags") -> Column:
    return (F.col(account_type) == NORMAL_ACCOUNT) & (F.col(flags).bitwiseAND(PASSWORD_NEVER_EXPIRES) == 0)


def person_accounts(users: DataFrame) -> DataFrame:
    return users.filter(is_person_account()).select("account_name", "account_type", "account_flags", "dn")


def dn_component_rows(users: DataFrame) -> DataFrame:
    """One row per account and distinguished-name component, with the value less its prefix."""
    return users.select("account_name", F.posexplode(dn_components("dn")).alias("position", "component")).select(
        "account_name", "position", "component", without_prefix("component").alias("value"))


def directory_memberships(users: DataFrame) -> DataFrame:
    """(account_name, group_name) per person account and group, in list order, no dedup."""
    people = users.filter(is_person_account() & F.col("account_name").isNotNull() & (F.col("account_name") != ""))
    has_groups = F.coalesce(F.size("member_of") > 0, F.lit(False))
    grouped = (people.filter(has_groups)
               .select("account_name", F.posexplode("member_of").alias("_pos", "_group"))
               .select("account_name", without_prefix(F.get(dn_components(F.col("_group")), 0)).alias("group_name")))
    disabled = (people.filter(~has_groups & F.col("dn").contains(DISABLED_UNIT))
                .select("account_name", without_prefix(F.get(dn_components("dn"), 1)).alias("group_name")))
    return grouped.unionByName(disabled)


def access_review(users: DataFrame) -> DataFrame:
    """Every account's groups, with the number of accounts in its unit and how many of these are in the group too.

    A unit is where an account's distinguished name places it.  Both numbers are counted before they are joined back, so a unit or group
    that nearly everyone belongs to is never gathered.
    """
    people = users.filter(is_person_account())
    groups = F.array_distinct(F.transform(F.coalesce("member_of", F.array().cast("array<string>")), lambda g: F.lower(g)))
    people = people.select("account_name", F.lower(F.regexp_extract("dn", r"(?s)^.*?(?<!\\),(.*)$", 1)).alias("unit"),
                           (F.col("account_flags").bitwiseAND(DISABLED) != 0).alias("disabled"), groups.alias("_groups"))
    held = people.select("account_name", "unit", F.explode("_groups").alias("group_dn"), "disabled").filter("group_dn <> ''")
    size = people.groupBy("unit").agg(F.count("*").alias("unit_accounts"))
    holders = held.groupBy("unit", "group_dn").agg(F.count("*").alias("unit_holders"))
    return held.join(holders.join(size, "unit"), ["unit", "group_dn"]).select(
        "account_name", "unit", "group_dn", "disabled", "unit_accounts", "unit_holders")


def access_review_job(spark: SparkSession, folder: str) -> DataFrame:
    return access_review(read_table(spark, folder, "directory_users"))


def replace_directory_rows(spark: SparkSession, users: DataFrame, target: str) -> int:
    """Full refresh of the membership table: the new rows are staged from the export, then
    published in one switch; readers see the old or the new full set."""
    return PublishedTable(spark, target).replace(directory_memberships(users))


def person_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_accounts(read_table(spark, folder, "directory_users"))


def dn_component_job(spark: SparkSession, folder: str) -> DataFrame:
    return dn_component_rows(read_table(spark, folder, "directory_users"))


def directory_memberships_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a membership table below the checkpoint folder and return its rows."""
    target = scratch_path(spark, "directory-memberships")
    replace_directory_rows(spark, read_table(spark, folder, "directory_users"), target)
    return PublishedTable(spark, target).read()
