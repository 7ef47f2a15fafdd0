"""Tests for account matching. All names, contacts and addresses are synthetic."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.building import table
from tests.comparing import collect_sorted, run_sql
from tillhouse.identity.clusters import cluster_by_contact
from tillhouse.identity.matching import match_accounts
from tillhouse.identity.queries import customer_fuzzy_matching


def make_crm_record(key, name, email=None, phone=None, created="2020-01-01"):
    first, _, last = name.partition(" ")
    return {
        "cust_key": key,
        "cust_firstname": first,
        "cust_lastname": last,
        "cust_email": email,
        "cust_phone": phone,
        "cust_create_date": created,
    }


def make_address(key, street):
    return {
        "cust_key": key,
        "street_address": street,
        "postal_code": "A1",
        "city": "Northwick",
    }


RECORDS = [
    make_crm_record("TYPO1", "Zoë Marsh", "zoe@mail.example", "555-0101"),
    make_crm_record("TYPO2", "ZOE MRASH", "none", "(555) 0101", created="2023-01-01"),
    make_crm_record("PROVIDER1", "Ida Quill", "iq77@mail.example"),
    make_crm_record(
        "PROVIDER1", "Ida Quill", "changed@mail.example", created="2022-01-01"
    ),
    make_crm_record("PROVIDER2", "Ida Quil", "IQ77@post.example"),
    make_crm_record("HOME1", "Ben Reed"),
    make_crm_record("HOME2", "Ben Reeed"),
    make_crm_record("MOVED", "Benn Reeed"),
    make_crm_record("MAIDEN", "Eva Stone", None, "555-0103"),
    make_crm_record("MARRIED", "Eva Brook-Stone", None, "555-0103"),
    make_crm_record("SWAPPED", "Stone Eva", None, "555-0103"),
    make_crm_record("SPOUSE", "Max Marsh", None, "555-0101"),
    make_crm_record("FATHER", "Mario Rossi", "mario@mail.example", "555-0104"),
    make_crm_record("DAUGHTER", "Maria Rossi", "maria@mail.example", "555-0104"),
    make_crm_record("NAMESAKE1", "Ann Lake", "ann.lake@mail.example"),
    make_crm_record("NAMESAKE2", "Ann Lake", "ann.lake@post.example"),
    make_crm_record("NAMELESS1", "", None, "555-0101"),
    make_crm_record("NAMELESS2", "", None, "555-0101"),
    make_crm_record(None, "Zoe Marsh", "zoe@mail.example"),
]
BIRTHDATES = [
    *({"cust_key": key, "birthdate": "1980-05-05"} for key in ("HOME2", "MOVED")),
    *(
        {"cust_key": key, "birthdate": "1900-01-01"}
        for key in ("NAMESAKE1", "NAMESAKE2")
    ),
]
ADDRESSES = [
    make_address("HOME1", "1 Mill Lane"),
    make_address("HOME2", "1 MILL LANE."),
    make_address("MOVED", "2 Quay Road"),
    make_address("NAMESAKE1", "3 Elm Row"),
    make_address("NAMESAKE2", "4 Oak Way"),
]


@pytest.fixture(scope="module")
def matches(spark):
    erp_dfs = table(spark, "erp_cust_info", BIRTHDATES), table(
        spark, "erp_locations", ADDRESSES
    )
    matches_df = match_accounts(table(spark, "crm_cust_info", RECORDS * 2), *erp_dfs)
    return {row.cust_key: row for row in matches_df.collect()}


def test_matches_on_similar_name_and_one_shared_attribute(matches):
    merged = [match for match in matches.values() if not match.is_survivor]
    assert {
        match.cust_key: (match.survivor_key, match.matched_on) for match in merged
    } == {
        "TYPO1": ("TYPO2", "phone"),
        "PROVIDER2": ("PROVIDER1", "mailbox"),
        "HOME1": ("MOVED", "address,birth"),
        "HOME2": ("MOVED", "address,birth"),
        "MAIDEN": ("SWAPPED", "phone"),
        "MARRIED": ("SWAPPED", "phone"),
    }


def test_relatives_namesakes_and_unnamed_accounts_are_not_merged(matches):
    unmatched_keys = {key for key, match in matches.items() if match.accounts == 1}
    relatives = {"SPOUSE", "FATHER", "DAUGHTER"}
    assert unmatched_keys == {
        *relatives,
        "NAMESAKE1",
        "NAMESAKE2",
        "NAMELESS1",
        "NAMELESS2",
    }


def test_survivor_takes_latest_valid_value_of_each_attribute(matches):
    match = matches["TYPO1"]
    assert (match.first_name, match.email, match.phone) == (
        "ZOE",
        "zoe@mail.example",
        "5550101",
    )


def test_signature_matching_agrees_with_pairwise_comparison(spark):
    rng = Random(19)
    first_names = ["anna", "ana", "nana", "otto", "oto"]
    last_names = ["reed", "reid", "rede", "marsh", "marsh-reed", "otto"]
    phones = [None, *(f"55501{number:02}" for number in range(25))]
    keys = [f"K{number:03}" for number in range(120)]
    samples = [
        tuple(map(rng.choice, (keys, first_names, last_names, phones)))
        for _ in range(150)
    ]

    def get_name_variants(first, last):
        surname = last.replace("-", "")
        deletions = [surname[:i] + surname[i + 1 :] for i in range(len(surname) + 1)]
        return {
            (surname, first),
            *((first, variant) for variant in [*deletions, *last.split("-")]),
        }

    clusters = {key: {key} for key, *_ in samples}
    for (key_a, *name_a, phone_a), (key_b, *name_b, phone_b) in combinations(
        samples, 2
    ):
        if (
            phone_a
            and phone_a == phone_b
            and get_name_variants(*name_a) & get_name_variants(*name_b)
        ):
            merged = clusters[key_a] | clusters[key_b]
            clusters |= dict.fromkeys(merged, merged)

    records = [
        make_crm_record(key, f"{first} {last}", phone=phone)
        for key, first, last, phone in samples
    ]
    erp_dfs = table(spark, "erp_cust_info"), table(spark, "erp_locations")
    matches_df = match_accounts(table(spark, "crm_cust_info", records), *erp_dfs)
    assert {len(cluster) for cluster in clusters.values()} > {1, 2, 3}
    survivors = dict(collect_sorted(matches_df.select("cust_key", "survivor_key")))
    assert survivors == {key: max(cluster) for key, cluster in clusters.items()}


def test_every_account_maps_to_one_survivor(spark, awkward_dir):
    accounts = customer_fuzzy_matching(spark, awkward_dir).collect()
    keys = run_sql(awkward_dir, "SELECT cust_key FROM silver_dim_customer")
    assert sorted((account.cust_key,) for account in accounts) == sorted(keys)
    survivors = {
        account.cust_key: account.accounts
        for account in accounts
        if account.is_survivor
    }
    assert Counter(account.survivor_key for account in accounts) == survivors


def test_contact_clusters_link_transitively_through_superseded_records(spark):
    records = [
        make_crm_record("C", "", "one@mail.example"),
        make_crm_record("B", "", " ONE@mail.example", created="2019-01-01"),
        make_crm_record("B", "", "none", "555-0102"),
        make_crm_record("A", "", None, "5550102"),
        make_crm_record("D", "", "none", "123"),
    ]
    clusters_df = cluster_by_contact(table(spark, "crm_cust_info", records))
    assert collect_sorted(clusters_df) == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
        ("D", "D", 1),
    ]
