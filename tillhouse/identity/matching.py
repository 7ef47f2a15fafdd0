"""Fuzzy matching of duplicate accounts, tolerating misspelt names and changed contact details.

A name or contact detail alone is not enough: different people share names, and households share a
phone. Two accounts match if any of their current or historical records have the same name (allowing
for one typo, swapped first and last names, or half of a double-barrelled surname) and also share
one of these match keys:

- email: the full address;
- mailbox: the part before the "@", if it contains a digit and so is more specific than a name
  (catches a change of provider);
- phone: the digits of the number;
- address: street and postal code;
- birth: birthdate and city.

Relatives share a phone and address and may have similar names, such as Mario and Maria. For these
two match keys, first names must therefore be equal and a typo is only allowed in the surname.

There is no pairwise record comparison. Each record is expanded into signatures, each combining a
match key with a name variant, and accounts that share a signature are linked.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    max_by,
    nullif,
    struct,
    substring_index,
    transform,
    when,
)

from tillhouse.functions import text
from tillhouse.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from tillhouse.operators.latest import unique_value_or_null, has_conflicting_values
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.star import standardize_customer_records, dim_customer
from tillhouse.sources.scratch import materialize

# Sentinel value that the ERP uses for an unknown birthdate.
PLACEHOLDER_BIRTHDATE = date(1900, 1, 1)

SURVIVORSHIP_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "birthdate",
    "province",
)

_HOUSEHOLD_MATCH_KEYS = ("phone", "address")
_NAME_COLUMNS = ("first_name", "last_name")


def match_accounts(
    crm_records: DataFrame, birthdates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each account with the proposed golden record for the person it belongs to.

    `survivor_key` is the person's most recently changed account, `accounts` is their account count,
    and `matched_on` lists the match key types that linked the accounts. Each attribute takes the
    latest valid value across those accounts. An unmatched account is its own survivor.
    """
    signatures = _build_signatures(
        _extract_match_keys(
            standardize_customer_records(crm_records), birthdates, locations
        )
    )
    raw_edges = build_edges_by_shared_value(
        signatures, "cust_key", "signature", ["kind"]
    )
    edges = materialize(raw_edges.distinct())
    components = connected_components(edges.drop("kind"))
    match_types = (
        lookup_join(edges.drop("root"), components, "node", ["kind"])
        .groupBy(col("root").alias("person"))
        .agg(array_join(array_sort(collect_set("kind")), ",").alias("matched_on"))
    )

    customers = dim_customer(crm_records, birthdates, locations)
    clustered = customers.join(components, col("cust_key") == col("node"), "left")
    person_key = coalesce("root", "cust_key").alias("person")
    accounts = materialize(
        clustered.select(person_key, "cust_key", "created_date", *SURVIVORSHIP_COLUMNS)
    )
    golden_records = _build_golden_records(accounts).join(match_types, "person", "left")
    return lookup_join(
        accounts.select("cust_key", "person"), golden_records, "person", ["cust_key"]
    ).select(
        "cust_key",
        "survivor_key",
        (col("cust_key") == col("survivor_key")).alias("is_survivor"),
        "accounts",
        "matched_on",
        *SURVIVORSHIP_COLUMNS,
    )


def _extract_match_keys(
    records: DataFrame, birthdates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return one row per named record and match key: cust_key, both names, `kind` and `clue`."""
    key = text.clean_code("cust_key").alias("cust_key")
    customer_birthdates = birthdates.groupBy(key).agg(
        unique_value_or_null(_valid_birthdate()).alias("birthdate")
    )
    addresses = locations.select(
        key,
        text.bare_letters(concat("street_address", "postal_code")).alias("address"),
        text.bare_letters("city").alias("city"),
    )
    customer_addresses = addresses.groupBy("cust_key").agg(
        *(unique_value_or_null(c).alias(c) for c in ("address", "city"))
    )

    email = text.usable_email("email")
    mailbox = substring_index(email, "@", 1)
    match_keys = {
        "email": email,
        "mailbox": when(mailbox.rlike("[0-9]"), mailbox),
        "phone": text.usable_phone("phone"),
        "address": col("address"),
        "birth": concat(col("birthdate").cast("string"), "city"),
    }
    named_records = records.filter(
        text.full_name(*_NAME_COLUMNS).rlike(r"[\p{L}\p{N}]")
    )
    enriched = named_records.join(customer_birthdates, "cust_key", "left").join(
        customer_addresses, "cust_key", "left"
    )
    prefixed_keys = [
        concat(lit(f"{kind}:"), value).alias(kind) for kind, value in match_keys.items()
    ]
    wide = enriched.select("cust_key", *_NAME_COLUMNS, *prefixed_keys)
    return wide.unpivot(
        ["cust_key", *_NAME_COLUMNS], list(match_keys), "kind", "clue"
    ).dropna(subset="clue")


def _build_signatures(match_keys: DataFrame) -> DataFrame:
    """Build signatures, generating name variants only for the few match keys that accounts share."""
    match_keys = materialize(match_keys)
    shared_flags = match_keys.groupBy("clue").agg(
        has_conflicting_values("cust_key").alias("shared")
    )
    candidates = lookup_join(
        match_keys, shared_flags.filter("shared"), "clue", ["cust_key"], "left_semi"
    )
    first, last = _NAME_COLUMNS
    names = {
        "name": _normalise_name("", first, last),
        "given": _normalise_name("", first),
    }
    surname_variants = text.one_letter_less("surname")
    household_variants = transform(
        surname_variants, lambda surname: concat_ws("+", "given", surname)
    )
    variants = when(
        col("kind").isin(*_HOUSEHOLD_MATCH_KEYS),
        _add_name_variants(household_variants, "+"),
    ).otherwise(_add_name_variants(text.one_letter_less("name"), ""))
    exploded = (
        candidates.distinct()
        .withColumns({**names, "surname": _normalise_name("", last)})
        .withColumn("variant", explode(variants))
    )
    signature = concat_ws(" ", "variant", "clue").alias("signature")
    return materialize(exploded.select("cust_key", "kind", signature))


def _add_name_variants(typo_variants: Column, separator: str) -> Column:
    """Add variants for swapped names and each half of the surname, joined by `separator`."""
    first, last = _NAME_COLUMNS
    name_pairs = [
        (last, first),
        *((first, substring_index(last, "-", index)) for index in (1, -1)),
    ]
    extra_variants = array(*(_normalise_name(separator, *pair) for pair in name_pairs))
    return array_compact(array_union(coalesce(typo_variants, array()), extra_variants))


def _normalise_name(separator: str, *names: Column | str) -> Column:
    return nullif(concat_ws(separator, *map(text.bare_letters, names)), lit(""))


def _build_golden_records(accounts: DataFrame) -> DataFrame:
    cleaned_columns = {
        "first_name": nullif("first_name", lit("")),
        "last_name": nullif("last_name", lit("")),
        "email": text.usable_email("email"),
        "phone": text.usable_phone("phone"),
        "birthdate": _valid_birthdate(),
        "province": col("province"),
    }

    def latest_non_null(value: Column) -> Column:
        return max_by(
            value, when(value.isNotNull(), struct("created_date", "cust_key"))
        )

    return (
        accounts.withColumns(cleaned_columns)
        .groupBy("person")
        .agg(
            latest_non_null(col("cust_key")).alias("survivor_key"),
            count("*").alias("accounts"),
            *(latest_non_null(col(column)).alias(column) for column in cleaned_columns),
        )
    )


def _valid_birthdate() -> Column:
    return nullif("birthdate", lit(PLACEHOLDER_BIRTHDATE))
