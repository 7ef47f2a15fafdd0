from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.building import sales, table
from tillhouse.functions import bands, money, text

AS_OF = date(2024, 10, 1)


def evaluate(spark, source, column, values, expression):
    """Evaluate an expression on a source column and map each input value to its result."""
    df = table(spark, source, ({column: value} for value in values))
    return dict(zip(values, (result for (result,) in df.select(expression).collect())))


def evaluate_on_text(spark, function, values):
    return evaluate(spark, "erp_cust_info", "cust_key", values, function("cust_key"))


def evaluate_on_dates(spark, function, values, as_of=AS_OF):
    return evaluate(
        spark, "erp_cust_info", "birthdate", values, function("birthdate", as_of)
    )


def test_clean_code_only_trims_spaces_and_uppercases(spark):
    expected = {
        " ab c ": "AB C",
        "é1": "É1",
        "a\t": "A\t",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate_on_text(spark, text.clean_code, expected) == expected


def test_gender_codes(spark):
    expected = {"M": "Male", " male ": "Male", "f": "Female", "FEMALE": "Female"}
    expected |= {"Man": "Unknown", "": "Unknown", None: "Unknown"}
    assert evaluate_on_text(spark, text.standard_gender, expected) == expected


def test_invalid_contacts_become_null(spark):
    # These contacts are synthetic.
    emails = {" Ada@Mail.Example ": "ada@mail.example", "none": None, None: None}
    phones = {"(555) 01-00": "5550100", "555-010": None, "٥٥٥٠١٠٠": None, None: None}
    assert evaluate_on_text(spark, text.usable_email, emails) == emails
    assert evaluate_on_text(spark, text.usable_phone, phones) == phones


def test_text_normalization_strips_accents_and_punctuation(spark):
    expected = {"Zoë O'Neil-2": "zoeoneil2", "李 明": "李明", " - ": None}
    assert evaluate_on_text(spark, text.bare_letters, expected) == expected


def test_strings_within_one_edit_share_a_deletion_variant(spark):
    similar = ["marsh", "marssh", "mash", "marzh", "mrash"]
    dissimilar = ["mosh", "hsram"]
    variants = evaluate_on_text(spark, text.one_letter_less, similar + dissimilar)
    assert [
        name for name in variants if set(variants[name]) & set(variants["marsh"])
    ] == similar


def test_age_changes_on_the_birthday(spark):
    expected = {
        "2000-09-30": 24,
        "2000-10-01": 24,
        "2000-10-02": 23,
        "2030-01-01": -6,
        None: None,
    }
    assert evaluate_on_dates(spark, bands.age, expected) == expected


@pytest.mark.parametrize(
    ("as_of", "age"),
    [(date(2023, 2, 27), 22), (date(2023, 2, 28), 23), (date(2024, 2, 28), 23)],
)
def test_leap_day_birthday(spark, as_of, age):
    assert evaluate_on_dates(spark, bands.age, ["2000-02-29"], as_of) == {
        "2000-02-29": age
    }


def test_age_group_uses_calendar_years(spark):
    expected = {
        "2000-01-01": "Under 25",
        "1999-12-31": "25-34",
        "1990-01-01": "25-34",
        "1989-12-31": "35-44",
        "1979-12-31": "45-54",
        "1970-01-01": "45-54",
        "1969-12-31": "55+",
        None: "Unknown",
    }
    assert evaluate_on_dates(spark, bands.age_group, expected) == expected


def test_customer_segment_uses_calendar_years(spark):
    expected = {"2025-01-01": "New", "2023-01-01": "New", "2022-12-31": "Regular"}
    expected |= {"2021-01-01": "Regular", "2020-12-31": "Loyal", None: "Loyal"}
    assert evaluate_on_dates(spark, bands.customer_segment, expected) == expected


def test_tenure_in_years_is_rounded_to_two_places(spark):
    expected = {
        "2020-10-01": Decimal("4.00"),
        "2024-09-29": Decimal("0.01"),
        None: None,
    }
    assert evaluate_on_dates(spark, bands.tenure_years, expected) == expected


def test_price_tier_lower_bounds_are_exclusive(spark):
    expected = {"1000.00": "Budget", "1000.01": "Mid-Range", "1500.00": "Mid-Range"}
    expected |= {
        "1500.01": "Premium",
        "2000.00": "Premium",
        "2000.01": "Luxury",
        None: "Budget",
    }
    tier = bands.price_tier("prd_list_price")
    assert evaluate(spark, "crm_prd_info", "prd_list_price", expected, tier) == expected


def test_money_sums_are_exact_beyond_64_bits(spark):
    quantities = [2**31 - 1, -(2**31), 1, -3, 0]
    prices = [
        Decimal(p) for p in ("99999999.99", "-99999999.99", "0.07", "10485.76", "-0.01")
    ]
    cases = list(product(quantities, prices, prices))
    copies = 3
    rows = [
        {"qty": qty, "unit_price": price, "cost": cost} for qty, price, cost in cases
    ]
    grouped = sales(spark, rows * copies).groupBy("qty", "unit_price", "cost")
    totals = grouped.agg(money.SALES.total(), money.PROFIT.total()).collect()
    assert sorted(map(tuple, totals)) == sorted(
        (qty, price, cost, copies * qty * price, copies * qty * (price - cost))
        for qty, price, cost in cases
    )
