"""Small retail dataset with one case of each data quality issue the loads must handle. All people are fictional."""

from datetime import date

AS_OF = date(2024, 10, 1)


def make_customer(cust_key, cust_id, create_date, last_name=None):
    return {
        "cust_key": cust_key,
        "cust_id": cust_id,
        "cust_create_date": create_date,
        "cust_lastname": last_name,
    }


def make_order_line(
    order, cust_id, day, qty=1, price="10", product="P1", **extra_columns
):
    columns = {
        "ord_id": order,
        "cust_id": cust_id,
        "order_date": day,
        "prd_key": product,
    }
    return {**columns, "qty": qty, "unit_price": price, **extra_columns}


CLEAN_TABLES = {
    "crm_cust_info": [
        make_customer("A", 1, "2020-01-01", "Ash"),
        make_customer("B", 2, "2024-01-01", "Bay"),
    ],
    "crm_prd_info": [{"prd_key": "P1", "prd_cost": "6", "prd_list_price": "12"}],
    "crm_sales_details": [
        make_order_line(1, 1, "2021-03-01", qty=2),
        make_order_line(2, 2, "2022-03-01", qty=3),
    ],
    "erp_cust_info": [{"cust_key": "A", "birthdate": "1990-01-01"}],
    "erp_locations": [
        {"cust_key": "A", "province": "NO"},
        {"cust_key": "B", "province": "SO"},
    ],
}

BAD_ROWS = {
    "crm_cust_info": [
        make_customer(" a ", 9, "2019-01-01", "Superseded"),
        make_customer("C", 2, None, "Shares an id"),
        make_customer(" ", 4, "2020-01-01", "Keyless"),
    ],
    "crm_prd_info": [{"prd_key": None, "prd_cost": "1"}],
    "crm_sales_details": [make_order_line(3, 9, None, product="unknown")],
    "erp_cust_info": [{"cust_key": "a", "birthdate": "1991-01-01"}],
    "erp_locations": [{"cust_key": "A", "province": " no"}],
}

DIRTY_TABLES = {name: CLEAN_TABLES[name] + BAD_ROWS[name] for name in CLEAN_TABLES}
