"""Two hand-written shop datasets for tests. All rows, including the malformed ones, are synthetic."""

from datetime import datetime, timedelta

from tests.support import order

# Only five customers, so expected results can be computed by hand.
SMALL_SHOP = {
    "shop_customers": [(1, "UK"), (2, "UK"), (3, "FR"), (4, "FR"), (5, "DE")],
    "shop_orders": [
        order("a1", 1, "2011-01-01 00:00"),
        order("a2", 1, "2011-12-01 23:00"),
        order("b1", 2, "2011-12-02 10:00"),
        order("c1", 3, "2010-12-31 23:59"),
        order("d1", 4, "2011-12-20 09:00"),
        order("x1", None, "2011-12-25 12:00"),
    ],
    "order_items": [
        ("a1", "mug", 2, "10.00", "20.00"),
        ("a1", "lamp", 1, "60.00", "60.00"),
        ("a2", "mug", 3, "9.95", "29.85"),
        ("b1", "lamp", 1, "55.00", "55.00"),
        ("b1", "mug", None, "10.00", "10.00"),
        ("c1", "mug", -1, "10.00", "-10.00"),
        ("x1", "lamp", 3, "60.00", "180.00"),
    ],
    "stored_scores": [(1, 2, 1, 1), (5, 4, 2, 2), (99, 3, 3, 3)],
    "shop_tags": [
        (1, "VIP"),
        (2, "Premium"),
        (3, "Régulier"),
        (4, "Nouveau"),
        (5, "Inactif"),
    ],
    "customer_tags": [(1, 1), (1, 2), (2, 3), (3, 4), (5, 5)],
}

HUGE_ID = 2**63 - 2
HUGE_AMOUNT = "9999999999999999.99"

_COUNTRIES = ["Ardel", "Ardel", "ardel", "Ardel ", "", None, "Téra", "Téra"]
# The last two values sort in opposite order by code point and by UTF-16 code unit.
_PRODUCTS = ["Rosé", "ROSE", "Rosé", "rose ", "", None, "Piñon", "pinon", "ｘ", "🎁"]
_REGULAR_CUSTOMER_IDS = range(10, 50)


def _regular_orders():
    for customer_id in _REGULAR_CUSTOMER_IDS:
        for order_index in range(1 + customer_id % 4):
            day_offset = customer_id * 37 % 280 + order_index * 97
            placed_at = datetime(2010, 6, 1, customer_id % 24) + timedelta(day_offset)
            yield order(
                f"{customer_id}-{order_index}",
                customer_id,
                placed_at,
                placed_at + timedelta(order_index * 13),
            )


def _regular_lines():
    for invoice_no, customer_id, placed_at, _ in _regular_orders():
        for line_index in range(1 + customer_id % 3):
            price = 5 + customer_id % 6 * 10
            yield (
                invoice_no,
                _PRODUCTS[(placed_at.day + line_index) % 10],
                1,
                price,
                price,
            )


# Covers nulls, duplicates, ties, extreme values and boundary conditions across all tables.
EDGE_CASE_SHOP = {
    "shop_customers": [
        *(
            (customer_id, _COUNTRIES[customer_id % 8])
            for customer_id in _REGULAR_CUSTOMER_IDS
        ),
        *((customer_id, "Quiet") for customer_id in (1, 2, 3, 4)),
        (0, "Alone"),
        (-5, None),
        (HUGE_ID, "Ardel"),
    ],
    "shop_orders": [
        *_regular_orders(),
        order("undated", 1, None),
        order("no lines", 2, "2012-01-05 08:00", "2012-01-06 08:00"),
        order("no amounts", 3, "2011-12-01 00:00", "2011-12-02 00:00:01"),
        order("", 0, "2011-01-01 00:00", "2011-07-01"),
        order("120 days on", 0, "2011-05-01 23:59", "2011-12-01"),
        order("121 days on", 0, "2011-08-30 00:00", "2011-06-30 23:59:59"),
        order("mid-year", -5, "2011-07-01 00:00"),
        order("same minute", -5, "2011-07-01 00:00"),
        order("R1", -5, "2011-09-01 00:00"),
        order("clocks skip", HUGE_ID, "2011-10-16 00:30"),
        order("last", 10, "2011-12-31 00:29:59.999999"),
        order("guest", None, "2012-01-06 10:00"),
        order("stranger", 999, "2012-01-06 11:00"),
    ],
    "order_items": [
        *_regular_lines(),
        ("undated", "Rosé", 1, "20.00", "20.00"),
        ("no amounts", "Rosé", 1, "1.00", None),
        ("no amounts", None, None, None, None),
        ("", "🎁", 1, "50.00", "50.00"),
        ("120 days on", "ｘ", 1, "50.00", "50.00"),
        ("121 days on", None, 0, "0.00", "0.00"),
        ("mid-year", "ROSE", None, "1.00", "0.01"),
        ("same minute", "ROSE", 2, "0.01", "0.03"),
        ("R1", "ROSE", -3, "10.00", "-30.00"),
        *[("clocks skip", "yacht", 2**31 - 1, HUGE_AMOUNT, HUGE_AMOUNT)] * 12,
        ("last", "pinon", -(2**31), "0.01", "0.01"),
        ("guest", "Rosé", 1, "100.01", "100.01"),
        ("stranger", "Rosé", 1, "100.00", "100.00"),
        ("LAST", "Rosé", 1, "7.00", "7.00"),
        *[(None, "Rosé", 1, "3.00", "3.00")] * 2,
    ],
    "invoice_feed": [
        (record_id, f"export_{record_id % 3}.csv", "2012-01-06", text)
        for record_id, text in [
            (
                1,
                "invoice_no,customer_id,country,invoice_date,product,quantity,unit_price,total",
            ),
            (3, "n1,501,Later,2012-01-09 17:06:00,mug,1,2.5,2.50"),
            (2, 'n1,500,"Far, away",2012-01-09 17:05:00,"6"" frame \\",1,2,2'),
            (2, 'n1,500,"Far, away",2012-01-09 17:05:00,"6"" frame \\",1,2,2'),
            (4, 'n1,500,"Far, away",2012-01-09 17:05:00,"6"" frame \\",1,2,2'),
            (5, "n2,500,Elsewhere,2012-01-10 00:00:00,,,,"),
            (6, 'n3,,"",2012-02-29 23:59:59,mug,-1,1.00,-1.00'),
            (7, "n4,10,Moved,2012-01-10 00:00:00,mug,1,1,1"),
            (8, "last,502,Nowhere,2012-01-10 00:00:00,mug,1,1,1"),
            (9, ",10,Ardel,2012-01-10 00:00:00,mug,1,1,1"),
            (10, "n5,10,Ardel,,mug,1,1,1"),
            (11, "n6,10,Ardel,2011-02-29 00:00:00,mug,1,1,1"),
            (12, "n6,10,Ardel,2012-01-10 00:00:00,mug,2147483648,1,1"),
            (13, 'n6,10,Ardel,2012-01-10 00:00:00,"mu'),
            (14, ""),
            (15, None),
            (16, "n7,503,,2012-01-10 00:00:00,mug,1,1,1"),
            (17, "n8,503,Named,2012-01-10 00:00:00,mug,1,1,1"),
        ]
    ],
    "campaign_contacts": [
        *(
            (c, c, f"2011-0{1 + c % 5}-01", c % 3 == 0, c % 4 or None)
            for c in _REGULAR_CUSTOMER_IDS
        ),
        *[(1, -5, "2011-07-01 00:00", False, "0.50")] * 2,
        (2, -5, "2011-08-02 00:00", True, "0.50"),
        (3, -5, "2011-08-02 00:01", False, "0.00"),
        (4, HUGE_ID, "2011-10-01", False, HUGE_AMOUNT),
        (5, 10, "2013-01-01", True, None),
        (6, None, "2011-03-01", False, 1),
        (7, 999, "2012-01-01", False, 1),
        (8, 10, None, False, 1),
        (9, 10, "2011-03-01", None, 1),
    ],
    "rate_payloads": [
        (
            1,
            "2010-09-01 09:00",
            '{"base":"GBP","rates":{"EUR":1.2000005,"USD":"1.5","GBP":1}}',
        ),
        (2, "2011-01-01 00:00", '{"base":7,"rates":{"EUR":1.1,"EUR":1.3,"USD":null}}'),
        (3, "2011-01-01 00:01", '{"rates":{"EUR":1.4,"eur":9,"XXL":1e12}}'),
        (5, "2011-07-01 00:00", '{"rates":{"EUR":1.25}}'),
        (4, "2011-07-01 00:00", '{"rates":{"EUR":1.35,"USD":1.5e0}}'),
        (6, "2011-09-01 09:00", '{"rates":{"EUR":1.45}}'),
        (7, "2011-09-02 09:00", '{"rates":{"EUR":2}} trailing'),
        (8, "2011-09-03 09:00", '{"rates":{"EUR":2'),
        (9, "2011-09-04 09:00", None),
        (10, "2011-09-05 09:00", '{"rates":[2]}'),
        (0, "2011-11-01 09:00", '{\n "rates": {"EUR": 1.123457}\n}'),
    ],
    "stored_scores": [
        *[(10, 1, 1, 1)] * 2,
        (10, 2, None, 3),
        (4, 5, 5, 5),
        (1, None, None, None),
        *[(None, 2, 2, 2)] * 2,
        (999, None, 4, 4),
        (HUGE_ID, 1, 2, 3),
    ],
    "shop_tags": [
        (1, "Newsletter"),
        (3, "Gift buyer"),
        (4, "Do not contact"),
        (9, "Collector"),
        (12, "Champions"),
        (13, "Others"),
        (14, "VIP"),
        (15, "🎁"),
        (20, "ｘ"),
    ],
    "customer_tags": [
        *(
            (c, tag)
            for c in _REGULAR_CUSTOMER_IDS
            for tag in (1, 3, 4, 9, 12, 13)
            if c * (tag + 1) % 7 < 3
        ),
        *[(4, 1), (4, 1), (4, 3), (4, 9), (4, 12), (4, 15), (4, 20)],
        *[(999, 1), (999, 3), (0, 77), (10, 77)],
        # Orphaned links that reference the id the next new tag will be assigned.
        *((customer_id, 21) for customer_id in _REGULAR_CUSTOMER_IDS),
    ],
    "tag_name_requests": [
        *[(9, "b"), (-1, "Premium"), (2, "b"), (3, ""), (4, None), (5, "newsletter")],
        *[
            (6, "Newsletter"),
            (7, "🎁" * 100),
            (8, "x" * 101),
            (10, "Régulier"),
            (11, "b "),
        ],
    ],
    "tag_link_requests": [
        *[(5, 1, 1, "2011-10-02")] * 2,
        (7, 1, 1, "2011-10-01"),
        (1, 4, 1, "2011-10-01"),
        (2, None, 1, "2011-10-01"),
        *[(3, None, None, "2011-10-01")] * 2,
        (4, 999, 77, "2011-10-01"),
        (6, 0, 77, "2011-10-01"),
        (8, HUGE_ID, 20, "2011-10-01"),
    ],
}
