"""Small test exports made up mostly of edge cases. All data, including corrupt text, is synthetic.

Low cardinality makes ties, hot keys and unmatched keys common.
"""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

CITIES = [
    *("são tomé", "sa\u0303o tome\u0301", "SÃO TOMÉ", " sao \t tome ", "sao tome"),
    *(
        'vila "nova", sul',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#1",
        "\u00a0",
        "\u0301",
    ),
    *("\U0001d400", "\uff21", "long " * 900, "", " ", None),
]
STATES = ["AA", "AA", "AA", "BB", "aa", " AA", "", None]
CATEGORIES = [
    "toys",
    "toys",
    "tools",
    "books",
    "Toys",
    " ",
    "",
    "outros",
    "\U0001d400",
    None,
]
STATUSES = [
    "delivered",
    "delivered",
    "shipped",
    "created",
    "canceled",
    "DELIVERED",
    "",
    None,
]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    50.0,
    50.01,
    2.0,
    1.99,
    1.005,
    2.675,
    -1.005,
    0.004,
    0.0,
    -0.0,
]
AMOUNTS += [-10.0, 1e-7, 12345678.9, NAN, INF, -INF, None]

# Nearby points, points across the date line or near a pole, duplicates, and invalid coordinates.
PLACES = [(-23.51 + step * 0.093, -46.61) for step in range(6)]
PLACES += [
    (-22.93, -43.21),
    (10.01, 179.97),
    (10.02, -179.96),
    (89.97, 10.3),
    (89.96, -170.2),
]
PLACES += [(-22.93, -43.21), (None, -40.0), (NAN, 1.0), (400.0, 3.0), (INF, 3.0)]

# Timestamps around New York's daylight saving time transitions and a year boundary.
TIMES = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 3, 2, 30),
    datetime(2024, 3, 9, 2, 30),
    datetime(2024, 8, 31, 23, 0),
    datetime(2024, 9, 1),
    datetime(2024, 12, 25),
]
GAPS = [
    timedelta(hours=hours)
    for hours in (0, 0, 1, 24, 24.001, 168, 168.001, 700, 4320, -30)
]

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value"
FILES = {
    "order_items_0000.csv": [
        ITEM_HEADER,
        "o1,1,p1,s1,2024-03-10 02:30:00,10.5,1e1",
        "o1,1,p1,s1,2024-03-10 02:30:00,10.5,1e1",
        "",
        '"o,2",+2,"say ""hi""","",2024-02-30 00:00:00,"12,90",.5',
        "o3,2147483648, p3 ,s1,,R$ 45.00,5.",
        "o4,1.0,p1,s1,,NaN, 1",
        "o5,007,p1",
        "o6,-1,p1,s1,,1d,-1.5E-2,surplus",
        "o7,1,p1,s1,,Infinity,1",
        " ",
        ",,,,,,",
    ],
    "order_items_reordered.csv": [
        '"price","channel","order_id"',
        '3,"shop, desk",o8',
        "x,,o9",
    ],
    "order_items_0001.CSV": [ITEM_HEADER, "o1,1,p1,s1,,1,1"],
    "order_items_old/0002.csv": [ITEM_HEADER, "o1,1,p1,s1,,1,1"],
    "orders_0000.csv": [
        "order_id,order_status,order_purchase_timestamp,order_approved_at,channel",
        "o1,delivered,2024-03-10 23:59:59,2024-03-10 02:30:00,app",
        "o2, shipped ,2024-03-10,2024-03-10T02:30:00,",
        "o3,,2023-02-29 10:00:00,2024-03-10 24:00:00,app",
        "o4,,0000-01-01 00:00:00,2024-03-10 10:00:60,app",
    ],
    "orders_0001.csv": ["order_id,Order_Purchase_Timestamp", "o5,2024-01-01 00:00:00"],
    "orders_0002.csv": ["order_id,order_purchase_timestamp"],
    "orders_0003.csv.bak": ["order_id", "o6"],
    "zips a=b+ç%20.csv": [
        "zip_prefix,big,far_lat,seen_at,none",
        "01037,3000000000,1,,",
        "+2,1,2.5,,",
    ],
    "_times.csv": ["seen_at,huge", "2024-02-29 00:00:00,99999999999999999999"],
    "notes.txt": ["not a table"],
}


def tables(seed=1, scale=1):
    rng = random.Random(seed)
    choice = rng.choice

    def make_ids(prefix, count):
        return [f"{prefix}{i}" for i in range(count * scale)]

    def sample_foreign_key(keys):
        return choice([keys[0], keys[0], None, "unknown", *rng.choices(keys, k=8)])

    def make_order(order_id):
        timestamps = [choice(TIMES) + choice(GAPS)]
        timestamps += [timestamps[0] + choice(GAPS) * step for step in (0, 1, 2, 1)]
        timestamps = [ts if rng.random() < 0.85 else None for ts in timestamps]
        return order_id, sample_foreign_key(customer_ids), choice(STATUSES), *timestamps

    def make_order_item(order_id, item_id):
        shipping_limit = choice([None, *TIMES])
        foreign_keys = sample_foreign_key(product_ids), sample_foreign_key(seller_ids)
        return (
            order_id,
            item_id,
            *foreign_keys,
            shipping_limit,
            choice(AMOUNTS),
            choice(AMOUNTS),
        )

    def make_point(zip_code, lat, lng):
        if zip_code % 3 == 0 and rng.random() < 0.3:
            lat, lng = choice([(lng, lat), (0.0, 0.0), (None, lng), (lat, None)])
        return zip_code, lat, lng, choice(CITIES[:3] + ["", None]), choice(STATES)

    def make_update(update_id):
        row = (
            choice(orders)
            if rng.random() < 0.2
            else make_order(sample_foreign_key(order_ids[:25]) or "new")
        )
        updated_at = choice(TIMES[3:5]) + choice(GAPS[:-2])
        return update_id, *row, updated_at, updated_at + choice(GAPS)

    customer_ids = make_ids("c", 60)
    seller_ids = make_ids("s", 25)
    order_ids = make_ids("o", 150)
    product_ids = [*make_ids("p", 30), "\U0001d400", "\uff21", ""]
    zips = [*range(len(PLACES)), 99_999, None]
    buyer_ids = [*make_ids("b", 20), ""]
    orders = [make_order(order_id) for order_id in order_ids]
    basket_sizes = {
        order_id: choice([0, 1, 1, 2, 3, 6]) for order_id in [*order_ids, "lost"]
    }
    rows_by_table = {
        "orders": orders,
        "order_items": [
            make_order_item(order_id, i + 1)
            for order_id, count in {**basket_sizes, order_ids[0]: 150}.items()
            for i in range(count)
        ],
        "customers": [
            (
                customer_id,
                sample_foreign_key(buyer_ids),
                choice(zips),
                choice(CITIES),
                choice(STATES),
            )
            for customer_id in customer_ids
        ],
        "products": [
            (
                product_id,
                choice(CATEGORIES),
                *rng.choices([None, 0, -3, 7, 500, 2**31 - 1], k=7),
            )
            for product_id in product_ids
        ],
        "sellers": [
            (seller, choice(zips), choice(CITIES), choice(STATES))
            for seller in seller_ids
        ],
        "geolocation": [
            *(
                make_point(code, *coords)
                for code, coords in enumerate(PLACES)
                for _ in range(4)
            ),
            (None, -5.1, -35.1, CITIES[0], "AA"),
            (None,),
        ],
        "order_updates": [make_update(update_id) for update_id in range(120 * scale)],
    }
    for rows in rows_by_table.values():
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        rng.shuffle(rows)
    lines = [
        (path, 3 * i + 2, text)
        for path, texts in FILES.items()
        for i, text in enumerate(texts)
    ]
    return {**rows_by_table, "inbox_lines": rng.sample(lines, len(lines))}
