"""Synthetic retail test tables with far more sales line items than customers, items or dates."""

from datetime import date, datetime, timedelta
from decimal import Decimal

LINE_COUNT = 20_000
DAYS = [date(2000, 9, 1) + timedelta(offset) for offset in range(120)]

BUSY_SHOP_TABLES = {
    "date_dim": list(enumerate(DAYS)),
    "retail_customer": [(key, f"A{key}", "Ann", "Ash") for key in range(50)],
    "retail_item": [(key, f"fig {key}", "Food", "fruit") for key in range(37)],
    "store_sales": [
        (n // 4, n // 4 % 120, n, n % 37, n // 4 % 50, 1, Decimal(n % 97))
        for n in range(LINE_COUNT)
    ],
    "ticket_loads": [
        (ticket, datetime(2001, 1, 10)) for ticket in range(0, LINE_COUNT // 4, 41)
    ],
    "customer_updates": [(1, 1, 7, "A7", "Anne", "Ash")],
    "item_updates": [(1, 2, 3, "jam", "Food", "spread")],
}
